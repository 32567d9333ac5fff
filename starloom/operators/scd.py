"""Slowly changing dimensions (SCD): compute the rows to write when merging new extracts.

In every function, ``stored`` holds the latest row per business key, and ``extracts`` holds at most
one row per business key and ``extract_date``. Any number of extract dates is merged in one shuffle,
with the same result as merging them sequentially. Window partitions stay small because they hold
one row per date. Rows that need a new surrogate key are returned with a null key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END_DATE
from starloom.functions.text import row_hash
from starloom.operators.lookups import lookup, without


@dataclass(frozen=True)
class DimensionColumns:
    """A dimension's surrogate key, business key and the columns tracked for changes."""

    key: str
    business_key: Sequence[str]
    tracked: Sequence[str] = ()


def new_members(
    stored: DataFrame, extracts: DataFrame, identity: DimensionColumns
) -> DataFrame:
    """Append-only: return members not yet stored, with their first extract date as ``start_date``.

    For this function, ``extracts`` may contain duplicates.
    """
    first_seen_df = extracts.groupBy(*identity.business_key).agg(
        F.expr("min(extract_date) AS start_date")
    )
    new_df = without(first_seen_df, stored, identity.business_key)
    return new_df.selectExpr("*", f"bigint(NULL) AS {identity.key}")


def overwrites(
    stored: DataFrame, extracts: DataFrame, identity: DimensionColumns
) -> DataFrame:
    """SCD Type 1: return the latest row of each new or changed member, keeping any existing key.

    ``writes`` counts the member's insert and updates; ``written_on`` is the date of the last write.
    """
    return (
        _find_change_points(stored, extracts, identity)
        .groupBy(*identity.business_key)
        .agg(
            F.expr(f"max({identity.key}) AS {identity.key}"),
            F.expr(
                f"max_by(struct({', '.join(identity.tracked)}), extract_date) AS _values"
            ),
            F.expr("coalesce(min(start_date), min(extract_date)) AS start_date"),
            F.expr("sum(coalesce(writes, 1)) AS writes"),
            F.expr("max(extract_date) AS written_on"),
        )
        .filter("written_on IS NOT NULL")
        .select("*", "_values.*")
        .drop("_values")
    )


def new_and_closed_versions(
    stored: DataFrame, extracts: DataFrame, identity: DimensionColumns
) -> DataFrame:
    """SCD Type 2: return a new version for each change, plus the stored versions they close.

    A version ends on the next version's start date, unless it was already soft-deleted. Untracked
    columns are passed through to new versions.
    """
    next_start_expr = (
        f"lead(extract_date) OVER {_history_window(identity)} AS _next_start"
    )
    start_expr = "coalesce(extract_date, start_date)"
    # An inferred member can start after the extract that replaces it; its date range is then empty.
    end_expr = f"IF(_next_start IS NULL, DATE'{OPEN_END_DATE}', greatest(_next_start, {start_expr}))"
    return (
        _find_change_points(stored, extracts, identity)
        .selectExpr("*", next_start_expr)
        .filter("extract_date IS NOT NULL OR _next_start IS NOT NULL")
        .withColumns(
            {
                "start_date": F.expr(start_expr),
                "end_date": F.expr(f"IF(is_current = 0, end_date, {end_expr})"),
                "is_current": F.expr("int(_next_start IS NULL)"),
                "is_latest": F.expr("int(_next_start IS NULL)"),
                "is_inferred": F.expr("coalesce(is_inferred, 0)"),
            }
        )
        .drop("extract_date", "_next_start")
    )


def close_deleted_members(
    versions: DataFrame, deletions: DataFrame, identity: DimensionColumns
) -> DataFrame:
    """Close deleted members on their earliest ``deleted_on`` date, without adding a new version.

    ``versions`` is the full history. A late-arriving delete with an earlier date moves the end date
    earlier, so arrival order does not matter. Each version records the highest ``lsn`` of its
    deletes. Deletes up to that LSN cannot close a later version, so a replay leaves a reinserted
    member current.
    """
    business_key = list(identity.business_key)
    applied_lsns = (
        versions.filter("is_latest = 0 AND deleted_lsn IS NOT NULL")
        .groupBy(*business_key)
        .agg(F.max("deleted_lsn").alias("_spent"))
    )
    effective_deletions = (
        lookup(deletions, applied_lsns, business_key)
        .filter("(lsn <= _spent) IS NOT TRUE")
        .groupBy(*business_key)
        .agg(F.min("deleted_on").alias("_end"), F.max("lsn").alias("_lsn"))
    )
    column_updates = {
        "end_date": F.expr("IF(is_current = 1, _end, least(_end, end_date))"),
        "deleted_lsn": F.greatest("deleted_lsn", "_lsn"),
        "is_current": F.lit(0),
    }
    return (
        versions.filter("is_latest = 1")
        .join(effective_deletions, business_key)
        .filter("is_current = 1 OR _end < end_date OR _lsn > coalesce(deleted_lsn, '')")
        .withColumns(column_updates)
        .drop("_end", "_lsn")
    )


def classify_changes(extracts: DataFrame, identity: DimensionColumns) -> DataFrame:
    """Hash each row and label it 'new', 'changed' or 'same' against the member's previous row."""
    member_window = Window.partitionBy(*identity.business_key).orderBy("extract_date")
    values = F.struct(*identity.tracked)
    previous = F.lag(values).over(member_window)
    action = (
        F.when(previous.isNull(), "new")
        .when(previous == values, "same")
        .otherwise("changed")
    )
    return extracts.withColumn("row_hash", row_hash(identity.tracked)).select(
        *identity.business_key,
        "extract_date",
        "row_hash",
        F.lag("row_hash").over(member_window).alias("previous_hash"),
        action.alias("action"),
    )


def _history_window(identity: DimensionColumns) -> str:
    """Return a SQL window per member: its stored row (null ``extract_date``), then its extracts."""
    return f"(PARTITION BY {', '.join(identity.business_key)} ORDER BY extract_date NULLS FIRST)"


def _find_change_points(
    stored: DataFrame, extracts: DataFrame, identity: DimensionColumns
) -> DataFrame:
    """Return the stored rows plus the extracted rows that differ from the previous row.

    A row that follows an inferred or soft-deleted member always counts as a change. Extracts dated
    on or before a member's deletion are stale and do not reactivate it.
    """
    window = _history_window(identity)
    values = f"struct({', '.join(identity.tracked)})"
    comparable_values = f"IF(is_inferred = 1 OR is_current = 0, NULL, {values})"
    return (
        stored.unionByName(extracts, allowMissingColumns=True)
        .selectExpr(
            "*", f"first(IF(is_current = 0, end_date, NULL)) OVER {window} AS _retired"
        )
        .filter("(extract_date <= _retired) IS NOT TRUE")
        .selectExpr(
            "*", f"{values} <=> lag({comparable_values}) OVER {window} AS _same"
        )
        .filter("NOT _same")
        .drop("_retired", "_same")
    )
