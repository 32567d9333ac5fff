"""Transformations for change data capture (CDC) rows from the source database.

``lsn`` is a commit's log sequence number, as a fixed-width hex string that sorts in log order.
``seqval`` orders the rows within a transaction.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import floor_time
from starloom.operators.numbering import with_running_aggregate
from starloom.operators.versions import get_latest_records_with_count

# CDC operation codes.
DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
AFTER_UPDATE = 4
MERGE = 5
UPSERT_OPS = (INSERT, AFTER_UPDATE, MERGE)

COMMIT_ORDER = ("lsn", "seqval", "op")

ORDERS = "Orders"
LINES = "OrderDetails"
SUPPLIERS = "Suppliers"
ID_COLUMNS = ("order_id", "product_id", "supplier_id")
TABLE_KEYS = {
    ORDERS: ("order_id",),
    LINES: ("order_id", "product_id"),
    SUPPLIERS: ("supplier_id",),
}

# SQL predicate: the row belongs to a captured table and all of its key columns are non-null.
HAS_KEY = " OR ".join(
    f"(source_table = '{table}' AND {' AND '.join(f'{name} IS NOT NULL' for name in key)})"
    for table, key in TABLE_KEYS.items()
)


def filter_lsn_range(
    changes: DataFrame, from_lsn: str | None = None, to_lsn: str | None = None
) -> DataFrame:
    """Filter changes to an inclusive LSN range; None leaves that side unbounded."""
    if from_lsn is not None:
        changes = changes.filter(F.col("lsn") >= from_lsn)
    return changes if to_lsn is None else changes.filter(F.col("lsn") <= to_lsn)


def filter_applicable_changes(changes: DataFrame) -> DataFrame:
    """Keep deletes and upserts with a complete key. Before images are no-ops and are dropped."""
    return changes.filter(f"op IN {(DELETE, *UPSERT_OPS)} AND ({HAS_KEY})")


def net_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per source row, with its ``action`` and a ``changes`` count.

    Id columns that are not part of the source table's key are set to null.
    """
    key_columns = {
        name: F.when(
            F.col("source_table").isin(
                [table for table, key in TABLE_KEYS.items() if name in key]
            ),
            F.col(name),
        )
        for name in ID_COLUMNS
    }
    keyed = filter_applicable_changes(changes).withColumns(key_columns)
    latest = get_latest_records_with_count(
        keyed, ["source_table", *ID_COLUMNS], COMMIT_ORDER, "changes"
    )
    return latest.withColumn("action", F.expr(f"IF(op = {DELETE}, 'delete', 'upsert')"))


def change_windows(changes: DataFrame, minutes: int = 30) -> DataFrame:
    """Return the LSN range and change counts for each run of a job scheduled every ``minutes``.

    A run reads from the cursor up to the highest LSN committed before it starts; empty runs are
    omitted. Commit timestamps may be out of log order, so a transaction is assigned to the first
    run that sees either it or a transaction with a higher LSN.
    """
    count_predicates = {
        "before_images": f"op = {BEFORE_UPDATE}",
        "deletes": f"op = {DELETE}",
        "upserts": f"op IN {UPSERT_OPS}",
    }
    next_run = floor_time("min(commit_ts)", minutes) + F.expr(
        f"INTERVAL {minutes} MINUTES"
    )
    transactions = changes.groupBy("lsn").agg(
        next_run.alias("seen_at"),
        F.count("*").alias("change_rows"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in count_predicates.items()
        ),
    )
    windows = (
        with_running_aggregate(
            transactions, "min", "seen_at", "run_at", order=[F.desc("lsn")]
        )
        .groupBy("run_at")
        .agg(
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("to_lsn"),
            F.sum("change_rows").alias("change_rows"),
            F.count("*").alias("transactions"),
            *(F.sum(name).alias(name) for name in count_predicates),
        )
    )
    cursor_before = (
        F.lag("to_lsn").over(Window.orderBy("run_at")).alias("cursor_before")
    )
    return windows.select("run_at", cursor_before, *windows.columns[1:])
