"""Read and compact an externally written fact version log with business, not surrogate, keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.versions import (
    get_latest_records,
    get_latest_records_with_count,
)
from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.storage.files import Location
from starloom.storage.table import TableLayout, Table
from starloom.warehouse.model import LINE_KEY

# Order by version so that a replay never overrides a newer row; break ties by the latest write.
PRECEDENCE = ("version", "write_no")

_COMPACTED_LAYOUT = TableLayout(
    {**TABLE_SCHEMAS["fact_versions"], "rows_dropped": "bigint"}, LINE_KEY, PRECEDENCE
)


def live_rows(log_df: DataFrame) -> DataFrame:
    """Return the latest record for each order line, excluding deleted lines."""
    latest_df = (
        get_latest_records(log_df, LINE_KEY, PRECEDENCE)
        .filter("is_deleted = 0")
        .drop("is_deleted")
    )
    return latest_df.withColumn("quantity", F.expr("int(quantity)"))


def get_last_write_time(log_df: DataFrame) -> datetime | None:
    """Return the latest ``inserted_at`` timestamp, or None if the log is empty."""
    (last_write_time,) = log_df.agg(F.max("inserted_at")).first()
    return last_write_time


def compact_log(log_df: DataFrame, target: Location) -> Table:
    """Write the latest record for each order line to ``target``, with a ``rows_dropped`` count.

    Tombstones are kept so that replaying an older version cannot restore a deleted line. The
    overwrite is atomic, and ``log_df`` may be read from ``target`` itself.
    """
    latest_df = get_latest_records_with_count(log_df, LINE_KEY, PRECEDENCE, "versions")
    table = Table(target, _COMPACTED_LAYOUT)
    table.replace(latest_df.withColumn("rows_dropped", F.expr("versions - 1")))
    return table
