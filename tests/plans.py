"""Helpers for capturing and inspecting the physical plans of the library's writes."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, one operator per line."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffles_per_scan(plan: str, scanned_column: str) -> list[int]:
    """Count the shuffles downstream of each file scan that reads the column."""
    counts, path = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        path = [*(ancestor for ancestor in path if ancestor[0] < depth), (depth, node)]
        if "FileScan" in node and f"{scanned_column}#" in node.partition("]")[0]:
            counts.append(sum(ancestor.startswith("Exchange") for _, ancestor in path))
    return sorted(counts)


@contextmanager
def plans_of_writes(table_name: str) -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write to the table."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(
        writer: DataFrameWriter, path: str, *args: object, **options: object
    ) -> None:
        if f"/{table_name}/" in path:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans
