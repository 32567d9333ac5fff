"""Source validation and staging queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.staging import StagingArea, count_rows, stage_extracts
from starloom.queries.workspace import new_temp_location
from starloom.reports.audits import dangling_ids
from starloom.sources.readers import FolderSource
from starloom.sources.schemas import EXTRACT_TABLES


def staging_smoke_count(
    spark: SparkSession, folder: str, tables: Sequence[str] = tuple(EXTRACT_TABLES)
) -> DataFrame:
    """Count the rows in each source table, using the same reader as the load jobs."""
    return count_rows(FolderSource(spark, folder), tables)


def source_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with no match in a lookup or in the join between order headers and lines."""
    return dangling_ids(FolderSource(spark, folder))


def staging_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest nightly extract into the eleven staging tables and return the load log."""
    staging = StagingArea(spark, new_temp_location(spark).path)
    stage_extracts(FolderSource(spark, folder), staging)
    log_df = staging.load_log.read()
    return log_df.select("table_name", "load_type", "rows_loaded", "status", "message")
