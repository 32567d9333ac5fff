"""Test source readers and staging loads."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from starloom.plans.staging import StagingArea, count_rows, stage_extracts
from starloom.sources.readers import DatabaseSource, FolderSource
from tests.comparison import collect_sorted_rows
from tests.source_folder import EXTRACT_DATES, make_order_line, lsn


def test_invalid_key_fails_only_affected_table_and_preserves_its_data(tables, root):
    staging = StagingArea(root.spark, root.path)
    tables.add("src_orders", {"order_id": 1, "customer_id": "A         "})
    tables.extract(
        "src_categories", EXTRACT_DATES[0], {"category_id": 1}, {"category_id": 2}
    )
    stage_extracts(tables.source(), staging)

    tables.add("src_orders", {"order_id": 1})
    tables.add("src_order_details", make_order_line(1, None))
    tables.extract(
        "src_categories", EXTRACT_DATES[1], {"category_id": 2, "picture": b"\x00\xff "}
    )
    results = stage_extracts(tables.source(), staging)

    failed_tables = {
        result.table_name for result in results if result.status == "failed"
    }
    assert failed_tables == {"stg_orders", "stg_order_details"}
    assert collect_sorted_rows(
        staging.table("src_orders"), "order_id", "customer_id"
    ) == [(1, "A")]
    assert collect_sorted_rows(
        staging.table("src_categories"), "category_id", "picture"
    ) == [(2, b"\x00\xff ")]
    status_counts_df = staging.load_log.read().groupBy("status").count()
    assert collect_sorted_rows(status_counts_df) == [("failed", 2), ("success", 20)]


def test_source_ignores_extract_that_arrives_mid_run(tables):
    tables.extract("src_shippers", EXTRACT_DATES[0], {"shipper_id": 1})
    source = tables.source()
    assert source.nights("src_shippers", "src_products") == [EXTRACT_DATES[0]]
    tables.extract("src_shippers", EXTRACT_DATES[1], {"shipper_id": 2})
    assert collect_sorted_rows(source.latest_extract("src_shippers"), "shipper_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        tables.source().latest_extract("src_shippers"), "shipper_id"
    ) == [(2,)]


def test_missing_table_raises_instead_of_reading_as_empty(root):
    with pytest.raises(AnalysisException):
        count_rows(FolderSource(root.spark, root.path), ["src_orders"]).collect()
    with pytest.raises(FileNotFoundError):
        StagingArea(root.spark, root.path).table("src_orders")


def test_jdbc_read_partitions_by_id_and_enforces_declared_schema(spark):
    bounds_df = spark.createDataFrame([(3, 90)], "low int, high int")
    raw_df = spark.createDataFrame(
        [(3, "a", "1")], "SHIPPER_ID int, Company_Name string, PHONE string"
    )
    # The URL is a placeholder; Spark's reader is mocked, so no connection is opened.
    source = DatabaseSource(
        spark, {"url": "jdbc:none"}, EXTRACT_DATES[0], {"src_shippers": "carriers"}
    )
    with patch.object(
        DataFrameReader, "load", side_effect=[bounds_df, raw_df]
    ) as mock_load:
        shippers_df = source.latest_extract("src_shippers")
    assert collect_sorted_rows(shippers_df) == [(3, EXTRACT_DATES[0], "a", "1")]
    expected_options = {
        "dbtable": "carriers",
        "partitionColumn": "shipper_id",
        "upperBound": 90,
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()

    with patch.object(
        DataFrameReader, "load", side_effect=[bounds_df, raw_df.drop("PHONE")]
    ):
        with pytest.raises(ValueError, match="phone"):
            source.table("src_shippers")


@pytest.fixture
def database(tables, monkeypatch):
    """Patch Spark's JDBC reader to query ``tables``; return the source and the captured SQL."""
    spark, statements = tables.spark, []

    def execute_sql(statement):
        statements.append(statement)
        for name in ("src_customers", "src_orders", "src_order_details", "cdc_changes"):
            tables.source().table(name).createOrReplaceTempView(name)
        return spark.sql(statement)

    def fake_load(_, query=None, dbtable=None, **options):
        return execute_sql(query or f"SELECT * FROM {dbtable}")

    def fake_jdbc(_, url, table, predicates, properties):
        return execute_sql(
            " UNION ALL ".join(
                f"SELECT * FROM {table} WHERE {predicate}" for predicate in predicates
            )
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return (
        DatabaseSource(spark, {"url": "jdbc:none"}, EXTRACT_DATES[0], connections=4),
        statements,
    )


def test_string_key_range_partitions_read_each_row_once(tables, database):
    source, statements = database
    ids = [None, "A", "B", "C", "D'", "E", "F", "é"]
    tables.extract(
        "src_customers",
        EXTRACT_DATES[0],
        *({"customer_id": customer_id} for customer_id in ids),
    )
    assert collect_sorted_rows(source.table("src_customers"), "customer_id") == [
        (customer_id,) for customer_id in ids
    ]
    assert statements[-1].count("WHERE") == 3


def test_staging_records_extract_lsn(tables, root):
    Path(tables.path, "extract_lsn").write_text(f"{lsn(9)}\n")
    staging = StagingArea(root.spark, root.path)
    stage_extracts(tables.source(), staging)
    assert staging.log_position() == lsn(9)
