"""Test query plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.operators import hierarchy
from starloom.operators.lookups import lookup, prunable_lookup
from starloom.operators.versions import get_latest_records
from starloom.queries import operations, sales
from starloom.storage import checkpoints
from starloom.storage.checkpoints import freeze
from starloom.warehouse.model import CUSTOMER, FACT, FACT_DIMENSIONS, PRODUCT
from starloom.warehouse.star import WarehouseStarSchema
from tests.comparison import collect_sorted_rows
from tests.source_folder import make_order_line


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    """Disable broadcast joins and lower AQE thresholds so small data is planned like large data."""
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def executed_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return run_and_explain


def test_hot_product_key_triggers_skew_join(
    warehouse, settings, nothing_is_small, executed_plan
):
    spark = warehouse.spark
    products = warehouse[PRODUCT]
    settings({"spark.sql.shuffle.partitions": "32"})
    for count in (1000, 100, 10):
        products.append(
            spark.range(count).selectExpr("id AS product_id", "id AS product_key")
        )
    skewed_key = F.expr("IF(id % 3 = 0, 7, id % 1000)")
    lines_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "sha1(string(id)) AS filler"
    )
    keyed_df = lookup(
        lines_df.withColumn("product_id", skewed_key), products.keys(), ["product_id"]
    )
    enriched_df = WarehouseStarSchema(warehouse).named(
        lines_df.withColumn("product_key", skewed_key), PRODUCT
    )
    prunable_df = prunable_lookup(
        lines_df.withColumn("product_key", skewed_key), products.read(), PRODUCT.key
    )
    for joined_df in (keyed_df, enriched_df, prunable_df):
        assert "skew=true" in executed_plan(joined_df)


def test_flat_view_prunes_unused_dimension_joins(spark, warehouse, executed_plan):
    warehouse.fact.append(
        spark.range(1).selectExpr("id AS order_id", "0 AS is_deleted")
    )
    for dimension in FACT_DIMENSIONS:
        warehouse[dimension].append(spark.range(1).toDF(dimension.key))
    plan = executed_plan(
        WarehouseStarSchema(warehouse).flat().groupBy("category_name").sum("line_total")
    )
    assert set(re.findall(r"\w+_key(?=:bigint)", plan)) == {PRODUCT.key}


def test_resolve_hierarchy_handles_large_cycle(spark):
    parent_expr = "IF(id < 70000, (id + 1) % 70000, NULL) AS parent"
    resolved_df = hierarchy.resolve_hierarchy(
        spark.range(210_000).selectExpr("id", parent_expr)
    )
    assert collect_sorted_rows(resolved_df.groupBy("status").count()) == [
        ("in_ring", 70_000),
        ("rooted", 140_000),
    ]


def test_hot_key_versions_are_partially_deduplicated_before_shuffle(
    spark, executed_plan
):
    versions_df = spark.range(100, numPartitions=4).withColumn("line", F.col("id") % 2)
    assert re.search(
        r"row_number\(\), 1, Partial",
        executed_plan(get_latest_records(versions_df, ["line"], ["id"])),
    )


def test_only_checkpoints_below_size_threshold_are_broadcast(
    spark, nothing_is_small, monkeypatch, executed_plan
):
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 10_000)
    for width, is_broadcast in ((10, True), (2000, False)):
        checkpoint = freeze(
            spark.range(10).withColumn("text", F.repeat(F.lit("x"), width))
        )
        plan = executed_plan(checkpoint.matching(spark.range(100), ["id"]))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_fact_read_is_pruned_to_requested_shards(spark, warehouse):
    sparse_orders_df = spark.range(4).selectExpr(
        "id * 5000000 AS order_id", "1 AS product_id"
    )
    warehouse.fact.append(sparse_orders_df)
    ((shard,),) = collect_sorted_rows(
        sparse_orders_df.filter("order_id = 5000000"), FACT.shard
    )
    assert collect_sorted_rows(warehouse.fact.snapshot().log([shard]), "order_id") == [
        (5_000_000,)
    ]


def test_monitoring_parses_only_key_fields_from_row_image(
    spark, sample_folder, executed_plan
):
    plan = executed_plan(operations.mon_recent_events(spark, sample_folder))
    assert "OrderID" in plan and "CustomerID" not in plan


def test_small_appends_do_not_cause_shuffle_on_read(spark, warehouse, executed_plan):
    for count in (1000, 10):
        warehouse[CUSTOMER].append(spark.range(count).toDF(CUSTOMER.key))
    assert "ShuffleQueryStage" not in executed_plan(warehouse[CUSTOMER].read())


def test_reports_prune_columns_and_push_down_date_filters(
    spark, sample_folder, executed_plan
):
    plan = executed_plan(sales.kpi_employee_performance(spark, sample_folder))
    assert "GreaterThanOrEqual(order_date,1996-01-01)" in plan
    read_schemas = "\n".join(re.findall("ReadSchema: .*", plan))
    assert "last_name" in read_schemas and not re.search(
        "photo|notes|freight|product_id", read_schemas
    )
