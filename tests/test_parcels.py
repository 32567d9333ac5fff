"""Test that lines are shuffled as compressed columnar batches in full loads, once in large merges."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.operators import fan_out, parcels
from starloom.queries.workspace import create_loaded_warehouse
from starloom.warehouse.model import ORDER_SHARD
from tests.comparison import collect_sorted_rows
from tests.plans import get_physical_plan, plans_of_writes, count_shuffles_per_scan


@pytest.mark.parametrize("max_tasks", [0, 100], ids=["rows", "parcels"])
def test_lines_join_to_headers_in_dense_and_sparse_id_ranges(
    spark, monkeypatch, max_tasks
):
    monkeypatch.setattr(parcels, "MAX_TASKS", max_tasks)
    monkeypatch.setattr(parcels, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(fan_out, "MAX_LINES_TOGETHER", 50)
    order_ids = [*range(600), *(n * 7**20 for n in range(-9, 9)), None]
    header_rows = [
        (order_id, str(order_id))
        for order_id in order_ids[:5] + order_ids[10:] + [7, 900_000]
    ]
    headers_df = spark.createDataFrame(header_rows, "order_id bigint, name string")
    line_rows = [
        (order_id, product_id, 1)
        for order_id in order_ids + [8] * 30
        for product_id in (None, 1, 1)
    ]
    lines_df = spark.createDataFrame(
        line_rows, "order_id bigint, product_id bigint, quantity int"
    )
    skewed_or_duplicate = fan_out.find_skewed_or_duplicate_orders(headers_df, lines_df)
    fact_df = fan_out.build_fact_from_extract_by_shard(
        headers_df, lines_df, ORDER_SHARD, len(header_rows), skewed_or_duplicate
    )
    expected_df = fan_out.build_fact_from_extract(headers_df, lines_df)
    assert collect_sorted_rows(fact_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    assert ("MapInArrow" in get_physical_plan(fact_df)) == bool(max_tasks)


@pytest.mark.parametrize("max_tasks", [0, 100], ids=["rows", "parcels"])
def test_unclustered_headers_are_written_to_sorted_shards(
    tables, settings, monkeypatch, max_tasks
):
    monkeypatch.setattr(parcels, "MAX_TASKS", max_tasks)
    monkeypatch.setattr(parcels, "ROWS_PER_TASK", 40)
    # Each file is read by a separate task and contains orders from all three shards.
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    order_ids_per_file = [
        [(shard << 20) + n * 7 % 12 for shard in range(3)] for n in range(24)
    ]
    for order_ids in order_ids_per_file:
        tables.add(
            "src_orders",
            *(
                {"order_id": order_id, "ship_name": str(order_id)}
                for order_id in order_ids
            ),
        )
    with plans_of_writes("order_images") as plans:
        images = create_loaded_warehouse(tables.source(), loads=()).images
    assert [count_shuffles_per_scan(plan, "order_id") for plan in plans] == [[1]]
    assert ("MapInArrow" in plans[0]) == bool(max_tasks)
    columns = ["order_id", "ship_name"]
    assert collect_sorted_rows(
        images.snapshot().log(), *columns
    ) == collect_sorted_rows(tables.source().table("src_orders"), *columns)
    shard_tables = [
        pq.read_table(file) for file in Path(images.folder.path).rglob("*.parquet")
    ]
    assert len(shard_tables) == 3 and all(
        table == table.sort_by("order_id") for table in shard_tables
    )


def test_serialized_batch_compresses_to_near_size_of_varying_id_bytes(spark):
    lines_df = spark.range(100_000, numPartitions=1).selectExpr(
        "id DIV 5 AS order_id", "xxhash64(id) & 65535 AS product_id", "0 AS task"
    )
    (batch,) = parcels._serialize_by_task(lines_df, None).collect()
    assert len(batch.rows) < 2.2 * 100_000


def test_batch_round_trip_preserves_values_and_types(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (-9223372036854775807L, -1S, float('-0.0'), 999999999999999.9999, '', DATE'0001-01-01'),
        (9223372036854775807L, 32767S, float('0.0'), -0.0001, 'Łódź ', DATE'9999-12-31'),
        (NULL, NULL, float('NaN'), NULL, NULL, NULL)""").coalesce(1)
    result_df = parcels.apply_by_task(
        [df.selectExpr("*", "0 AS task")], 1, lambda t: t, df.schema
    )
    assert sorted(map(repr, result_df.collect())) == sorted(map(repr, df.collect()))
