"""Test that order line shuffles are minimized, even with automatic broadcast joins disabled."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from starloom.operators import fan_out
from starloom.operators.lookups import (
    build_pushdown_filters,
    split_by_bloom_filter,
    anti_join_large,
)
from starloom.queries import streams
from starloom.queries.workspace import create_loaded_warehouse
from starloom.sources.topics import FolderTopics
from starloom.storage import checkpoints
from starloom.storage.parquet import is_clustered
from starloom.storage.record_log import RECORD_METADATA_COLUMNS, RecordLog
from starloom.streaming.consumer import start_consumer
from starloom.streaming.publisher import start_publisher
from starloom.streaming.runner import await_streams
from starloom.warehouse.model import CUSTOMER, ORDER_SHARD
from starloom.warehouse.star import WarehouseStarSchema
from tests.comparison import collect_sorted_rows
from tests.plans import (
    NO_AUTOMATIC_BROADCASTS,
    get_physical_plan,
    plans_of_writes,
    count_shuffles_per_scan,
)
from tests.source_folder import (
    EXTRACT_DATES,
    make_cdc_row,
    make_order_line,
    make_payload,
    make_broker_record,
)


@pytest.fixture
def shop(tables, settings):
    settings({**NO_AUTOMATIC_BROADCASTS, "spark.sql.debug.maxToStringFields": "100"})
    tables.extract(
        "src_customers",
        EXTRACT_DATES[0],
        {"customer_id": "A", "company_name": "x" * 5000},
    )
    tables.extract(
        "src_products", EXTRACT_DATES[0], {"product_id": 1, "product_name": "Tea"}
    )
    tables.extract("src_employees", EXTRACT_DATES[0], {"employee_id": 1})
    tables.extract("src_shippers", EXTRACT_DATES[0], {"shipper_id": 1})
    orders = (
        {"order_id": n, "customer_id": "A", "ship_city": "Oslo"} for n in range(20)
    )
    tables.add("src_orders", *orders)
    tables.add(
        "src_order_details",
        *(make_order_line(n % 20, n // 20) for n in reversed(range(60))),
    )
    return tables


def assert_shuffles_lines_once(shop, monkeypatch, query):
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 100)
    shop.add(
        "cdc_messages",
        make_broker_record(
            1, make_payload(1, "U", "Orders", OrderID=3, CustomerID="A")
        ),
    )
    shop.add("cdc_changes", make_cdc_row(2, 4, "Orders", order_id=4, customer_id="A"))
    with plans_of_writes("fact_orders") as plans:
        query(shop.spark, shop.path)
    full_load_plan, *_, last_merge_plan = plans
    assert count_shuffles_per_scan(full_load_plan, "discount") == [1]
    assert last_merge_plan.count("Exchange hashpartitioning") == 1


def test_order_lines_are_shuffled_once_from_source_to_flat_view(shop, monkeypatch):
    with plans_of_writes("fact_orders") as plans, plans_of_writes(
        "order_images"
    ) as image_plans:
        warehouse = create_loaded_warehouse(shop.source())
    assert [count_shuffles_per_scan(plan, "discount") for plan in plans] == [[1]]
    assert [count_shuffles_per_scan(plan, "freight") for plan in image_plans] == [[0]]
    for file in Path(warehouse.fact.folder.path).rglob("*.parquet"):
        keys = [
            (row["order_id"], row["product_id"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)

    flat_df = WarehouseStarSchema(warehouse).flat()
    assert count_shuffles_per_scan(get_physical_plan(flat_df), "discount") == [0]
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 100)
    assert warehouse[CUSTOMER].can_broadcast()
    shuffle_joined_df = WarehouseStarSchema(warehouse).flat()
    assert count_shuffles_per_scan(
        get_physical_plan(shuffle_joined_df), "discount"
    ) == [1]
    assert (
        collect_sorted_rows(shuffle_joined_df) == collect_sorted_rows(flat_df)
        and flat_df.count() == 60
    )


def test_sharded_header_fan_out_matches_join(spark, monkeypatch):
    monkeypatch.setattr(fan_out, "MAX_LINES_TOGETHER", 50)
    headers_df = spark.createDataFrame(
        [
            (1, "a"),
            (2, "b"),
            (2, "c"),
            (3, None),
            (4, "d"),
            (7, "e"),
            (None, "f"),
            (-5, "g"),
        ],
        "order_id bigint, name string",
    )
    regular_lines = [
        (order_id, product_id, 1)
        for order_id in (1, 2, 3, 6, None, -5)
        for product_id in (None, 1, 1)
    ]
    skewed_lines = [(7, product_id, None) for product_id in range(200)]
    lines_df = spark.createDataFrame(
        regular_lines + skewed_lines, "order_id bigint, product_id bigint, quantity int"
    )
    skewed_or_duplicate_orders = fan_out.find_skewed_or_duplicate_orders(
        headers_df, lines_df
    )
    assert collect_sorted_rows(skewed_or_duplicate_orders.rows) == [(2,), (7,)]
    fact_df = fan_out.build_fact_from_extract_by_shard(
        headers_df, lines_df, ORDER_SHARD, 800_000, skewed_or_duplicate_orders
    )
    joined_df = fan_out.build_fact_from_extract(headers_df, lines_df)
    assert collect_sorted_rows(fact_df, *joined_df.columns) == collect_sorted_rows(
        joined_df
    )
    order_partitions = collect_sorted_rows(fact_df, "order_id", "spark_partition_id()")
    partition_ids = [
        partition_id for order_id, partition_id in order_partitions if order_id == 7
    ]
    assert max(map(partition_ids.count, partition_ids)) < 50


def test_is_clustered_requires_rows_grouped_by_shard(spark):
    df = spark.range(1000, numPartitions=20)
    assert is_clustered(df, "id DIV 100") and not is_clustered(df, "id % 10")


def test_is_clustered_rejects_oversized_partitions(spark):
    assert is_clustered(spark.range(2_000_000, numPartitions=4), "id DIV 500000")
    assert not is_clustered(spark.range(2_000_000, numPartitions=1), "id DIV 500000")


def test_order_level_keys_are_not_dictionary_encoded(shop):
    warehouse = create_loaded_warehouse(shop.source(), loads=())
    (metadata,) = map(
        pq.read_metadata, Path(warehouse.fact.folder.path).rglob("*.parquet")
    )
    columns = map(metadata.row_group(0).column, range(metadata.num_columns))
    dictionary_columns = {
        column.path_in_schema for column in columns if column.has_dictionary_page
    }
    assert "quantity" in dictionary_columns and not dictionary_columns & {
        "order_id",
        "customer_key",
        "geography_key",
    }


def test_bloom_filter_passes_all_matches_with_few_false_positives(spark):
    left_df = spark.range(20_000)
    right_df = spark.range(0, 20_000, 10)
    candidates_df, unmatched_df = split_by_bloom_filter(left_df, right_df, "id")
    assert (
        2000 <= candidates_df.count() < 2020
        and unmatched_df.filter("id % 10 = 0").isEmpty()
    )
    assert collect_sorted_rows(
        anti_join_large(left_df, right_df, ["id"])
    ) == collect_sorted_rows(left_df.filter("id % 10 > 0"))


def test_large_batch_is_not_shuffled_per_dimension_key(shop, once, monkeypatch):
    warehouse = create_loaded_warehouse(shop.source(), loads=())
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 100)
    update_payload = make_payload(
        1, "U", "Orders", OrderID=3, CustomerID="B", ShipVia=2, ShipCountry="Peru"
    )
    shop.add("cdc_messages", make_broker_record(1, update_payload))
    with plans_of_writes("fact_orders") as plans:
        await_streams(
            start_consumer(shop.source().stream("cdc_messages"), warehouse, once)
        )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    keys = [
        "product_key",
        "customer_key",
        "employee_key",
        "shipper_key",
        "geography_key",
    ]
    order_df = WarehouseStarSchema(warehouse).live_rows().filter("order_id = 3")
    assert collect_sorted_rows(order_df, *keys) == [
        (product_key, 1, 0, 1, 1) for product_key in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    "query",
    [
        streams.dual_path_merge,
        streams.cdc_relay_stream,
        streams.dim_concurrent_writers,
    ],
)
def test_job_shuffles_lines_once_for_key_lookup_and_write(shop, monkeypatch, query):
    assert_shuffles_lines_once(shop, monkeypatch, query)


def test_published_messages_use_zstd_compression(tables, root, once):
    topics = FolderTopics(root / "topics")
    tables.add("cdc_changes", make_cdc_row(1, 4, "Orders", order_id=4))
    await_streams(start_publisher(tables.source().stream("cdc_changes"), topics, once))
    file_metadata = map(pq.read_metadata, Path(topics.folder.path).rglob("*.parquet"))
    assert [
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    ] == ["ZSTD"]
    assert collect_sorted_rows(topics.read(), "msg_key") == [("4",)]


def test_brief_pushdown_filter_limits_in_list_and_keeps_all_matches(spark):
    df = spark.range(0, 1000, 10)
    (predicate,) = build_pushdown_filters(df, ["id"], brief=True)
    assert df.filter(predicate).count() == 100
    assert spark.range(1000).filter(predicate).count() == 10 + 909


def test_record_log_append_shuffles_once(tables, root):
    log = RecordLog(root / "records", RECORD_METADATA_COLUMNS, clock="received_at")
    tables.add(
        "cdc_messages",
        *(make_broker_record(offset, None) for offset in (1, 2, 1, 70_000)),
    )
    with plans_of_writes("records") as plans:
        assert log.add(tables.source().table("cdc_messages")) == 3
    assert [count_shuffles_per_scan(plan, "offset_no") for plan in plans] == [[1]]


def test_skew_detection_counts_regular_orders_by_id_range(spark, monkeypatch):
    monkeypatch.setattr(fan_out, "freeze", freeze_spy := Mock(wraps=checkpoints.freeze))
    orders_df = spark.range(-100, 100).toDF("order_id")
    assert (
        fan_out.find_skewed_or_duplicate_orders(
            orders_df, orders_df.union(orders_df)
        ).count
        == 0
    )
    (freeze_call,) = freeze_spy.call_args_list
    assert "hashpartitioning(run#" in get_physical_plan(*freeze_call.args)
