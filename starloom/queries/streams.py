"""Queries that run the streaming jobs over all available input and return the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.positions import lsn_of
from starloom.plans.incremental import load_changes
from starloom.plans.initial_load import load_initial_fact
from starloom.plans.nightly import run_nightly
from starloom.queries.facts import LINE_AND_ORDER_VALUES
from starloom.queries.workspace import (
    create_loaded_warehouse,
    new_temp_location,
    create_warehouse,
    create_available_now_runner,
)
from starloom.reports.audits import dimension_integrity
from starloom.reports.customers import totals_by_country
from starloom.session import run_in_parallel
from starloom.sources import extracts
from starloom.sources.messages import decode, lsn_version
from starloom.sources.readers import FolderSource
from starloom.sources.schemas import MASTER_TABLES
from starloom.sources.topics import FolderTopics
from starloom.storage.record_log import RECORD_ID_COLUMNS
from starloom.streaming import consumer, event_logs, relay
from starloom.streaming.live_figures import LiveRevenue, LiveTraffic
from starloom.streaming.publisher import sequence_by_commit_order, start_publisher
from starloom.streaming.runner import await_streams
from starloom.warehouse.model import LINE_KEY, SUPPLIER
from starloom.warehouse.star import WarehouseStarSchema


def cdc_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid CDC messages into typed columns."""
    valid_messages = decode(FolderSource(spark, folder).table("cdc_messages")).filter(
        "reason IS NULL"
    )
    return (
        extracts.build_order_headers(valid_messages)
        .select(
            *RECORD_ID_COLUMNS,
            "source_table",
            "op",
            "lsn",
            lsn_version().alias("version"),
            F.col("event_ts").alias("published_at"),
            "order_id",
            "product_id",
            "supplier_id",
            "customer_id",
            "ship_name",
            "ship_address",
            "order_date_key",
            "shipped_date_key",
            "freight",
            "unit_price",
            "quantity",
            "discount",
        )
        .distinct()
    )


def cdc_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the records the consumer cannot apply and return them with the rejection reason."""
    quarantine = event_logs.get_quarantine_log(new_temp_location(spark))
    records = FolderSource(spark, folder).table("cdc_messages")
    quarantine.add(decode(records).filter("reason IS NOT NULL"))
    return quarantine.read().select(
        *RECORD_ID_COLUMNS, "reason", "payload", "received_at"
    )


def cdc_publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the captured changes and read them back from the topics, in commit order per key."""
    root = new_temp_location(spark)
    topics = FolderTopics(root / "topics")
    change_rows = FolderSource(spark, folder).stream("cdc_changes")
    await_streams(
        start_publisher(change_rows, topics, create_available_now_runner(root))
    )
    messages = decode(topics.read()).selectExpr(
        "topic",
        "msg_key",
        "sequence",
        "op",
        "source_table",
        "lsn",
        "product_id",
        "coalesce(message.after.Freight, message.after.UnitPrice) AS amount_text",
        "message.after.OrderDate AS order_date_text",
    )
    return sequence_by_commit_order(messages).select(
        "topic", "msg_key", "key_seq", *messages.columns[3:]
    )


def cdc_consume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply CDC messages on top of the initial load and return the active fact rows."""
    source = FolderSource(spark, folder)
    warehouse = create_loaded_warehouse(source)
    records = source.stream("cdc_messages")
    runner = create_available_now_runner(warehouse.root)
    await_streams(
        consumer.start_consumer(records, warehouse, runner, consumer.merge_orders)
    )
    id_columns = ["customer_id", "employee_id", "shipper_id"]
    return (
        WarehouseStarSchema(warehouse)
        .live_rows()
        .select(*LINE_KEY, *id_columns, *LINE_AND_ORDER_VALUES)
    )


def dual_path_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stream, then the batch job's older changes, and return the active fact rows."""
    source = FolderSource(spark, folder)
    warehouse = create_loaded_warehouse(source, loads=())
    records = source.stream("cdc_messages")
    runner = create_available_now_runner(warehouse.root)
    await_streams(
        consumer.start_consumer(records, warehouse, runner, consumer.merge_orders)
    )
    load_changes(source.table("cdc_changes"), warehouse, runs_per_window=None)
    lsn_columns = [
        lsn_of(f"{prefix}_position").alias(f"{prefix}_lsn")
        for prefix in ("line", "header")
    ]
    active_rows = WarehouseStarSchema(warehouse).live_rows()
    return active_rows.select(
        *LINE_KEY, "unit_price", "quantity", "freight", *lsn_columns
    )


def cdc_relay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and consume the captured changes, then total active fact rows by ship-to country."""
    source = FolderSource(spark, folder)
    warehouse = create_loaded_warehouse(source)
    topics = FolderTopics(warehouse.root / "topics")
    checkpoint_dir = warehouse.root / "progress"
    relay.relay_backlog(source.stream("cdc_changes"), topics, warehouse, checkpoint_dir)
    return totals_by_country(WarehouseStarSchema(warehouse))


def dim_concurrent_writers(spark: SparkSession, folder: str) -> DataFrame:
    """Run all nightly loads after the first concurrently with the consumer, then audit the dimensions."""
    source = FolderSource(spark, folder)
    warehouse = create_warehouse(source)
    run_nightly(source, warehouse, min(source.nights(*MASTER_TABLES), default=None))
    load_initial_fact(source, warehouse)
    records = source.stream("cdc_messages")
    runner = create_available_now_runner(warehouse.root)
    run_in_parallel(
        spark,
        lambda: consumer.run_consumer(records, warehouse, runner, pauses=()),
        lambda: run_nightly(source, warehouse),
    )
    return dimension_integrity(warehouse)


def supplier_delete_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each supplier's latest version after the stream has expired deleted suppliers."""
    source = FolderSource(spark, folder)
    warehouse = create_warehouse(source, [SUPPLIER.table_name])
    records = source.stream("cdc_messages")
    runner = create_available_now_runner(warehouse.root)
    await_streams(
        consumer.start_consumer(records, warehouse, runner, consumer.retire_suppliers)
    )
    latest_versions = warehouse[SUPPLIER].newest()
    return latest_versions.select(
        "supplier_id", "company_name", "start_date", "end_date", "is_current"
    )


def stream_product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each streamed order line upsert with its current product or an inferred placeholder."""
    source = FolderSource(spark, folder)
    warehouse = create_warehouse(source, ["dim_products"])
    records = source.stream("cdc_messages")
    runner = create_available_now_runner(warehouse.root)
    await_streams(consumer.start_product_lookup(records, warehouse, runner))
    return consumer.enriched_lines(warehouse).read().drop("received_at")


def consumer_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log with the status and latency of each message."""
    root = new_temp_location(spark)
    records = FolderSource(spark, folder).stream("cdc_messages")
    await_streams(
        event_logs.start_event_log(records, root, create_available_now_runner(root))
    )
    entries = event_logs.event_log(root).read()
    return entries.selectExpr(
        *RECORD_ID_COLUMNS,
        "op",
        "source_table",
        "order_id",
        "product_id",
        "lsn",
        "event_ts",
        "received_at AS processed_ts",
        "latency_ms",
        "status",
        "error",
    )


def event_mirror_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order events to the event mirror and read them back."""
    root = new_temp_location(spark)
    records = FolderSource(spark, folder).stream("cdc_messages")
    await_streams(
        event_logs.start_event_mirror(records, root, create_available_now_runner(root))
    )
    events = event_logs.event_mirror(root).read()
    return events.selectExpr(
        *RECORD_ID_COLUMNS,
        "date(event_ts) AS event_date",
        "event_ts",
        "op",
        "source_table",
        "lsn",
        "order_id",
        "product_id",
        "latency_ms",
    )


def stream_events_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed order events by event-time minute and operation."""
    return _run_traffic_stream(spark, folder).events_per_minute()


def stream_latency_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaming latency metrics by event-time minute."""
    return _run_traffic_stream(spark, folder).latency_per_minute()


def stream_live_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per product, updated incrementally from the stream of fact versions."""
    root = new_temp_location(spark)
    versions = FolderSource(spark, folder).stream("fact_versions")
    revenue = LiveRevenue(root)
    await_streams(revenue.start(versions, create_available_now_runner(root)))
    return revenue.per_product()


def _run_traffic_stream(spark: SparkSession, folder: str) -> LiveTraffic:
    root = new_temp_location(spark)
    traffic = LiveTraffic(root)
    await_streams(
        traffic.start(
            FolderSource(spark, folder).stream("cdc_messages"),
            create_available_now_runner(root),
        )
    )
    return traffic
