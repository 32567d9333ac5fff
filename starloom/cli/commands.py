"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import DateRange, utc_now
from starloom.lake import photos
from starloom.plans import dimensions
from starloom.plans.batch_path import run_batch_path
from starloom.plans.export import (
    DatabaseTarget,
    FolderTarget,
    export_changes,
    load_and_export,
)
from starloom.plans.incremental import load_changes
from starloom.plans.initial_load import load_initial_fact
from starloom.plans.maintenance import compact_warehouse
from starloom.plans.nightly import run_each_night, run_nightly
from starloom.plans.staging import StagingArea, count_rows, stage_extracts
from starloom.reports import catalog
from starloom.sources.readers import DatabaseSource, FolderSource, Source
from starloom.sources.topics import FolderTopics, KafkaTopics, Topics
from starloom.storage.files import Location
from starloom.storage.load_log import require_success
from starloom.streaming.consumer import run_consumer
from starloom.streaming.event_logs import start_event_mirror
from starloom.streaming.live_figures import LiveTraffic
from starloom.streaming.publisher import poll_and_publish, start_publisher
from starloom.streaming.relay import live_relay, relay_backlog
from starloom.streaming.runner import StreamRunner, await_streams
from starloom.warehouse.model import DIMENSIONS, ScdType
from starloom.warehouse.star import WarehouseStarSchema
from starloom.warehouse.tables import Warehouse

VERSIONED_DIMENSIONS = {
    dim.name: dim for dim in DIMENSIONS if dim.history is ScdType.VERSIONED
}


def smoke(spark: SparkSession, args: Namespace) -> None:
    """Read the source tables the same way the loads do and print their row counts."""
    count_rows(_source(spark, args), args.tables).show(truncate=False)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staging tables with the latest source extract."""
    require_success(
        stage_extracts(_source(spark, args), StagingArea(spark, args.staging))
    )


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Load the dimensions and bridge table up to the run date, including their dependencies."""
    run_loads = run_nightly if args.catch_up else run_each_night
    run_loads(
        _source(spark, args), _create_warehouse(spark, args), args.run_date, args.loads
    )


def retire_vanished(spark: SparkSession, args: Namespace) -> None:
    """Close dimension members that are missing from the last loaded nightly extract."""
    source = _source(spark, args)
    warehouse = _create_warehouse(spark, args)
    for name in args.dimensions:
        closed_count = dimensions.close_missing_members(
            source, warehouse[VERSIONED_DIMENSIONS[name]]
        )
        print(f"{name}: {closed_count} closed")


def initial_load(spark: SparkSession, args: Namespace) -> None:
    """Run a full load of the order-line fact table and initialize the batch cursor."""
    load_initial_fact(
        _source(spark, args), _create_warehouse(spark, args), args.extract_lsn
    )


def incremental(spark: SparkSession, args: Namespace) -> None:
    """Merge CDC changes after the batch cursor into the fact table."""
    changes_df = _source(spark, args).table("cdc_changes")
    warehouse = _create_warehouse(spark, args)
    load_changes(
        changes_df, warehouse, args.after_lsn, args.to_lsn, args.runs_per_window
    )


def batch(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the full batch pipeline: staging, dimensions, fact table and CDC changes."""
    run_batch_path(
        _source(spark, args), _create_warehouse(spark, args), args.extract_lsn
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Append new rows to an external warehouse. If a source is given, run pending loads first."""
    warehouse = _create_warehouse(spark, args)
    if args.to_database:
        target = DatabaseTarget(spark, args.to_database["options"], args.name)
    else:
        target = FolderTarget(Location(spark, args.to), args.name)
    if args.source or args.staged or args.database:
        load_and_export(_source(spark, args), warehouse, target)
    else:
        export_changes(warehouse, target)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish CDC changes as messages to the topics."""
    source = _source(spark, args)
    topics = _create_topics(spark, args)
    runner = _create_runner(spark, args)
    if isinstance(source, FolderSource):
        await_streams(start_publisher(source.stream("cdc_changes"), topics, runner))
    else:
        poll_and_publish(source, topics, runner)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Apply messages to the fact and supplier tables, with retries, quarantine and logging."""
    run_consumer(
        _create_topics(spark, args).stream(),
        _create_warehouse(spark, args),
        _create_runner(spark, args),
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Mirror the order topics and track their traffic metrics, independently of the consumer."""
    records_df = _create_topics(spark, args).stream()
    runner = _create_runner(spark, args)
    root = _create_warehouse(spark, args).root
    await_streams(
        start_event_mirror(records_df, root, runner),
        LiveTraffic(root).start(records_df, runner),
    )


def relay(spark: SparkSession, args: Namespace) -> None:
    """Run the publisher and the consumer in one application."""
    changes_df = FolderSource(spark, args.source).stream("cdc_changes")
    topics = _create_topics(spark, args)
    warehouse = _create_warehouse(spark, args)
    runner = _create_runner(spark, args)
    if args.once:
        relay_backlog(changes_df, topics, warehouse, runner.progress)
    else:
        with live_relay(changes_df, topics, warehouse, runner) as queries:
            await_streams(*queries)


def export_photos(spark: SparkSession, args: Namespace) -> None:
    """Export employee photos to the data lake as PNG objects, with a catalog."""
    employees_df = _source(spark, args).latest_extract("src_employees")
    print(photos.export_photos(employees_df, Location(spark, args.lake), args.base_url))


def link_photos(spark: SparkSession, args: Namespace) -> None:
    """Load photo catalogs and link current employees to their latest upload."""
    entries_df = photos.read_catalog(spark, *args.catalogs, arrays=args.arrays)
    print(photos.link_photos(entries_df, _create_warehouse(spark, args)))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the changed data in each table and log, and print the obsolete directories."""
    retention_start = args.keep_log_days and utc_now().date() - timedelta(
        days=args.keep_log_days
    )
    for path in compact_warehouse(_create_warehouse(spark, args), retention_start):
        print(path)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a sales or operations report on the warehouse."""
    period = DateRange(args.first_day, args.last_day)
    _write_output(
        catalog.build_report(args.name, _create_warehouse(spark, args), period), args
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the warehouse against its source."""
    _write_output(
        catalog.AUDITS[args.name](_source(spark, args), _create_warehouse(spark, args)),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the warehouse tables and the order_lines_flat view."""
    WarehouseStarSchema(_create_warehouse(spark, args)).create_views()
    _write_output(spark.sql(args.statement), args)


def _source(spark: SparkSession, args: Namespace) -> Source:
    if args.database:
        extract_date = args.run_date or utc_now().date()
        return DatabaseSource(spark, extract_date=extract_date, **args.database)
    return (
        StagingArea(spark, args.staged)
        if args.staged
        else FolderSource(spark, args.source)
    )


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _create_topics(spark: SparkSession, args: Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(spark, args.kafka, args.kafka_options)
    return FolderTopics(Location(spark, args.topics))


def _create_runner(spark: SparkSession, args: Namespace) -> StreamRunner:
    return StreamRunner(
        Location(spark, args.progress), None if args.once else args.poll_seconds
    )


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    elif args.output_database:
        df.write.save(format="jdbc", mode="append", **args.output_database["options"])
    else:
        df.show(args.rows, truncate=False)
