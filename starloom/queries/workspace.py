"""Temporary warehouses and working directories for queries that write intermediate data."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from starloom.plans.initial_load import load_initial_fact
from starloom.plans.nightly import FACT_LOADS, run_nightly
from starloom.sources.readers import Source
from starloom.storage.checkpoints import new_temp_path
from starloom.storage.files import Location
from starloom.streaming.runner import StreamRunner
from starloom.warehouse.tables import Warehouse


def new_temp_location(spark: SparkSession) -> Location:
    """An unused folder below ``spark.checkpoint.dir``."""
    return Location(spark, new_temp_path(spark, "starloom"))


def create_warehouse(source: Source, loads: Collection[str] = ()) -> Warehouse:
    """Create a temporary warehouse and run the nightly ``loads`` over all extracts."""
    warehouse = Warehouse(source.spark, new_temp_location(source.spark).path)
    run_nightly(source, warehouse, loads=loads)
    return warehouse


def create_loaded_warehouse(
    source: Source, loads: Collection[str] = FACT_LOADS
) -> Warehouse:
    """Create a temporary warehouse, then run the nightly ``loads`` and the initial fact load.

    If ``loads`` is empty, every dimension member referenced by a later change becomes a placeholder.
    """
    warehouse = create_warehouse(source, loads)
    load_initial_fact(source, warehouse)
    return warehouse


def create_available_now_runner(root: Location) -> StreamRunner:
    """Create a stream runner that processes the available input and checkpoints under ``root``."""
    return StreamRunner(root / "progress", poll_seconds=None)
