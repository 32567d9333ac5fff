"""The end-to-end batch pipeline, from source extracts to an up-to-date star schema."""

from starloom.plans.incremental import load_changes
from starloom.plans.initial_load import load_initial_fact
from starloom.plans.nightly import run_nightly
from starloom.plans.staging import StagingArea, stage_extracts
from starloom.session import run_in_parallel
from starloom.sources.readers import Source
from starloom.storage.load_log import require_success
from starloom.warehouse.tables import Warehouse


def run_batch_path(
    source: Source, warehouse: Warehouse, extract_lsn: str | None = None
) -> None:
    """Stage the source, load the dimension and fact tables, and merge subsequent CDC changes.

    Staging holds only the latest extract, so dimensions are backfilled directly from the source.
    The full fact load runs only once. Safe to rerun after an interruption at any stage.
    """
    staging = StagingArea(source.spark, (warehouse.root / "staging").path)
    run_in_parallel(
        source.spark,
        warehouse.calendar,
        lambda: require_success(stage_extracts(source, staging)),
        lambda: run_nightly(source, warehouse),
    )
    if warehouse.batch_cursor.read() is None:
        load_initial_fact(staging, warehouse, extract_lsn)
    load_changes(source.table("cdc_changes"), warehouse, runs_per_window=None)
