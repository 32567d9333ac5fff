"""Test full and incremental fact loads, including interruptions and reruns."""

from datetime import timedelta

import pytest
from starloom.plans import version_log
from starloom.plans.dimensions import load_products
from starloom.sources.readers import FolderSource
from starloom.warehouse.model import PRODUCT
from starloom.warehouse.star import WarehouseStarSchema
from tests.comparison import collect_sorted_rows
from tests.failures import stop_before_commit
from tests.source_folder import NOON, make_order_line, lsn

DELETE, INSERT, BEFORE, AFTER = 1, 2, 3, 4


@pytest.fixture
def extracted(tables):
    """Source tables where order 1 has two lines, order 2 has none and order 3 is an orphan line."""
    tables.add(
        "src_orders",
        {"order_id": 1, "ship_name": "a"},
        {"order_id": 2, "ship_name": "b"},
    )
    tables.add(
        "src_order_details",
        make_order_line(1, 10),
        make_order_line(1, 11),
        make_order_line(3, 10),
    )
    return tables


def collect_active_lines(warehouse):
    lines_df = WarehouseStarSchema(warehouse).live_rows()
    return collect_sorted_rows(
        lines_df, "order_id", "product_id", "quantity", "ship_name"
    )


def space_changes_hourly(*changes):
    """Set ``commit_ts`` to n hours after noon for LSN n, so each commit gets its own window."""
    return [
        {**row, "commit_ts": NOON + timedelta(hours=int(row["lsn"], 16))}
        for row in changes
    ]


def test_version_log_compaction_is_safe_to_interrupt_and_rerun(root, odd_folder):
    log_df = FolderSource(root.spark, odd_folder).table("fact_versions")
    table = version_log.compact_log(log_df, root / "log")
    with stop_before_commit("log"):
        version_log.compact_log(table.read(), root / "log")
    compacted_df = table.read().drop("rows_dropped")
    assert collect_sorted_rows(
        version_log.live_rows(compacted_df)
    ) == collect_sorted_rows(version_log.live_rows(log_df))
    rerun_df = version_log.compact_log(table.read(), root / "log").read()
    assert collect_sorted_rows(rerun_df, "count(*)", "sum(rows_dropped)") == [
        (compacted_df.count(), 0)
    ]
