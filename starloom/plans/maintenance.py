"""Table maintenance that can run concurrently with batch loads and streaming jobs."""

from datetime import date

from starloom.plans.merge import merge_stored_images
from starloom.streaming import consumer, event_logs, relay
from starloom.streaming.live_figures import LiveRevenue, LiveTraffic
from starloom.warehouse.tables import Warehouse


def compact_warehouse(
    warehouse: Warehouse, log_retention_cutoff: date | None = None
) -> list[str]:
    """Compact every table and log in the warehouse, and return the unreferenced directories.

    Log entries dated before ``log_retention_cutoff`` are expired. No files are deleted.
    """
    # Finish any interrupted merge first, as it still needs its directory of CDC row images.
    merge_stored_images(warehouse)
    root = warehouse.root
    traffic = LiveTraffic(root)
    revenue = LiveRevenue(root)
    logs = [
        event_logs.get_quarantine_log(root),
        event_logs.event_log(root),
        event_logs.event_mirror(root),
        event_logs.AttemptLog(root),
        consumer.enriched_lines(warehouse),
        relay.get_arrival_log(warehouse),
        traffic.seen,
    ]
    for log in logs if log_retention_cutoff else ():
        log.expire(log_retention_cutoff)
    metric_tables = [traffic.minutes, revenue.winners, revenue.totals]
    tables = [*warehouse.tables(), *metric_tables, *(log.table for log in logs)]
    for table in tables:
        table.compact()
    return [path for table in tables for path in table.unlisted_parts()]
