"""Persisted streaming aggregates that stay exact with late and duplicate input.

A watermark would drop data that arrives past its threshold, and streaming state without one is
unbounded. State is therefore stored in tables, and each micro-batch rewrites only the affected
groups.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import floor_time
from starloom.functions.measures import line_total
from starloom.operators.versions import get_latest_records
from starloom.plans.version_log import PRECEDENCE
from starloom.sources.messages import order_events
from starloom.storage.checkpoints import MaterializedFrame, freeze
from starloom.storage.files import Location
from starloom.storage.record_log import RECORD_METADATA_COLUMNS, RecordLog
from starloom.storage.table import TableLayout, Snapshot, Table
from starloom.streaming.runner import StreamRunner
from starloom.warehouse.model import LINE_KEY, ORDER_SHARD

_EVENT_COLUMNS = {
    **RECORD_METADATA_COLUMNS,
    "minute": "timestamp_ntz",
    "op": "string",
    "latency_ms": "double",
}

_TRAFFIC_LAYOUT = TableLayout(
    {
        "minute": "timestamp_ntz",
        "op": "string",
        "events": "bigint",
        "total_latency_ms": "double",
        "max_latency_ms": "double",
        "version": "bigint",
    },
    ["minute", "op"],
)

# Use decimals so that retracting an amount leaves no rounding error in the total.
_AMOUNT_TYPE = "decimal(38,10)"

_LATEST_VERSIONS_LAYOUT = TableLayout(
    {
        **dict.fromkeys([*LINE_KEY, *PRECEDENCE], "bigint"),
        "is_deleted": "int",
        "quantity": "int",
        "amount": _AMOUNT_TYPE,
    },
    LINE_KEY,
    PRECEDENCE,
    shard=ORDER_SHARD,
)

# Each active order line's contribution to its product's totals. The lines_with_* counts
# distinguish a sum with no non-null inputs from a sum of zero.
_MEASURE_EXPRESSIONS = {
    "live_lines": "1",
    "lines_with_units": "int(quantity IS NOT NULL)",
    "units": "coalesce(quantity, 0)",
    "lines_with_revenue": "int(amount IS NOT NULL)",
    "revenue": "coalesce(amount, 0)",
}

_TOTALS_LAYOUT = TableLayout(
    {
        **dict.fromkeys(["product_id", *_MEASURE_EXPRESSIONS, "version"], "bigint"),
        "revenue": _AMOUNT_TYPE,
    },
    ["product_id"],
)


class LiveTraffic:
    """Order event counts and latency, aggregated by event-time minute and operation."""

    def __init__(self, root: Location):
        self.seen = RecordLog(root / "traffic_events", _EVENT_COLUMNS, clock="minute")
        self.minutes = Table(root / "traffic_per_minute", _TRAFFIC_LAYOUT)

    def start(self, records_df: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start a streaming query that updates the traffic aggregates."""
        events_df = order_events(records_df).withColumn(
            "minute", floor_time("event_ts")
        )
        return runner.start(
            "live_traffic", events_df.select(*_EVENT_COLUMNS), self._add
        )

    def events_per_minute(self) -> DataFrame:
        """Return the event count per minute and operation."""
        return (
            self.minutes.read()
            .filter("op IS NOT NULL")
            .select("minute", "op", "events")
        )

    def latency_per_minute(self) -> DataFrame:
        """Return the event count and the average and maximum latency per minute."""
        return (
            self.minutes.read()
            .groupBy("minute")
            .agg(
                F.expr("sum(events) AS events"),
                F.expr("sum(total_latency_ms) / sum(events) AS avg_latency_ms"),
                F.expr("max(max_latency_ms) AS max_latency_ms"),
            )
        )

    def _add(self, batch_df: DataFrame) -> None:
        events = freeze(
            batch_df, since=F.min("minute"), days=F.collect_set(F.to_date("minute"))
        )
        if not events.count:
            return
        self.seen.add(events.rows)
        recent_events_df = self.seen.read(**events.measures)
        aggregates_df = (
            events.matching(recent_events_df, ["minute"])
            .groupBy("minute", "op")
            .agg(
                F.expr("count(*) AS events"),
                F.expr("sum(latency_ms) AS total_latency_ms"),
                F.expr("max(latency_ms) AS max_latency_ms"),
            )
        )
        self.minutes.append(aggregates_df)
        self.minutes.tidy()


class LiveRevenue:
    """Revenue per product, maintained incrementally from a stream of fact versions."""

    def __init__(self, root: Location):
        self.winners = Table(root / "revenue_lines", _LATEST_VERSIONS_LAYOUT)
        self.totals = Table(root / "revenue_per_product", _TOTALS_LAYOUT)

    def start(self, versions_df: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start a query that updates the totals, retracting superseded and deleted versions."""
        lines_df = versions_df.withColumns(
            {
                "amount": line_total().cast(_AMOUNT_TYPE),
                "quantity": F.expr("int(quantity)"),
            }
        )
        return runner.start(
            "live_revenue", lines_df.select(*_LATEST_VERSIONS_LAYOUT.columns), self._add
        )

    def per_product(self) -> DataFrame:
        """Return the line count, units and revenue for each product with active order lines."""
        return (
            self.totals.read()
            .filter("live_lines > 0")
            .selectExpr(
                "product_id",
                "live_lines",
                "IF(lines_with_units > 0, units, NULL) AS units",
                "IF(lines_with_revenue > 0, double(revenue), NULL) AS revenue",
            )
        )

    def _add(self, batch_df: DataFrame) -> None:
        shards = F.expr(f"collect_set({ORDER_SHARD})")
        candidates = freeze(
            get_latest_records(batch_df, LINE_KEY, PRECEDENCE), shards=shards
        )
        if candidates.count:
            self.winners.update(partial(self._replace_winners, candidates))
            self.winners.tidy()
            self.totals.tidy()

    def _replace_winners(
        self, candidates: MaterializedFrame, latest_versions: Snapshot
    ) -> None:
        """Commit the updated totals, then upsert the latest line versions they reflect.

        If the query stops between the two commits, the batch is replayed against the same stored
        versions, and the batch number in the totals' metadata prevents double counting.
        """
        stored_df = candidates.matching(
            latest_versions.log(candidates.measures["shards"]), LINE_KEY
        )
        old_df = get_latest_records(stored_df, LINE_KEY, PRECEDENCE).selectExpr(
            *LINE_KEY, "struct(*) AS old"
        )
        changes = freeze(
            candidates.rows.selectExpr(*LINE_KEY, "struct(*) AS new")
            .join(old_df, LINE_KEY, "left")
            .filter(
                "old IS NULL OR (new.version, new.write_no) > (old.version, old.write_no)"
            )
        )
        if not changes.count:
            return
        batch_no = latest_versions.notes.get("batches", 0) + 1
        totals = self.totals.snapshot()
        if totals.notes.get("batches") != batch_no:
            totals.append(
                totals.write(_compute_updated_totals(totals, changes)), batches=batch_no
            )
        latest_versions.append(
            latest_versions.write(changes.rows.select("new.*")), batches=batch_no
        )


def _compute_updated_totals(totals: Snapshot, changes: MaterializedFrame) -> DataFrame:
    def compute_deltas(struct_col: str, sign: str) -> DataFrame:
        signed_exprs = [
            f"{sign}{sql} AS {name}" for name, sql in _MEASURE_EXPRESSIONS.items()
        ]
        active_df = changes.rows.select(f"{struct_col}.*").filter("is_deleted = 0")
        return active_df.selectExpr("product_id", *signed_exprs)

    return (
        changes.matching(totals.read().drop("version"), ["product_id"])
        .unionByName(compute_deltas("new", "+"))
        .unionByName(compute_deltas("old", "-"))
        .groupBy("product_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _MEASURE_EXPRESSIONS))
    )
