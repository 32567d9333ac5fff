"""Apply CDC messages to the warehouse as they arrive."""

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.lookups import lookup
from starloom.plans.merge import images_of_messages, merge_images
from starloom.session import run_in_parallel
from starloom.sources.changes import LINES, SUPPLIERS
from starloom.sources.messages import decode, decode_envelope
from starloom.sources.schemas import MONEY_TYPE
from starloom.storage.checkpoints import MaterializedFrame, freeze
from starloom.storage.record_log import RECORD_METADATA_COLUMNS, RecordLog
from starloom.streaming.event_logs import (
    AttemptLog,
    get_quarantine_log,
    start_event_log,
)
from starloom.streaming.runner import StreamRunner, await_streams
from starloom.warehouse.member_keys import with_member_keys
from starloom.warehouse.model import PRODUCT, SUPPLIER
from starloom.warehouse.tables import Warehouse

# Backoff in seconds before each retry of a failed write, about 30 minutes in total.
RETRY_DELAYS = (1, 2, 5, 10, 30, *[60] * 30)

# Writes a batch of decoded messages to a warehouse. Must be idempotent.
BatchHandler = Callable[[Warehouse, MaterializedFrame], object]

_LAST_RECEIVED_DATE_SQL = "date(max(received_at))"
_IS_SUPPLIER_DELETE = f"reason IS NULL AND source_table = '{SUPPLIERS}' AND op = 'D'"

logger = logging.getLogger(__name__)


def merge_orders(warehouse: Warehouse, messages: MaterializedFrame) -> None:
    """Merge order and order line messages into the fact table and quarantine invalid records."""
    df, metrics = messages.rows, messages.measures
    jobs = [lambda: merge_images(warehouse, images_of_messages(df), metrics["today"])]
    if metrics["rejected"]:
        jobs.append(
            lambda: get_quarantine_log(warehouse.root).add(
                df.filter("reason IS NOT NULL")
            )
        )
    merge_result, *_ = run_in_parallel(warehouse.spark, *jobs)
    logger.info(
        "%d records, %d rejected: %s", messages.count, metrics["rejected"], merge_result
    )


def retire_suppliers(warehouse: Warehouse, messages: MaterializedFrame) -> None:
    """Expire each deleted supplier's current version as of the date the delete was received.

    Nightly extracts cover new and changed suppliers, but merging them does not detect deletes.
    """
    if messages.measures["supplier_deletes"]:
        deletes_df = messages.rows.filter(_IS_SUPPLIER_DELETE)
        warehouse[SUPPLIER].retire(
            deletes_df.selectExpr(
                "supplier_id", "date(received_at) AS deleted_on", "lsn"
            )
        )


def apply_messages(warehouse: Warehouse, messages: MaterializedFrame) -> None:
    """Apply order changes, order line changes and supplier deletes."""
    jobs = (
        partial(handler, warehouse, messages)
        for handler in (merge_orders, retire_suppliers)
    )
    run_in_parallel(warehouse.spark, *jobs)


def with_retries(
    handler: BatchHandler, pauses: Sequence[float] = RETRY_DELAYS
) -> BatchHandler:
    """Wrap ``handler`` to retry after each delay in ``pauses``, logging attempts to ``AttemptLog``.

    Success is logged only after the write completes. If the final attempt fails, its error stops
    the stream.
    """

    def log_attempt(
        warehouse: Warehouse, messages: MaterializedFrame, error: Exception | None
    ) -> None:
        try:
            AttemptLog(warehouse.root).note(
                messages.rows.filter("reason IS NULL"), error
            )
        except Exception:
            logger.warning("an attempt could not be logged", exc_info=True)

    def apply_with_retries(warehouse: Warehouse, messages: MaterializedFrame) -> None:
        for delay in (*pauses, None):
            try:
                handler(warehouse, messages)
                break
            except Exception as error:
                log_attempt(warehouse, messages, error)
                if delay is None:
                    raise
                logger.warning(
                    "a write failed, and is tried again in %s s: %s", delay, error
                )
                time.sleep(delay)
        log_attempt(warehouse, messages, None)

    return apply_with_retries


def start_consumer(
    records_df: DataFrame,
    warehouse: Warehouse,
    runner: StreamRunner,
    handler: BatchHandler = apply_messages,
) -> StreamingQuery:
    """Start a stream that decodes each micro-batch once and passes it to ``handler``."""

    def process_batch(batch_df: DataFrame) -> None:
        delete_count = F.expr(f"count_if({_IS_SUPPLIER_DELETE})")
        measures = {
            "rejected": F.count("reason"),
            "today": F.expr(_LAST_RECEIVED_DATE_SQL),
        }
        handler(warehouse, freeze(batch_df, supplier_deletes=delete_count, **measures))

    rejected_payload = F.expr("IF(reason IS NULL, NULL, payload)")
    decoded_df = (
        decode(records_df).withColumn("payload", rejected_payload).drop("message")
    )
    return runner.start("consumer", decoded_df, process_batch)


def run_consumer(
    records_df: DataFrame,
    warehouse: Warehouse,
    runner: StreamRunner,
    pauses: Sequence[float] = RETRY_DELAYS,
) -> None:
    """Run the consumer and event log until they terminate, with ``pauses`` as write retry delays.

    The event log is a separate stream. If it fails, the consumer keeps running and the log catches
    up from its own checkpoint on the next start.
    """
    log_query = start_event_log(records_df, warehouse.root, runner)
    try:
        await_streams(
            start_consumer(
                records_df, warehouse, runner, with_retries(apply_messages, pauses)
            )
        )
        with suppress(StreamingQueryException):
            log_query.awaitTermination()
    finally:
        log_query.stop()
        if error := log_query.exception():
            logger.warning("the event log is behind: %s", error)


def enriched_lines(warehouse: Warehouse) -> RecordLog:
    """Return the log of enriched order lines written by ``start_product_lookup``."""
    columns = {
        **RECORD_METADATA_COLUMNS,
        "order_id": "bigint",
        "product_id": "bigint",
        "product_key": "bigint",
        "product_name": "string",
        "category_name": "string",
        "list_price": MONEY_TYPE,
        "is_inferred": "int",
    }
    return RecordLog(warehouse.root / "enriched_lines", columns, clock="received_at")


def start_product_lookup(
    records_df: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Start logging each upserted order line with its current product or a new inferred member."""
    product_dim = warehouse[PRODUCT]

    def enrich_batch(batch_df: DataFrame) -> None:
        lines = freeze(batch_df, today=F.expr(_LAST_RECEIVED_DATE_SQL))
        if not lines.count:
            return
        keyed_lines_df = with_member_keys(lines, [product_dim], lines.measures["today"])
        versions_df = lines.matching(product_dim.read(), ["product_id"]).drop(
            "product_id", "version"
        )
        products_df = versions_df.withColumnRenamed("unit_price", "list_price")
        enriched_lines(warehouse).add(
            lookup(keyed_lines_df, products_df, [PRODUCT.key])
        )

    lines_df = decode_envelope(records_df).filter(
        f"reason IS NULL AND source_table = '{LINES}'"
    )
    upserts_df = lines_df.filter("op <> 'D'").select(
        *RECORD_METADATA_COLUMNS, "order_id", "product_id"
    )
    return runner.start("product_lookup", upserts_df, enrich_batch)
