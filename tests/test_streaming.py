"""Test that streams produce the expected results across micro-batches, restarts and replays."""

import pytest
from starloom.plans.nightly import run_nightly
from starloom.queries import streams, streams_sql
from starloom.sources.messages import decode
from starloom.sources.readers import FolderSource
from starloom.sources.topics import FolderTopics
from starloom.streaming import consumer, event_logs, publisher
from starloom.streaming.live_figures import LiveRevenue, LiveTraffic
from starloom.streaming.relay import measure_freshness, live_relay
from starloom.streaming.runner import catch_up, await_streams
from starloom.warehouse.model import PRODUCT
from tests.comparison import assert_rows_match_sql, collect_sorted_rows
from tests.failures import stop_before_commit
from tests.source_folder import make_cdc_row, lsn


@pytest.fixture
def odd(spark, odd_folder):
    """Return a source of edge-case tables whose feeds stream as three out-of-order batches."""
    return FolderSource(spark, odd_folder, files_per_batch=1)


def test_publisher_delivers_changes_at_least_once_and_in_order(tables, root, once):
    topics = FolderTopics(root / "topics")
    transaction = [
        make_cdc_row(1, op, "Orders", order_id=7, seqval=lsn(4 - op)) for op in (1, 2)
    ]
    tables.add("cdc_changes", make_cdc_row(2, 4, "Orders", order_id=7), *transaction)
    tables.add("cdc_changes", make_cdc_row(3, 5, "Orders", order_id=7))
    change_rows = tables.source().stream("cdc_changes")
    with stop_before_commit("stream_cursor", commits_allowed=1):
        await_streams(publisher.start_publisher(change_rows, topics, once))
    assert publisher.stream_cursor(once).read() == lsn(2)
    await_streams(publisher.start_publisher(change_rows, topics, once))
    assert publisher.stream_cursor(once).read() == lsn(3)
    messages = decode(topics.read())
    assert collect_sorted_rows(messages, "offset_no", "op") == list(enumerate("IDUUU"))
    deduplicated = publisher.sequence_by_commit_order(messages.drop("message"))
    assert collect_sorted_rows(deduplicated, "key_seq", "op") == list(
        enumerate("IDUU", 1)
    )


def test_polling_publishes_only_changes_after_the_cursor(tables, root, once):
    topics = FolderTopics(root / "topics")
    for number in (1, 2):
        tables.add(
            "cdc_changes", make_cdc_row(number, 1, "Suppliers", supplier_id=number)
        )
        publisher.poll_and_publish(tables.source(), topics, once)
    assert collect_sorted_rows(topics.read(), "msg_key") == [("1",), ("2",)]


def test_event_mirror_stores_each_event_once_with_full_row_image(odd, root, once):
    with stop_before_commit("event_mirror", commits_allowed=1):
        await_streams(
            event_logs.start_event_mirror(odd.stream("cdc_messages"), root, once)
        )
    await_streams(event_logs.start_event_mirror(odd.stream("cdc_messages"), root, once))
    events = (
        event_logs.event_mirror(root)
        .read()
        .selectExpr("*", "date(event_ts) AS event_date")
    )
    assert_rows_match_sql(events, streams_sql.MIRRORED_EVENTS, odd.folder)
    assert collect_sorted_rows(events, "max(size(json_object_keys(after))) >= 14") == [
        (True,)
    ]


def test_live_traffic_does_not_double_count_after_restart(odd, root, once):
    traffic = LiveTraffic(root)
    with stop_before_commit("traffic_per_minute", commits_allowed=1):
        await_streams(traffic.start(odd.stream("cdc_messages"), once))
    await_streams(traffic.start(odd.stream("cdc_messages"), once))
    assert_rows_match_sql(
        traffic.events_per_minute(), streams_sql.EVENTS_PER_MINUTE, odd.folder
    )
    assert_rows_match_sql(
        traffic.latency_per_minute(), streams_sql.LATENCY_PER_MINUTE, odd.folder
    )


def test_live_revenue_does_not_double_count_after_failure_between_commits(
    odd, root, once
):
    revenue = LiveRevenue(root)
    with stop_before_commit("revenue_lines", commits_allowed=1):
        await_streams(revenue.start(odd.stream("fact_versions"), once))
    await_streams(revenue.start(odd.stream("fact_versions"), once))
    assert_rows_match_sql(revenue.per_product(), streams_sql.LIVE_REVENUE, odd.folder)


def test_product_lookup_reuses_placeholders_across_batches(odd, warehouse, once):
    run_nightly(odd, warehouse, loads=[PRODUCT.table_name])
    with stop_before_commit("enriched_lines", commits_allowed=1):
        await_streams(
            consumer.start_product_lookup(odd.stream("cdc_messages"), warehouse, once)
        )
    await_streams(
        consumer.start_product_lookup(odd.stream("cdc_messages"), warehouse, once)
    )
    assert_one_key_per_product(consumer.enriched_lines(warehouse).read(), odd.folder)


def test_product_lookup_on_sample_data(spark, sample_folder):
    assert_one_key_per_product(
        streams.stream_product_lookup(spark, sample_folder), sample_folder
    )


def assert_one_key_per_product(lines, folder):
    assert_rows_match_sql(lines, streams_sql.ENRICHED_LINES_WITHOUT_KEYS, folder)
    ids, keys = zip(*set(collect_sorted_rows(lines, "product_id", "product_key")))
    assert len(ids) == len(set(ids)) == len(set(keys) - {None})
