"""Test tables, cursors and logs under interruptions, retries and concurrent writes."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from starloom.session import run_in_parallel
from starloom.storage import journal as journal_module
from starloom.storage import table as table_module
from starloom.storage.checkpoints import get_checkpoint_dir, new_temp_path
from starloom.storage.cursor import LsnCursor
from starloom.storage.journal import CommitConflictError, Journal
from starloom.storage.load_log import MAX_MESSAGE_LENGTH, LoadLog
from starloom.storage.parquet import to_ddl
from starloom.storage.record_log import RECORD_METADATA_COLUMNS, RecordLog
from starloom.storage.table import TableLayout, Snapshot, Table
from tests.comparison import collect_sorted_rows
from tests.failures import stop_before_commit
from tests.source_folder import NOON, lsn


@pytest.fixture
def table(root):
    return Table(
        root / "names",
        TableLayout({"id": "int", "name": "string", "version": "int"}, ["id"]),
    )


@pytest.fixture
def names(spark):
    return lambda *rows: spark.createDataFrame(rows, "id int, name string").coalesce(1)


def read_rows(table):
    return collect_sorted_rows(table.read(), "id", "name")


def test_read_returns_latest_write_per_key(table, names):
    assert read_rows(table) == []
    table.append(names((1, "a"), (2, "b"), (None, "c")))
    earlier_snapshot = table.snapshot()
    table.append(names((1, None), (None, "d")))
    table.append(names((None, "e"), (3, "f")))
    assert read_rows(table) == [(None, "e"), (1, None), (2, "b"), (3, "f")]
    assert read_rows(earlier_snapshot) == [(None, "c"), (1, "a"), (2, "b")]


def test_failed_or_interrupted_write_is_not_visible(spark, table, names):
    table.append(names((1, "a")))
    failing_df = spark.range(8).withColumn(
        "name", F.expr("IF(id = 7, raise_error('lost'), 'x')")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    with stop_before_commit("names"):
        table.replace(names((1, "b")))
    assert read_rows(table) == [(1, "a")]


def test_write_from_stale_snapshot_raises_commit_conflict(table, names):
    stale_snapshot = table.snapshot()
    table.append(names((1, "a")))
    with pytest.raises(CommitConflictError):
        stale_snapshot.append(stale_snapshot.write(names((1, "b"))))
    assert read_rows(table) == [(1, "a")]


def test_minor_and_major_compaction_preserve_data_and_delete_no_files(
    table, names, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_APPENDED", 1)
    unchanged_rows = [(row_id, "a") for row_id in range(4, 9)]
    for rows in (
        [(1, "a"), (2, "a"), *unchanged_rows],
        [(2, "b"), (3, "b")],
        [(1, "c"), (3, "c")],
    ):
        table.append(names(*rows))
    for run_compaction, row_counts in ((table.tidy, [7, 3]), (table.compact, [8])):
        run_compaction()
        assert [part.count for part in table.snapshot().parts] == row_counts
        assert read_rows(table) == [(1, "c"), (2, "b"), (3, "c"), *unchanged_rows]
    table.snapshot().write(names((4, "not committed yet")))
    assert len(table.unlisted_parts()) == 4


def test_appends_during_compaction_do_not_block_or_cause_second_rewrite(
    table, names, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_APPENDED", 1)
    table.append(names((1, "a"), (2, "a"), (3, "a")))
    table.append(names((1, "b"), (2, "b")))
    original_write, row_counts = Snapshot.write, []

    def write_with_concurrent_append(snapshot, df):
        part = original_write(snapshot, df)
        row_counts.append(part.count)
        if len(row_counts) == 1:
            table.append(names((1, "c")))
            table.tidy()
        return part

    monkeypatch.setattr(Snapshot, "write", write_with_concurrent_append)
    table.compact()
    assert (row_counts, read_rows(table)) == ([3, 1, 2], [(1, "c"), (2, "b"), (3, "a")])
    latest_snapshot = table.snapshot()
    assert collect_sorted_rows(
        latest_snapshot.log(parts=latest_snapshot.base), "name"
    ) == [("a",), ("b",), ("b",)]


def test_compaction_does_not_undo_concurrent_replace(table, names, monkeypatch):
    for name in "ab":
        table.append(names((1, name)))
    original_write = Snapshot.write

    def write_with_concurrent_replace(snapshot, df):
        monkeypatch.undo()
        table.replace(names((2, "new")))
        return original_write(snapshot, df)

    monkeypatch.setattr(Snapshot, "write", write_with_concurrent_replace)
    table.compact()
    assert read_rows(table) == [(2, "new")]


def test_compaction_skips_unchanged_shards(table, names):
    table = Table(
        table.folder, TableLayout(table.layout.columns, ["id"], shard="id % 2")
    )
    table.append(names((1, "a"), (2, "a")))
    even_shard_files = table.snapshot().log([0]).inputFiles()
    table.append(names((1, "b")))
    table.compact()
    assert table.snapshot().log([0]).inputFiles() == even_shard_files
    assert collect_sorted_rows(table.snapshot().log(), "id", "name") == [
        (1, "b"),
        (2, "a"),
    ]


def test_concurrent_writers_do_not_lose_updates(root, monkeypatch):
    monkeypatch.setattr(journal_module, "_ENTRIES_PER_FOLDER", 3)
    journal = Journal(root / "counter")

    def increment_count(entry):
        journal.publish(entry, {"count": entry.state.get("count", 0) + 1})

    for _ in range(5):
        run_in_parallel(root.spark, *[partial(journal.update, increment_count)] * 4)
    assert journal.head().state == {"count": 20}


def test_cursor_is_monotonic_unless_reseeded(root):
    cursor = LsnCursor(root / "cursor")
    assert cursor.read() is None
    for position, expected in ((3, 3), (2, 3), (4, 4)):
        cursor.advance(lsn(position))
        assert cursor.read() == lsn(expected)
    cursor.seed(lsn(1))
    assert cursor.read() == lsn(1)


def test_record_log_stores_each_record_once_after_interrupted_write(spark, root):
    log = RecordLog(root / "log", RECORD_METADATA_COLUMNS, clock="received_at")

    def make_records(*offsets):
        rows = [("topic", 0, n, NOON + timedelta(days=n // 2)) for n in offsets]
        return spark.createDataFrame(rows, to_ddl(RECORD_METADATA_COLUMNS))

    assert log.add(make_records(0, 0, 2)) == 2
    with stop_before_commit("log"):
        log.add(make_records(1, 2, 3, 4))
    assert log.add(make_records(1, 2, 3, 4)) == 3
    assert collect_sorted_rows(log.read(), "offset_no") == [(n,) for n in range(5)]
    assert collect_sorted_rows(log.read(days=[date(1999, 1, 12)]), "offset_no") == [
        (2,),
        (3,),
    ]
    log.table.compact()
    log.expire(date(1999, 1, 12))
    assert collect_sorted_rows(log.read(), "offset_no") == [(2,), (3,), (4,)]


def test_record_replayed_days_later_is_deduplicated_by_offset(spark, root):
    log = RecordLog(root / "log", RECORD_METADATA_COLUMNS, clock="received_at")

    def add_records(delay_days, *partition_offsets):
        rows = [
            ("topic", *partition_offset, NOON + timedelta(days=delay_days))
            for partition_offset in partition_offsets
        ]
        return log.add(spark.createDataFrame(rows, to_ddl(RECORD_METADATA_COLUMNS)))

    with patch.object(
        RecordLog, "_entries", side_effect=AssertionError("new offsets need no search")
    ):
        assert [add_records(0, (0, 5)), add_records(0, (0, 6), (1, 2))] == [1, 2]
    assert add_records(3, (0, 4), (0, 5), (1, 2), (1, 5)) == 2
    assert (
        collect_sorted_rows(log.read(), "day(received_at)") == [(11,)] * 3 + [(14,)] * 2
    )


def test_reading_recent_records_prunes_earlier_date_partitions(spark, root):
    log = RecordLog(root / "log", RECORD_METADATA_COLUMNS, clock="received_at")
    timestamps = [
        NOON + timedelta(hours=hours, milliseconds=500) for hours in (-24, 0, 1, 24)
    ]
    for offset_no, timestamp in enumerate(timestamps):
        log.add(
            spark.createDataFrame(
                [("topic", 0, offset_no, timestamp)], to_ddl(RECORD_METADATA_COLUMNS)
            )
        )
    recent_df = log.read(since=timestamps[2])
    assert collect_sorted_rows(recent_df, "offset_no") == [(2,), (3,)]
    partitions = {Path(file).parent.name for file in recent_df.inputFiles()}
    assert partitions == {"shard=19990111", "shard=19990112"}


def test_failed_load_is_logged_with_truncated_message(root):
    log = LoadLog(root / "log")
    log.run("good", "full", lambda: 3)
    log.run("bad", "full", Mock(side_effect=ValueError("x" * 5000)))
    columns = [
        "table_name",
        "status",
        "rows_loaded",
        "len(message)",
        "started_at <= finished_at",
    ]
    assert collect_sorted_rows(log.read(), *columns) == [
        ("bad", "failed", 0, MAX_MESSAGE_LENGTH, True),
        ("good", "success", 3, None, True),
    ]


def test_temp_paths_are_under_configured_checkpoint_dir(spark):
    assert Path(new_temp_path(spark, "job")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
