"""Round-trip tests for WARC archives. All pages are synthetic, and some imitate record headers."""

import base64
import hashlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
import zstandard

from starloom.llm import queries, warc
from starloom.llm.seekable_zstd import FrameReader
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_words,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
SMALL_LAYOUT = warc.ArchiveConfig(frame_bytes=3000, bundle_bytes=4000)

FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    *(
        (n, f"https://example.com/{n}", " ".join(generate_words(Random(n % 70), 80)))
        for n in range(100)
    ),
    *((200 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (300, "http://example.com/é \r\nWARC-Type: forged", FORGED_RECORD),
    *[(301, "", "repeated row")] * 2,
    (None, "", "repeated row"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("my archive"))
    pages_df = with_conflicting_columns(
        spark.createDataFrame(ROWS, PAGES_SCHEMA).coalesce(2)
    )
    warc.write_archive(pages_df, archive_dir, CAPTURED_AT, SMALL_LAYOUT)
    return archive_dir


def expected_records():
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        canonical_id = max(
            n
            for n, _, other_html in ROWS
            if (other_html or "") == (html or "") and n is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, payload, digest, *type_and_reference


def test_records_round_trip_and_orphan_bundle_is_ignored(spark, archive):
    Path(archive, "bundles", "of-a-lost-task.warc.zst").write_bytes(b"half written")
    records_df = warc.read_archive(spark, archive)
    assert collect_multiset(
        records_df, "page_id", "payload", "payload_digest", "record_type"
    ) == Counter(
        (page_id, payload if record_type == "response" else None, digest, record_type)
        for page_id, payload, digest, record_type, _ in expected_records()
    )
    urls = dict(
        collect_sorted_rows(
            records_df.filter("page_id IN (200, 300)"), "page_id", "url"
        )
    )
    assert urls == {
        200: "about:blank",
        300: "http://example.com/%C3%A9%20%0D%0AWARC-Type:%20forged",
    }


def test_bundles_are_valid_zstd_and_index_points_to_records(spark, archive):
    index = warc.read_index(spark, archive).collect()
    assert len({row.bundle for row in index}) > 2
    assert max(row.frame for row in index) > 0 and max(row.offset for row in index) > 0
    for row in index:
        with Path(archive, "bundles", row.bundle).open("rb") as file:
            reader = FrameReader(file)
            frames = [reader.frame(frame_index) for frame_index in range(len(reader))]
            file.seek(0)
            stream = zstandard.ZstdDecompressor().stream_reader(
                file, read_across_frames=True
            )
            assert stream.read() == b"".join(frames)
        header = (
            frames[row.frame][row.offset :]
            .partition(b"\r\n\r\n")[0]
            .decode()
            .split("\r\n")
        )
        assert header[0] == "WARC/1.1" and "WARC-Date: 2020-01-02T03:04:05Z" in header
        assert f"WARC-Record-ID: <{row.record_id}>" in header


def test_fetch_reads_only_requested_frames(spark, tmp_path):
    pages_df = spark.createDataFrame(ROWS[:20], PAGES_SCHEMA).coalesce(1)
    warc.write_archive(
        pages_df, str(tmp_path), CAPTURED_AT, warc.ArchiveConfig(frame_bytes=3000)
    )
    (bundle,) = (tmp_path / "bundles").glob("*.zst")
    # The first frame is corrupted on purpose.
    bundle.write_bytes(bundle.read_bytes()[:40] + bytes(20) + bundle.read_bytes()[60:])
    requested_df = warc.read_index(spark, str(tmp_path)).filter(
        "page_id IN (9, 18, 19)"
    )
    fetched = collect_sorted_rows(
        warc.fetch_records(requested_df, str(tmp_path)), "page_id", "string(payload)"
    )
    assert fetched == [(n, ROWS[n][2]) for n in (9, 18, 19)]
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "", "xy" if n < 2 else "é!") for n in range(4)], PAGES_SCHEMA
    )
    warc.write_archive(
        pages_df, str(tmp_path), CAPTURED_AT, warc.ArchiveConfig(min_revisit_bytes=3)
    )
    revisits_df = warc.read_archive(spark, str(tmp_path)).filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted_rows(revisits_df, "page_id") == [(2,)]
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path), CAPTURED_AT)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_query_resolves_revisits(spark, tmp_path, rows):
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.archived_pages(spark, str(tmp_path))
    expected = (
        [(n, len(payload), *rest) for n, payload, *rest in expected_records()]
        if rows
        else []
    )
    assert collect_multiset(result_df, *result_df.columns) == Counter(expected)
