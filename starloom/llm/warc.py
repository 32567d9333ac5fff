"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index``, which maps each record
id to its bundle, its frame and its offset within that frame. Only bundles listed in the index
belong to the archive, so orphan files from failed tasks are never read. Executors access the folder
through PyArrow.
"""

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.batches import configure_arrow_batch_size
from starloom.llm.seekable_zstd import FrameReader, FrameWriter
from starloom.llm.text import valid_utf8_text, text_or_empty
from starloom.operators.lookups import lookup
from starloom.storage.checkpoints import freeze
from starloom.storage.files import Location

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveConfig:
    """Target sizes for frames (``frame_bytes``) and bundles (``bundle_bytes``).

    Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 64 << 20
    min_revisit_bytes: int = 0


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    config: ArchiveConfig = ArchiveConfig(),
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Among pages with identical payloads, the one with the largest id becomes the response record and
    the others become revisit records. Null ids sort lowest, and the URL breaks ties. Null html is
    treated as empty. A missing URL becomes ``about:blank``, and URL characters outside visible
    ASCII are percent-encoded. Duplicate rows produce identical records with the same id. A page
    larger than the frame size gets its own frame. Other columns are ignored, and empty input
    produces an empty archive.
    """
    root = Location(pages.sparkSession, folder)
    if (root / "index").exists():
        raise FileExistsError(f"{folder} holds an archive already")
    (root / "bundles").make_folder()
    uri = (root / "bundles").uri()
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_bundles(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        for first_row in rows:
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(
                f"{path}/{bundle}", compression=None
            ) as sink:
                writer = FrameWriter(sink, config.frame_bytes)
                for row in chain([first_row], rows):
                    frame, offset = writer.append(_format_record(row, date))
                    ids = {"record_id": row["record_id"], "page_id": row["page_id"]}
                    yield ids | {"bundle": bundle, "frame": frame, "offset": offset}
                    if sink.tell() >= config.bundle_bytes:
                        break
                writer.finish()

    records = _with_revisits(pages, config.min_revisit_bytes)
    _map_rows(records, write_bundles, INDEX_SCHEMA).write.parquet((root / "index").path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which gives each record's bundle, frame and offset."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, frame by frame, as ``RECORD_SCHEMA`` rows. Revisits have a null payload.

    A corrupt frame or a payload digest mismatch raises an error.
    """
    uri = Location(spark, f"{folder}/bundles").uri()

    def scan_bundles(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        for row in rows:
            with filesystem.open_input_file(f"{path}/{row['bundle']}") as source:
                reader = FrameReader(source)
                for frame in map(reader.frame, range(len(reader))):
                    offset = 0
                    while offset < len(frame):
                        record, offset = _parse_record(frame, offset)
                        yield record

    bundles = freeze(read_index(spark, folder).select("bundle").distinct())
    return _map_rows(
        bundles.rows.repartition(max(1, bundles.count)), scan_bundles, RECORD_SCHEMA
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch ``RECORD_SCHEMA`` rows by ``record_id``, reading only the frames that contain them."""
    uri = Location(record_ids.sparkSession, f"{folder}/bundles").uri()

    def read_indexed_records(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        for bundle, bundle_rows in groupby(rows, itemgetter("bundle")):
            with filesystem.open_input_file(f"{path}/{bundle}") as source:
                reader = FrameReader(source)
                for frame_index, frame_rows in groupby(
                    bundle_rows, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    yield from (
                        _parse_record(frame, row["offset"])[0] for row in frame_rows
                    )

    index = read_index(record_ids.sparkSession, folder)
    entries = index.join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    sorted_entries = entries.repartition("bundle").sortWithinPartitions(
        "bundle", "frame"
    )
    return _map_rows(sorted_entries, read_indexed_records, RECORD_SCHEMA)


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the records to write, marking duplicate payloads as revisits.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payload = text_or_empty("html").cast("binary")
    page = F.struct(
        F.expr("bigint(page_id) AS page_id"), valid_utf8_text("url").alias("url")
    )
    content_hash = F.sha2(payload, 256).alias("content")
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), content_hash
    )
    duplicates = freeze(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    is_revisit = F.col("original") != F.col("page")
    return lookup(
        hashed_pages, duplicates.join_side(duplicates.rows), ["content"]
    ).select(
        "page.*",
        "payload",
        _record_id(F.col("page")).alias("record_id"),
        F.when(is_revisit, _record_id(F.col("original"))).alias("refers_to"),
        F.col("original.url").alias("original_url"),
    )


def _record_id(page: Column) -> Column:
    """Build a name-based UUID (version 3) from a page's id, URL and content hash."""
    digest = F.md5(F.concat(F.to_json(page), "content"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    configure_arrow_batch_size(df.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_target_uri(url: str) -> str:
    return quote(url, safe=punctuation) or "about:blank"


def _format_record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if row["refers_to"]:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{row['refers_to']}>"
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(row["original_url"])
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    if row["page_id"] is not None:
        fields["X-Page-ID"] = row["page_id"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    header_end = frame.index(_BLANK_LINE, offset)
    version, *lines = frame[offset:header_end].decode().split("\r\n")
    if version != _VERSION:
        raise ValueError(f"no WARC record starts at offset {offset}")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = frame[
            frame.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
        ]
        if _digest(payload) != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["X-Page-ID"]) if "X-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }
    return record, block_end + len(_BLANK_LINE)
