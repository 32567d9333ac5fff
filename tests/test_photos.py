"""Test exporting photos to the lake and linking them to the dimension. Images and URLs are fake."""

import json
import struct
import zlib
from pathlib import Path

import numpy as np

from starloom.lake.photos import (
    PhotoLinkResult,
    export_photos,
    link_photos,
    read_catalog,
)
from starloom.plans.dimensions import load_employees
from starloom.queries.photos import photo_lake_export
from starloom.warehouse.model import EMPLOYEE
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.source_folder import EXTRACT_DATES

PIXELS = np.random.default_rng(1).integers(0, 256, (3, 5, 3), dtype=np.uint8)


def encode_bmp(pixels, depth=24, compression=0, direction=1):
    """Encode pixels as a BMP: bottom-up rows in BGR order, each padded to a 4-byte boundary."""
    height, width, _ = pixels.shape
    pixel_data = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in pixels[::-1]
    )
    info_header = struct.pack(
        "<IiiHHI20x", 40, width, height * direction, 1, depth, compression
    )
    return (
        b"BM"
        + struct.pack("<I4xI", 54 + len(pixel_data), 54)
        + info_header
        + pixel_data
    )


def decode_png(content):
    """Verify the checksums of an unfiltered RGB PNG and return its pixels."""
    assert content[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(content):
        end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        assert zlib.crc32(content[offset + 4 : end]) == int.from_bytes(
            content[end : end + 4]
        )
        chunks[content[offset + 4 : offset + 8]], offset = (
            content[offset + 8 : end],
            end + 4,
        )
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:].reshape(height, width, 3)


def test_export_preserves_pixels_and_uses_avatar_for_unreadable_photos(spark, root):
    bmp = encode_bmp(PIXELS)
    readable = [bmp, b"wrapper" + bmp + b"trailer"]
    unreadable = [
        *(None, b"", b"no marker", b"BM", bmp[:-1], b"BM in the wrapper" + bmp),
        *(
            encode_bmp(PIXELS, depth=8),
            encode_bmp(PIXELS, compression=1),
            encode_bmp(PIXELS, direction=-1),
        ),
    ]
    schema = "employee_id bigint, photo binary"
    export_photos(spark.createDataFrame([(0, None), (2, bmp)], schema), root)
    export = export_photos(
        spark.createDataFrame(enumerate(readable + unreadable), schema), root
    )

    assert (export.decoded, export.fallbacks) == (len(readable), len(unreadable))
    entries = read_catalog(spark, export.catalog_path).collect()
    objects = {
        path.name: path.read_bytes() for path in Path(root.path, "objects").iterdir()
    }
    assert {entry.object_key: entry.size_bytes for entry in entries} == {
        key: len(content) for key, content in objects.items()
    }
    for entry in entries:
        pixels = decode_png(objects[entry.object_key])
        assert pixels.shape == (entry.height, entry.width, 3)
        if entry.employee_id < len(readable):
            assert entry.source == "real_photo" and np.array_equal(pixels, PIXELS)
        else:
            assert (entry.source, entry.width, entry.height) == (
                "fallback_avatar",
                256,
                256,
            )


def test_export_covers_every_employee_in_latest_sample_extract(spark, sample_folder):
    photos = fetch_sql_rows(
        "SELECT employee_id, coalesce(photo, '') FROM src_employees "
        "QUALIFY extract_date = max(extract_date) OVER () ORDER BY 1",
        sample_folder,
    )
    catalog_df = photo_lake_export(spark, sample_folder, "http://lake.test/")
    assert collect_sorted_rows(catalog_df, "employee_id", "url", "picture_bytes") == [
        (
            employee_id,
            f"http://lake.test/EMP{employee_id}.png",
            len(b"".join(photo.partition(b"BM")[1:])) or None,
        )
        for employee_id, photo in photos
    ]


def test_latest_upload_is_linked_to_current_rows_only(tables, warehouse, tmp_path):
    tables.extract(
        "src_employees", EXTRACT_DATES[0], {"employee_id": 1}, {"employee_id": 2}
    )
    tables.extract(
        "src_employees", EXTRACT_DATES[1], {"employee_id": 1, "title": "Manager"}
    )
    load_employees(tables.source(), warehouse, photo_base_url=None)
    unchanged_columns = [
        "employee_key",
        "title",
        "start_date",
        "end_date",
        "is_current",
    ]
    original_rows = collect_sorted_rows(warehouse[EMPLOYEE].read(), *unchanged_columns)

    def link_upload(url, uploaded_on):
        identifiers = {
            "employee_id": 1,
            "employee_code": "EMP1",
            "object_key": "EMP1.png",
        }
        path = tmp_path / f"{url}.json"
        path.write_text(
            json.dumps(
                [{**identifiers, "url": url, "uploaded_on": uploaded_on}], indent=2
            )
        )
        return link_photos(
            read_catalog(warehouse.spark, str(path), arrays=True), warehouse
        )

    assert link_upload("newer", "1999-01-02") == PhotoLinkResult(entries=1, employees=1)
    assert link_upload("older", "1999-01-01") == PhotoLinkResult(entries=1, employees=0)
    employees_df = warehouse[EMPLOYEE].read()
    assert collect_sorted_rows(employees_df, "employee_key", "photo_url") == [
        (1, ""),
        (2, ""),
        (3, "newer"),
    ]
    assert collect_sorted_rows(employees_df, *unchanged_columns) == original_rows
