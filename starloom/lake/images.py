"""Conversion of binary photo data to PNG objects. This code runs on Spark executors."""

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

AVATAR_SIZE = 256

STORED_COLUMNS = pa.schema(
    {
        "employee_id": pa.int64(),
        "source": pa.string(),
        "picture_bytes": pa.int64(),
        "width": pa.int32(),
        "height": pa.int32(),
        "size_bytes": pa.int64(),
    }
)

_BMP_SIGNATURE = b"BM"
# BMP header fields: pixel offset, info header size, width, height, bit depth, compression.
_BMP_HEADERS_FORMAT = "<10xIIii2xHI20x"
_BMP_HEADERS_SIZE = struct.calcsize(_BMP_HEADERS_FORMAT)
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def extract_bmp(photo: bytes | None) -> bytes | None:
    """Extract the embedded image from the first BMP signature onward, or None if there is none."""
    start = photo.find(_BMP_SIGNATURE) if photo else -1
    return photo[start:] if start >= 0 else None


def decode_bmp(picture: bytes) -> np.ndarray | None:
    """Decode a complete, uncompressed 24-bit BMP to top-down RGB pixels; otherwise return None."""
    if len(picture) < _BMP_HEADERS_SIZE:
        return None
    offset, info_size, width, height, bit_depth, compression = struct.unpack_from(
        _BMP_HEADERS_FORMAT, picture
    )
    stride = (3 * width + 3) // 4 * 4
    is_supported = (
        (info_size, bit_depth, compression) == (40, 24, 0) and width > 0 and height > 0
    )
    if (
        not is_supported
        or not _BMP_HEADERS_SIZE <= offset <= len(picture) - stride * height
    ):
        return None
    scanlines = np.frombuffer(picture, np.uint8, stride * height, offset).reshape(
        height, stride
    )
    return scanlines[::-1, : 3 * width].reshape(height, width, 3)[:, :, ::-1]


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode RGB pixels as a PNG file."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        checksum = struct.pack(">I", zlib.crc32(chunk_type + data))
        return struct.pack(">I", len(data)) + chunk_type + data + checksum

    height, width, _ = pixels.shape
    unfiltered_scanlines = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    return (
        _PNG_SIGNATURE
        + encode_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
        + encode_chunk(b"IDAT", zlib.compress(unfiltered_scanlines.tobytes()))
        + encode_chunk(b"IEND", b"")
    )


def create_default_avatar() -> np.ndarray:
    """Create a grey silhouette placeholder for employees without a decodable photo."""
    y, x = np.mgrid[:AVATAR_SIZE, :AVATAR_SIZE] / AVATAR_SIZE
    silhouette_mask = (np.hypot(x - 0.5, y - 0.38) < 0.18) | (
        np.hypot(x - 0.5, y - 1) < 0.38
    )
    return np.where(
        silhouette_mask[:, :, None], (140, 148, 160), (228, 231, 236)
    ).astype(np.uint8)


def store_photos(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``photo`` to its ``object_key`` and yield ``STORED_COLUMNS`` metadata.

    Objects are written atomically, so failed tasks are safe to retry.
    """
    filesystem, output_dir = fs.FileSystem.from_uri(folder_uri)
    fallback_png = encode_png(create_default_avatar())
    for batch in batches:
        metadata_rows = []
        for row in batch.to_pylist():
            picture = extract_bmp(row["photo"])
            pixels = decode_bmp(picture) if picture else None
            png = fallback_png if pixels is None else encode_png(pixels)
            height, width = (
                (AVATAR_SIZE, AVATAR_SIZE) if pixels is None else pixels.shape[:2]
            )
            temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(png)
            filesystem.move(temp_path, f"{output_dir}/{row['object_key']}")
            metadata_rows.append(
                {
                    "employee_id": row["employee_id"],
                    "source": "fallback_avatar" if pixels is None else "real_photo",
                    "picture_bytes": picture and len(picture),
                    "width": width,
                    "height": height,
                    "size_bytes": len(png),
                }
            )
        yield pa.RecordBatch.from_pylist(metadata_rows, STORED_COLUMNS)
