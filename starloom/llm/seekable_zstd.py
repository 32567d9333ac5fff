"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a skippable frame containing the seek table. Any
Zstandard decoder can read it as a single stream.
"""

import struct
from io import SEEK_END
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the seek table frame and its footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
# Frame header: magic, size. Entry: compressed size, decompressed size.
# Footer: frame count, flags, magic.
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._frame)
        self._frame += record
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._sink.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._sink.write(compressed)
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, len(compressed), len(self._frame))
            )
            self._frame.clear()


class FrameReader:
    """Reads individual frames from a seekable file written by ``FrameWriter``."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        source.seek(-footer_bytes, SEEK_END)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, source.read(footer_bytes)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end with a plain seek table")
        entry_bytes = num_frames * struct.calcsize(_ENTRY_FORMAT)
        source.seek(-footer_bytes - entry_bytes, SEEK_END)
        entries = struct.iter_unpack(_ENTRY_FORMAT, source.read(entry_bytes))
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Return the decompressed frame at ``index``, verifying its checksum."""
        start = self._starts[index]
        end = self._starts[index + 1]
        self._source.seek(start)
        return self._decompressor.decompress(self._source.read(end - start))
