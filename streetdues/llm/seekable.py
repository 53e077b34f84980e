"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the file as one stream,
while a format-aware reader fetches the footer and then only the frames it needs.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from streetdues.llm.arrays import lengths_to_offsets

FRAME_BYTES = 1 << 20

# Magic numbers and binary layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(
        self, sink: pa.NativeFile, frame_bytes: int = FRAME_BYTES, level: int = 3
    ) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._sizes), len(self._pending)
        self._pending += record
        return position

    def finish(self) -> None:
        self._end_frame()
        seek_table = np.array(self._sizes, "<u4").tobytes() + _FOOTER.pack(
            len(self._sizes), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            self._sizes.append(
                (
                    self._sink.write(self._compressor.compress(self._pending)),
                    len(self._pending),
                )
            )
            self._pending = bytearray()


class BundleReader:
    """Reads records by frame index and offset, caching the seek table and the most recently read frame."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n_fields = 3 if flags & _HAS_CHECKSUMS else 2
        seek_table = source.read_at(
            4 * n_fields * n_frames, footer_offset - 4 * n_fields * n_frames
        )
        self._source = source
        self._bounds = lengths_to_offsets(
            np.frombuffer(seek_table, "<u4")[::n_fields]
        ).tolist()
        self._frame, self._content = None, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self._frame:
            start, end = self._bounds[frame : frame + 2]
            self._frame, self._content = frame, zstandard.decompress(
                self._source.read_at(end - start, start)
            )
        return self._content[offset : offset + length]
