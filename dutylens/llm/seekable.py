"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can decompress the
file as a single stream.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from dutylens.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts for the seek table's frame header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._frames = bytearray()
        self._entries: list[bytes] = []

    @property
    def size_bytes(self) -> int:
        """Compressed size of the finished frames."""
        return len(self._frames)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytearray:
        """Flush the last frame, append the seek table and return the complete file contents."""
        if self._open_frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._frames += (
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._frames

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(self._open_frame))
        )
        self._frames += frame
        self._open_frame.clear()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: BinaryIO, size_bytes: int) -> None:
        self._file = file
        footer = self._read(max(0, size_bytes - _FOOTER_BYTES), _FOOTER_BYTES)
        self.frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, footer.ljust(_FOOTER_BYTES)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table")
        fields_per_entry = 3 if flags & _CHECKSUM_FLAG else 2
        table_bytes = 4 * fields_per_entry * self.frames
        seek_table = np.frombuffer(
            self._read(size_bytes - _FOOTER_BYTES - table_bytes, table_bytes), "<u4"
        )
        self._offsets = lengths_to_offsets(seek_table[::fields_per_entry]).tolist()
        self._content_sizes = seek_table[1::fields_per_entry].tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(
            self._read(start, end - start), self._content_sizes[index]
        )

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)
