"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file as one stream, and the seek table allows random access by frame.
"""

from itertools import accumulate
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Writes records into frames of about ``frame_bytes`` uncompressed bytes, never splitting a record."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self._pending = bytearray()

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(pack(_ENTRY, len(frame), len(self._pending)))
        self._pending.clear()

    def finish(self) -> None:
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class SeekableReader:
    """Reads records by frame and offset, caching the most recently decompressed frame."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_start = file.seek(-calcsize(_FOOTER), 2)
        num_frames, descriptor, magic = unpack(_FOOTER, file.read(calcsize(_FOOTER)))
        if magic != _SEEKABLE_MAGIC or descriptor:
            raise ValueError("the file does not end with a plain seek table")
        file.seek(footer_start - num_frames * calcsize(_ENTRY))
        frame_sizes = (
            compressed_size
            for compressed_size, _ in iter_unpack(
                _ENTRY, file.read(num_frames * calcsize(_ENTRY))
            )
        )
        self._starts = list(accumulate(frame_sizes, initial=0))
        self._frame, self._content = None, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self._frame:
            self._file.seek(self._starts[frame])
            self._content = zstandard.decompress(
                self._file.read(self._starts[frame + 1] - self._starts[frame])
            )
            self._frame = frame
        return self._content[offset : offset + length]
