"""The Zstandard seekable format: independent frames followed by a seek table of their sizes in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from reeltally.llm.batches import lengths_to_bounds

# The format's two magic numbers, its frame header (magic, size) and its footer (frame count, flags, magic).
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _FOOTER = "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    def __init__(self, stream: pa.NativeFile, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._sizes: list[tuple[int, int]] = []

    def write_frame(self, content: bytes) -> int:
        """Write ``content`` as an independent compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._sizes.append((len(frame), len(content)))
        return len(self._sizes) - 1

    def write_seek_table(self) -> None:
        table = np.array(self._sizes, "<u4").tobytes() + struct.pack(
            _FOOTER, len(self._sizes), 0, SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads the seek table eagerly and frames on demand. A truncated or corrupt file raises an error."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        table_end = file.size() - footer_size
        footer = (
            file.read_at(footer_size, table_end)
            if table_end > 0
            else bytes(footer_size)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        num_fields = 3 if flags & _CHECKSUM_FLAG else 2
        table = file.read_at(
            4 * num_fields * num_frames, table_end - 4 * num_fields * num_frames
        )
        self._offsets = lengths_to_bounds(
            np.frombuffer(table, "<u4")[::num_fields]
        ).tolist()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def read_frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
