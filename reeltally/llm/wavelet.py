"""Store a token id sequence as a wavelet matrix (Claude, Navarro and Ordóñez, 2015) in one compressed file.

Ids are mapped to codes by descending frequency. Bit plane 0 holds the most significant bit of every code. Before each
subsequent plane the codes are stably sorted by the previous bit, so rank queries map a position between planes.
Frequent tokens have small codes, which skews the planes and lets them compress to roughly the entropy of the
tokens. Each plane is compressed in blocks, and a directory stores the number of set bits before each block, so an
access, rank or select query decompresses only one or two blocks per plane.

File layout: the blocks of all planes, the directory as a compressed NumPy archive, its 8-byte length, and ``MAGIC``.
"""

from __future__ import annotations

import io
import struct

import numpy as np
import pyarrow as pa
import zstandard

from reeltally.llm.batches import lengths_to_bounds

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16
_TRAILER_FORMAT = "<Q8s"


def write_matrix(
    stream: pa.NativeFile, ids: np.ndarray, **metadata: np.ndarray
) -> None:
    """Write non-empty ``ids`` as a wavelet matrix. ``metadata`` arrays are stored in the directory by name."""
    frequency = np.bincount(ids)
    alphabet = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    id_to_code = np.zeros(len(frequency), np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes = id_to_code[ids]
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    block_sizes, block_ranks = [], []
    for shift in reversed(range(max((len(alphabet) - 1).bit_length(), 1))):
        bits = codes & (1 << shift) != 0
        packed = np.packbits(bits)
        starts = range(0, len(packed), BLOCK_BITS // 8)
        block_sizes += [
            stream.write(compressor.compress(packed[start : start + starts.step]))
            for start in starts
        ]
        block_ranks.append(
            lengths_to_bounds(
                np.add.reduceat(np.bitwise_count(packed), starts, dtype=np.int64)
            )
        )
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
    directory = io.BytesIO()
    np.savez_compressed(
        directory,
        length=len(ids),
        alphabet=alphabet,
        offsets=lengths_to_bounds(block_sizes),
        ones=block_ranks,
        **metadata,
    )
    stream.write(
        directory.getvalue() + struct.pack(_TRAILER_FORMAT, directory.tell(), MAGIC)
    )


class WaveletMatrix:
    """Wavelet matrix reader that loads the file's directory eagerly and its blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        end = file.size() - struct.calcsize(_TRAILER_FORMAT)
        size, magic = (
            struct.unpack(
                _TRAILER_FORMAT, file.read_at(struct.calcsize(_TRAILER_FORMAT), end)
            )
            if end > 0
            else (0, b"")
        )
        if magic != MAGIC:
            raise ValueError("the file is not a whole wavelet matrix")
        self.directory = dict(np.load(io.BytesIO(file.read_at(size, end - size))))
        self._alphabet, self._offsets, self._ones = map(
            self.directory.get, ("alphabet", "offsets", "ones")
        )
        self._planes, self._blocks = len(self._ones), self._ones.shape[1] - 1
        self._zeros = len(self) - self._ones[:, -1]

    def __len__(self) -> int:
        return int(self.directory["length"])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            rank_before, rank_after = self._rank(
                plane, np.stack([positions, positions + 1])
            )
            codes = codes << 1 | rank_after - rank_before
            positions = np.where(
                rank_after > rank_before,
                self._zeros[plane] + rank_before,
                positions - rank_before,
            )
        return self._alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        leaf_positions = self._descend(self._path(token), np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def count(self, token: int) -> int:
        return int(self.rank(token, np.array([len(self)]))[0])

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of ``token``. Each occurrence must exist."""
        path = self._path(token)
        positions = self._descend(path, np.zeros(1, np.int64)) + occurrences
        for plane, bit in reversed(list(enumerate(path))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids. Inverting the sorts from the last plane up keeps memory access sequential."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(range(self._planes))):
            bits = np.concatenate(
                [self._bits(plane, block) for block in range(self._blocks)]
            ).view(bool)
            unsorted = np.empty_like(codes)
            num_zeros = self._zeros[plane]
            unsorted[np.flatnonzero(~bits)] = codes[:num_zeros]
            unsorted[np.flatnonzero(bits)] = codes[num_zeros:] | (1 << shift)
            codes = unsorted
        return self._alphabet.astype("<u4")[codes]

    def _path(self, token: int) -> list[int]:
        """Return the token's bit in each plane, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(self._planes))
        ]

    def _descend(self, path: list[int], positions: np.ndarray) -> np.ndarray:
        for plane, bit in enumerate(path):
            ranks = self._rank(plane, positions)
            positions = self._zeros[plane] + ranks if bit else positions - ranks
        return positions if path else np.zeros_like(positions)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in ``plane``."""
        blocks = np.minimum(positions // BLOCK_BITS, self._blocks - 1)
        ranks = self._ones[plane, blocks]
        for block in np.unique(blocks):
            in_block = blocks == block
            ranks[in_block] += lengths_to_bounds(self._bits(plane, block))[
                positions[in_block] - block * BLOCK_BITS
            ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in ``plane`` of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = (
            self._ones[plane, :-1]
            if bit
            else BLOCK_BITS * np.arange(self._blocks) - self._ones[plane, :-1]
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        positions = blocks * BLOCK_BITS
        for block in np.unique(blocks):
            in_block = blocks == block
            positions[in_block] += np.flatnonzero(self._bits(plane, block) == bit)[
                ranks[in_block] - block_ranks[block]
            ]
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._offsets[plane * self._blocks + block :][:2]
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read_at(end - start, start)),
            np.uint8,
        )
        return np.unpackbits(
            packed, count=min(BLOCK_BITS, len(self) - block * BLOCK_BITS)
        )
