"""Word hashing and shingling. A word is a maximal run of non-whitespace characters, compared in lowercase."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import RaggedArray, lengths_to_bounds, ranges

WORD_PATTERN = re.compile(r"\S+")

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def row_hashes(rows: RaggedArray) -> np.ndarray:
    """Return a 64-bit hash of each row. Values must be below 2**32."""
    indexed_values = ranges(0, rows.lengths) << 32 | rows.values
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix(indexed_values))]
    )
    return mix(np.diff(prefix_sums[rows.bounds]))


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the case-sensitive vocabulary of ``texts`` and each text as indices into that vocabulary."""
    word_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = RaggedArray(
        encoded.indices.to_numpy(),
        lengths_to_bounds(word_lists.value_lengths().to_numpy()),
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_id = encoded.dictionary.index("").as_py()
    return encoded.dictionary, (
        word_ids if empty_id < 0 else word_ids.where(word_ids.values != empty_id)
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the 32-bit hashes of the lowercased words in each text."""
    vocabulary, word_ids = split_words(texts)
    hashes = row_hashes(RaggedArray.unpack(pc.utf8_lower(vocabulary))).astype("<u4")
    return RaggedArray(hashes[word_ids.values], word_ids.bounds)


def sliding_hashes(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of every ``window_size`` consecutive words, built from half-window hashes."""
    if len(words) < window_size:
        return np.zeros(0, np.uint64)
    words = words.astype(np.uint64)
    hashes, current_size = words, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-current_size] * np.uint64(pow(int(_FIRST), current_size, 1 << 64))
            + hashes[current_size:]
        )
        current_size = 2 * current_size
        if bit == "1":
            hashes = hashes[:-1] * _FIRST + words[current_size:]
            current_size = current_size + 1
    return mix(hashes)


def shingles(words: RaggedArray, window_size: int) -> RaggedArray:
    """Return the ``sliding_hashes`` of each row. Rows shorter than ``window_size`` have no shingles."""
    counts = np.maximum(words.lengths - window_size + 1, 0)
    return RaggedArray(
        sliding_hashes(words.values, window_size)[ranges(words.bounds[:-1], counts)],
        lengths_to_bounds(counts),
    )
