"""Per-worker memoization of expensive functions over distinct words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import RaggedArray
from reeltally.llm.words import row_hashes


class VectorizedCache:
    """A string-to-bytes cache that looks up a whole column at a time.

    Each string hashes to a slot pointing at that slot's latest entry; a lookup is a hit only if the strings match.
    When entries exceed ``size`` bytes the newer half is evicted, since frequent words tend to be cached first.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], size: int = 64 << 20):
        self._compute, self._size = compute, size
        self._slots = np.zeros(size // 8, np.int32)
        # Entry 0 is a null sentinel that never matches.
        self._strings = self._results = pa.nulls(1, pa.binary())

    def __call__(self, strings: pa.Array) -> pa.Array:
        while (
            len(self._strings) > 1
            and self._strings.nbytes + self._results.nbytes > self._size
        ):
            half = len(self._strings) // 2
            self._strings, self._results = self._strings[:half], self._results[:half]
            self._slots[self._slots >= half] = 0
        encoded = strings.cast(pa.binary()).dictionary_encode()
        slots = row_hashes(RaggedArray.unpack(encoded.dictionary)) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(
            self._strings.take(entries), encoded.dictionary
        ).fill_null(True)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        if len(miss_indices):
            new_keys = encoded.dictionary.take(miss_indices)
            results = self._compute(
                new_keys.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            entries[miss_indices] = self._slots[slots[miss_indices]] = len(
                self._strings
            ) + np.arange(len(miss_indices))
            self._strings = pa.concat_arrays([self._strings, new_keys])
            self._results = pa.concat_arrays([self._results, results.cast(pa.binary())])
        return self._results.take(entries).cast(pa.large_binary()).take(encoded.indices)
