"""A character n-gram language model trained on the words of every text in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reeltally.llm.batches import (
    Batches,
    RaggedArray,
    lengths_to_bounds,
    slices,
    sum_counts,
)
from reeltally.llm.corpus import texts
from reeltally.llm.words import mix, split_words

# A context packs the previous four symbols of the word, most recent in the low bits. A fifth still fits in 64 bits.
SYMBOL_BITS, CONTEXT = 12, 4
WORD_END, _ANY = 0, 1

# Pseudocount used to smooth each order's estimate towards that of the next lower order.
SMOOTHING = 4.0
UNSEEN_SYMBOL_PROB = 1e-3


class CharModel:
    """A character model that stores n-gram and context counts of every order in a single hashed table."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts.astype(np.float32)

    def cost(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its context."""
        probability = np.full(len(symbols), UNSEEN_SYMBOL_PROB)
        capped_counts = np.inf
        for order in range(CONTEXT + 1):
            context_counts = self._counts[
                _slots(contexts, _ANY, order, len(self._counts))
            ]
            # An n-gram cannot be more frequent than its context or suffix, so capping corrects most hash collisions.
            ngram_counts = self._counts[
                _slots(contexts, symbols, order, len(self._counts))
            ]
            capped_counts = np.minimum(
                np.minimum(ngram_counts, context_counts), capped_counts
            )
            probability = (capped_counts + SMOOTHING * probability) / (
                context_counts + SMOOTHING
            )
        return -np.log(probability)


def train_char_model(docs: DataFrame, num_slots: int = 1 << 22) -> CharModel:
    """Train a model on every word in ``docs``. ``num_slots`` sets the model size and must be a power of two."""

    def count_partition(batches: Batches, table: np.ndarray) -> None:
        for batch in slices(batches, "text"):
            count_ngrams(batch["text"], table)

    return CharModel(sum_counts(texts(docs).select("text"), count_partition, num_slots))


def count_ngrams(texts: pa.Array, table: np.ndarray) -> None:
    vocabulary, words = split_words(texts)
    terminated_words = pc.binary_join_element_wise(pc.utf8_lower(vocabulary), "", " ")
    characters = code_points(terminated_words.to_numpy(zero_copy_only=False).tolist())
    counts = np.repeat(
        np.bincount(words.values, minlength=len(vocabulary)), characters.lengths
    )
    symbols = chars_to_symbols(characters.values)
    contexts = np.zeros_like(symbols)
    for _ in range(CONTEXT):
        contexts[1:] = advance_contexts(contexts, symbols)[:-1]
    encoded = pa.array(contexts << SYMBOL_BITS | symbols).dictionary_encode()
    contexts, symbols = np.divmod(encoded.dictionary.to_numpy(), 1 << SYMBOL_BITS)
    counts = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64) * (
        contexts | symbols != 0
    )
    for order in range(CONTEXT + 1):
        for next_symbols in (symbols, _ANY):
            np.add.at(table, _slots(contexts, next_symbols, order, len(table)), counts)


def code_points(strings: list[str]) -> RaggedArray:
    return RaggedArray(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
        lengths_to_bounds(list(map(len, strings))),
    )


def chars_to_symbols(characters: np.ndarray) -> np.ndarray:
    """Map letters to symbols and all other characters to ``WORD_END``. Letters in large scripts may share a symbol."""
    high_bit = 1 << SYMBOL_BITS - 1
    letter_symbols = np.minimum(characters, high_bit | characters & high_bit - 1)
    return np.where(
        np.strings.isalpha(characters.view("<U1")), letter_symbols, WORD_END
    ).astype(np.uint64)


def advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return _truncate_contexts(contexts << SYMBOL_BITS | symbols, CONTEXT) * (
        symbols != WORD_END
    )


def _truncate_contexts(contexts: np.ndarray, num_symbols: int) -> np.ndarray:
    return contexts & (1 << SYMBOL_BITS * num_symbols) - 1


def _slots(
    contexts: np.ndarray, symbols: np.ndarray | int, order: int, num_slots: int
) -> np.ndarray:
    ngrams = _truncate_contexts(contexts, order) << SYMBOL_BITS | symbols
    return (mix(ngrams << 3 | order) & num_slots - 1).view(np.int64)
