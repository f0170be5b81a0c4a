"""Weighted word shingles, probability Jaccard similarity and ProbMinHash sketches (Ertl, 2020)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reeltally.llm.batches import RaggedArray, lengths_to_bounds, ranges
from reeltally.llm.words import mix, row_hashes, shingles

SHINGLE_BITS = 44
MAX_BURST_LENGTH = 32


class Bags(NamedTuple):
    """The distinct shingles of each text in ascending order, with their weights."""

    shingles: RaggedArray
    weights: RaggedArray

    def take(self, rows: np.ndarray) -> Bags:
        starts = self.shingles.bounds[rows]
        lengths = self.shingles.bounds[rows + 1] - starts
        indices = ranges(starts, lengths)
        bounds = lengths_to_bounds(lengths)
        return Bags(
            RaggedArray(self.shingles.values[indices], bounds),
            RaggedArray(self.weights.values[indices], bounds),
        )


def weighted_shingles(words: RaggedArray, width: int) -> Bags:
    """Return each text's shingles, weighted by ``1 + ln(count)`` so that a repeated line does not dominate.

    A text with fewer than ``width`` words, including an empty text, is treated as a single shingle.
    """
    ngrams = shingles(words, width)
    short_rows = np.flatnonzero(ngrams.lengths == 0)
    hashes = np.insert(
        ngrams.values, ngrams.bounds[short_rows], row_hashes(words.take(short_rows))
    )
    distinct, counts = RaggedArray(
        hashes >> 64 - SHINGLE_BITS, lengths_to_bounds(np.maximum(ngrams.lengths, 1))
    ).counted(SHINGLE_BITS)
    return Bags(distinct, RaggedArray(1 + np.log(counts), distinct.bounds))


def sketches(bags: Bags, num_registers: int) -> np.ndarray:
    """Return a row of 16-bit registers per text. Two texts match in each with probability equal to their similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival is assigned to a
    random register, which stores the label of its earliest arrival. Sampling for a shingle stops once its arrival
    time exceeds the latest time in its text's registers, so in a long text nearly all stop after one arrival.
    """
    earliest = np.full(
        (len(bags.shingles), num_registers), np.iinfo(np.uint64).max, np.uint64
    )
    row_ids = bags.shingles.owners()
    hashes = bags.shingles.values
    rates = bags.weights.values
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        burst_length = min(max(num_draws, 1), MAX_BURST_LENGTH)
        random_bits = mix(
            np.arange(num_draws, num_draws + burst_length, dtype=np.uint64)[:, None]
            << SHINGLE_BITS
            | hashes
        )
        times = (
            last_times
            - np.cumsum(np.log(((random_bits >> 32) + 0.5) / 2**32), axis=0) / rates
        )
        # Positive floats sort like their bit patterns, so one integer minimum selects both the time and its label.
        arrivals = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 16
            | random_bits & 0xFFFF
        )
        register_idx = row_ids * num_registers + (
            (random_bits >> 16 & 0xFFFF) * num_registers >> 16
        ).view(np.int64)
        np.minimum.at(earliest.ravel(), register_idx.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < earliest.max(axis=1)[row_ids])
        row_ids = row_ids[active]
        hashes = hashes[active]
        rates = rates[active]
        last_times = times[-1, active]
        num_draws += burst_length
    return earliest.astype("<u2")


def similarities(bags: Bags, row: int, other_rows: np.ndarray) -> np.ndarray:
    """Return the exact probability Jaccard similarity between ``row`` and each of ``other_rows``.

    This is the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``, which reduces to the standard
    Jaccard similarity when weights are equal. With shingles sorted by ``x / y``, the maximum is the second term for
    all j up to i and the first term for the rest, so cumulative sums suffice.
    """
    row_shingles = bags.shingles[row]
    other_bags = bags.take(other_rows)
    indices = np.minimum(
        np.searchsorted(row_shingles, other_bags.shingles.values), len(row_shingles) - 1
    )
    shared = np.flatnonzero(row_shingles[indices] == other_bags.shingles.values)
    row_ids = other_bags.shingles.owners()[shared]
    x = bags.weights[row][indices[shared]]
    y = other_bags.weights.values[shared]
    order = np.argsort(row_ids + x / (x + y), kind="stable")
    x = x[order]
    y = y[order]
    row_starts = np.searchsorted(row_ids, np.arange(len(other_rows)))

    def cumsum_by_row(weights: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(weights))
        return sums[1:] - sums[row_starts][row_ids]

    other_totals = np.add.reduceat(
        other_bags.weights.values, other_bags.weights.bounds[:-1]
    )
    other_unshared = other_totals - np.bincount(row_ids, y, len(other_rows))
    terms = 1 / (
        (bags.weights[row].sum() - cumsum_by_row(x)) / x
        + (other_unshared[row_ids] + cumsum_by_row(y)) / y
    )
    return np.bincount(row_ids, terms, len(other_rows))
