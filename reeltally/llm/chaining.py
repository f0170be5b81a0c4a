"""Seeding, collinear chaining and alignment of word sequences, as used to map sequencing reads."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from reeltally.llm.batches import RaggedArray, ranges

# Gap penalty for each word a chain skips in either text. A matched word scores 1.
GAP_COST = 0.2

# X-drop threshold, in edits: extension stops once the score falls this far below the best score.
DROP_EDITS = 10

# Edit penalty during extension. At this value an alignment keeps extending as long as half the words match.
END_COST = 2


class Match(NamedTuple):
    """A run of seeds from word ``first`` to word ``last`` of a text, all offset by ``shift`` words in the source."""

    first: int
    last: int
    shift: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaximum:
    """A Fenwick tree for prefix-maximum queries over (value, item) pairs."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def before(self, index: int) -> tuple[float, int]:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def minimizers(hashes: RaggedArray, window: int) -> np.ndarray:
    """Flag hashes that are the minimum of a sliding ``window`` in their row. Identical text yields identical seeds."""

    def sliding_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduce(
            ufunc,
            (values[offset : offset + len(hashes.values)] for offset in range(window)),
        )

    window_minima = sliding_reduce(np.minimum, np.pad(hashes.values, (0, window - 1)))
    tail_lengths = np.minimum(hashes.lengths, window - 1)
    window_minima[ranges(hashes.bounds[1:] - tail_lengths, tail_lengths)] = 0
    return (
        sliding_reduce(np.maximum, np.pad(window_minima, (window - 1, 0)))
        == hashes.values
    )


def chains(matches: Sequence[Match], seed_score: int) -> Iterator[list[Match]]:
    """Split matches, given in text order, into collinear chains and yield them highest score first.

    A chain's score is its matched word count minus ``GAP_COST`` per skipped word. The gap penalty separates into one
    term per endpoint, so the best predecessor is a prefix maximum over source positions: ``O(n log n)`` overall.
    """
    source_ends = sorted(match.last + match.shift for match in matches)
    tree = PrefixMaximum(len(matches))
    scores = []
    predecessors = []
    for index, (first, last, shift) in enumerate(matches):
        value, predecessor = tree.before(bisect_left(source_ends, first + shift))
        prefix_score = value - GAP_COST * (2 * first + shift)
        scores.append(last - first + seed_score + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else None)
        tree.offer(
            bisect_left(source_ends, last + shift),
            (scores[-1] + GAP_COST * (2 * last + shift), index),
        )
    visited = {None}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    text: list[int],
    source: list[int],
    text_pos: int,
    source_pos: int,
    edit_cost: float,
    x_drop: int = DROP_EDITS,
) -> Alignment:
    """Return the longest alignment through the anchor positions with at least ``edit_cost`` text words per edit."""
    left_ends = extend(text[:text_pos][::-1], source[:source_pos][::-1], x_drop)
    right_ends = extend(text[text_pos:], source[source_pos:], x_drop)
    # Suffix minimum of each right extension's word deficit, given its edits. Rounding keeps the threshold exact.
    deficits = list(
        accumulate(
            (
                round(edit_cost * edits - words, 6)
                for words, _, edits in right_ends[::-1]
            ),
            min,
        )
    )[::-1]
    candidates = []
    for left, source_left, left_edits in left_ends:
        if cutoff := bisect_right(deficits, round(left - edit_cost * left_edits, 6)):
            right, source_right, right_edits = right_ends[cutoff - 1]
            source_span = source_pos - source_left, source_pos + source_right
            candidates.append(
                Alignment(
                    text_pos - left,
                    text_pos + right,
                    *source_span,
                    left_edits + right_edits,
                )
            )
    return max(
        candidates,
        key=lambda alignment: (alignment.end - alignment.start, -alignment.edits),
    )


def extend(
    text: list[int], source: list[int], x_drop: int
) -> list[tuple[int, int, int]]:
    """Return (text length, source length, edit distance) for increasingly long aligned prefixes.

    Uses greedy X-drop extension (Zhang et al., 2000). An alignment's score is its mean length minus ``END_COST`` per
    insertion, deletion or substitution, and it may end wherever it ties or beats the best score so far. Only the
    furthest-reaching point on each diagonal is kept per edit count, so each matching word costs one comparison.
    """
    ends, best_score, edits = {}, 0.0, 0
    frontier = {0: 0}
    text_end = len(text)
    source_end = len(source)
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, offset in frontier.items():
            limit = min(text_end, source_end - diagonal)
            while offset < limit and text[offset] == source[offset + diagonal]:
                offset += 1
            score = offset + diagonal / 2 - END_COST * edits
            if score < best_score - x_drop * END_COST:
                continue
            if score >= best_score:
                ends[edits], best_score = (offset, offset + diagonal, edits), score
            if offset < text_end and next_frontier.get(diagonal - 1, -1) <= offset:
                next_frontier[diagonal - 1] = offset + 1
            if offset < limit and next_frontier.get(diagonal, -1) <= offset:
                next_frontier[diagonal] = offset + 1
            if (
                offset + diagonal < source_end
                and next_frontier.get(diagonal + 1, -1) < offset
            ):
                next_frontier[diagonal + 1] = offset
        frontier, edits = next_frontier, edits + 1
    return list(ends.values())
