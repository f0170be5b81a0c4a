"""Deobfuscation of leetspeak, spaced-out words and repeated characters with a noisy-channel model.

Each observed character can be kept, replaced by a similar-looking letter, or deleted. These candidates form a
lattice, and Viterbi decoding finds the path with the lowest combined channel and character-model cost. Keeping
ordinary words, numbers and punctuation has no channel cost, so they change only if the model finds them very unlikely.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import RaggedArray, lengths_to_bounds, ranges, run_bounds
from reeltally.llm.char_model import (
    WORD_END,
    CharModel,
    advance_contexts,
    code_points,
    chars_to_symbols,
)
from reeltally.llm.memo import VectorizedCache
from reeltally.llm.words import split_words

# Maps each leetspeak character to the letters it commonly replaces.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
    "€": "e",
}

# Channel costs in nats. Double letters are usually intentional; runs of three or more usually are not.
SUBSTITUTED = 2.0
SEPARATOR = 1.5
SPACE = 0.5
DOUBLED = 6.0
STRETCHED = 0.1
# Cost of keeping a leetspeak character unchanged in the middle of a word.
STRAY_SYMBOL_COST = 3.0
# Paths whose cost exceeds the best path's by more than this are pruned.
BEAM_THRESHOLD = 16.0

# Minimum number of consecutive single-character words to treat as a possible spaced-out word.
MIN_SPACED_RUN = 3
_SINGLE_CHAR_PATTERN = r"^[^\pL\pN]*[\pL\pN]?[^\pL\pN]*$"

# Lattices are decoded in vectorized batches, one character per step. Long spans are split into segments, and the
# number of characters per batch is bounded because all surviving paths are held in memory.
PART, CHARACTERS_AT_ONCE = 128, 1 << 16

_EPSILON_SYMBOL = 0xFFFFFFFF


class Deobfuscator:
    def __init__(self, model: CharModel):
        self._model = model

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, lowercased and with single spaces between words."""
        spans, span_ids = self.restore_spans(texts)
        joined = (
            RaggedArray.unpack(spans)
            .take(span_ids.values)
            .joined(span_ids.bounds)
            .pack()
        )
        return pc.binary_replace_slice(joined, 0, 1, b"").cast(pa.string())

    def restore_spans(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return the deobfuscated spans, each prefixed with a space, and each text as indices into those spans.

        A span is a distinct word or a run of single-character words.
        """
        vocabulary, words = split_words(texts)
        prefixed = RaggedArray.unpack(
            pc.binary_replace_slice(pc.utf8_lower(vocabulary), 0, 0, " ")
        )
        is_single_char = pc.match_substring_regex(
            vocabulary, _SINGLE_CHAR_PATTERN
        ).to_numpy(zero_copy_only=False)
        single_char_pos = np.flatnonzero(is_single_char[words.values])
        lengths = np.diff(
            run_bounds(
                single_char_pos - np.arange(len(single_char_pos)),
                np.searchsorted(words.bounds, single_char_pos, side="right"),
            )
        )
        runs = RaggedArray(
            single_char_pos[np.repeat(lengths >= MIN_SPACED_RUN, lengths)],
            lengths_to_bounds(lengths[lengths >= MIN_SPACED_RUN]),
        )
        spans = pa.concat_arrays(
            [
                prefixed.pack(),
                prefixed.take(words.values[runs.values]).joined(runs.bounds).pack(),
            ]
        )
        span_ids = words.values.copy()
        span_ids[runs.values] = -1
        span_ids[runs.values[runs.bounds[:-1]]] = len(vocabulary) + np.arange(len(runs))
        return self._memo(spans).cast(pa.string()), RaggedArray(
            span_ids, words.bounds
        ).where(span_ids >= 0)

    @cached_property
    def _memo(self) -> VectorizedCache:
        return VectorizedCache(self._decode)

    def _decode(self, spans: list[str]) -> pa.Array:
        observed = code_points(spans)
        candidates, costs = build_lattice(observed)
        segment_counts = -(-observed.lengths // PART)
        starts = np.repeat(observed.bounds[:-1], segment_counts) + PART * ranges(
            0, segment_counts
        )
        ends = np.minimum(starts + PART, np.repeat(observed.bounds[1:], segment_counts))
        ambiguous_cumsum = lengths_to_bounds(np.isfinite(costs[1:]).any(axis=0))
        is_ambiguous = ambiguous_cumsum[ends] > ambiguous_cumsum[starts]
        best_chars = viterbi(
            self._model, candidates, costs, starts[is_ambiguous], ends[is_ambiguous]
        )
        decoded = RaggedArray(best_chars, observed.bounds).where(
            best_chars != _EPSILON_SYMBOL
        )
        text = decoded.values.tobytes().decode("utf-32-le")
        bounds = decoded.bounds.tolist()
        return pa.array(
            [text[start:end] for start, end in pairwise(bounds)], pa.large_binary()
        )


def build_lattice(observed: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (itself, two letter substitutions and deletion) and their costs.

    Unavailable candidates have infinite cost. A span with no letters, such as a number, can only be kept unchanged.
    """
    characters = observed.values
    span_ids = observed.owners()
    candidates = np.stack(
        [characters, characters, characters, np.full_like(characters, _EPSILON_SYMBOL)]
    )
    costs = np.full(candidates.shape, np.inf, np.float32)
    is_letter = chars_to_symbols(characters) != WORD_END
    non_letter_pos = np.flatnonzero(~is_letter & (characters != ord(" ")))
    for leet_char, letters in LEET.items():
        positions = non_letter_pos[characters[non_letter_pos] == ord(leet_char)]
        for option, letter in enumerate(letters, 1):
            candidates[option, positions], costs[option, positions] = (
                ord(letter),
                SUBSTITUTED,
            )

    is_leet = np.isfinite(costs[1])
    is_alnum = np.strings.isalnum(characters.view("<U1"))
    char_cumsum = lengths_to_bounds(
        is_alnum | (is_leet & (np.roll(characters, 1) == ord(" ")))
    )
    is_interior = (char_cumsum[:-1] > char_cumsum[observed.bounds[:-1]][span_ids]) & (
        char_cumsum[1:] < char_cumsum[observed.bounds[1:]][span_ids]
    )
    costs[0] = np.where(is_interior & is_leet, STRAY_SYMBOL_COST, 0)
    is_separator = is_interior & ~is_alnum
    costs[3, is_separator] = np.where(
        characters[is_separator] == ord(" "), SPACE, SEPARATOR
    )
    run_lengths = np.diff(run_bounds(candidates[1], span_ids))
    is_repeat = (ranges(0, run_lengths) > 0) & (is_letter | is_leet)
    costs[3, is_repeat] = np.where(
        np.repeat(run_lengths, run_lengths)[is_repeat] > 2, STRETCHED, DOUBLED
    )
    costs[
        1:, (np.bincount(span_ids[is_letter], minlength=len(observed)) == 0)[span_ids]
    ] = np.inf
    return candidates, costs


def viterbi(
    model: CharModel,
    candidates: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the best candidate at each position in the given segments, and the observed character elsewhere."""
    best_chars = candidates[0].copy()
    for first, last in pairwise(
        run_bounds(np.cumsum(ends - starts) // CHARACTERS_AT_ONCE)
    ):
        best_paths = np.zeros(0, np.int64)
        for step in reversed(
            _forward_pass(
                model, candidates, costs, starts[first:last], ends[first:last]
            )
        ):
            best_paths = np.append(best_paths, np.flatnonzero(step.is_last))
            best_chars[step.place[best_paths]], best_paths = (
                step.reading[best_paths],
                step.parent[best_paths],
            )
    return best_chars


class _BeamStep(NamedTuple):
    """The beam after one decoding step: each path's position, chosen candidate, backpointer and end-of-segment flag."""

    place: np.ndarray
    reading: np.ndarray
    parent: np.ndarray
    is_last: np.ndarray


def _forward_pass(
    model: CharModel,
    candidates: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[_BeamStep]:
    """Run the beam-pruned Viterbi forward pass, keeping the lowest-cost path per (segment, model context) state."""
    segment = np.arange(len(starts))
    context = np.zeros(len(starts), np.uint64)
    path_cost = np.zeros(len(starts))
    active, steps = np.arange(len(starts)), []
    while len(active):
        option, parent = np.nonzero(
            np.isfinite(costs[:, starts[segment[active]] + len(steps)])
        )
        parent = active[parent]
        segment = segment[parent]
        context = context[parent]
        pos = starts[segment] + len(steps)
        candidate = candidates[option, pos]
        path_cost = path_cost[parent] + costs[option, pos]
        is_last = pos + 1 == ends[segment]
        is_emitted = candidate != _EPSILON_SYMBOL
        for mask, symbols in (
            (is_emitted, chars_to_symbols(candidate[is_emitted])),
            (is_last, np.zeros(is_last.sum(), np.uint64)),
        ):
            path_cost[mask] += np.where(
                context[mask] | symbols, model.cost(context[mask], symbols), 0
            )
            context[mask] = advance_contexts(context[mask], symbols)

        order = np.lexsort((path_cost, context, segment))
        beam = order[run_bounds(segment[order], context[order])[:-1]]
        segment_bounds = run_bounds(segment[beam])
        beam = beam[
            path_cost[beam]
            <= np.repeat(
                np.minimum.reduceat(path_cost[beam], segment_bounds[:-1]),
                np.diff(segment_bounds),
            )
            + BEAM_THRESHOLD
        ]
        segment = segment[beam]
        context = context[beam]
        path_cost = path_cost[beam]
        steps.append(_BeamStep(pos[beam], candidate[beam], parent[beam], is_last[beam]))
        active = np.flatnonzero(~is_last[beam])
    return steps
