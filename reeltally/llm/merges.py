"""Vectorized byte-pair encoding (BPE) of a batch of words, using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). A cheap candidate can therefore be verified pairwise, without replaying the merges.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from reeltally.llm.batches import RaggedArray, lengths_to_bounds, ranges

# Vectorized loops process all words at once and iterate once per symbol of the longest word. Words longer than this
# are split into chunks when proposing tokens, and are merged individually.
STRETCH = 96


class Merges:
    """BPE merge rules. ``merges`` holds (left, right, merged) ids in priority order; ``symbols`` holds the base ids."""

    def __init__(self, merges: np.ndarray, symbols: np.ndarray, size: int):
        self._size, self._never = size, len(merges)
        pairs = pd.Series(np.arange(len(merges)), merges[:, 0] * size + merges[:, 1])
        pairs = pairs[~pairs.index.duplicated(keep="last")]
        self._pairs, self._pair_ranks = pairs.index, np.append(
            pairs.to_numpy(), self._never
        )
        self._merged = merges[:, 2]

        # For each token, record the rank of the first merge that produces it and that merge's two inputs.
        merged_ids, first_idx = np.unique(
            self._merged[pairs.to_numpy()], return_index=True
        )
        self._born = np.full(size, -1)
        self._born[merged_ids] = pairs.to_numpy()[first_idx]
        self._parts = np.zeros((size, 2), np.int64)
        self._parts[merged_ids] = merges[self._born[merged_ids], :2]
        self._build_trie(
            self._spellings(merged_ids[np.argsort(self._born[merged_ids])], symbols)
        )

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Encode each row of symbols as a row of tokens. Rows must be non-empty."""
        proposed = self.propose(words)
        failed = np.flatnonzero(~self.verify(proposed))
        exact = self.merge(words.take(failed))
        combined = RaggedArray(
            np.append(proposed.values, exact.values),
            lengths_to_bounds(np.append(proposed.lengths, exact.lengths)),
        )
        source_rows = np.arange(len(words))
        source_rows[failed] = len(words) + np.arange(len(failed))
        return combined.take(source_rows)

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Propose tokens by greedy longest-prefix matching, restarting at the trie root after each match."""
        chunk_counts = -(-words.lengths // STRETCH)
        start = np.repeat(words.bounds[:-1], chunk_counts) + STRETCH * ranges(
            0, chunk_counts
        )
        end = np.minimum(start + STRETCH, np.repeat(words.bounds[1:], chunk_counts))
        token_at = np.full(len(words.values), -1)
        while len(start):
            active = np.arange(len(start))
            node = np.zeros_like(start)
            pos = start
            match_end = start + 1
            while len(active):
                node = (
                    self._edges.get_indexer(node * self._size + words.values[pos]) + 1
                )
                pos = pos + 1
                matched = self._token_of[node] >= 0
                token_at[start[active[matched]]], match_end[active[matched]] = (
                    self._token_of[node[matched]],
                    pos[matched],
                )
                has_next = (node > 0) & (pos < end[active])
                active = active[has_next]
                node = node[has_next]
                pos = pos[has_next]
            start = match_end[match_end < end]
            end = end[match_end < end]
        return RaggedArray(token_at, words.bounds).where(token_at >= 0)

    def verify(self, proposed: RaggedArray) -> np.ndarray:
        """Return whether each row of proposed tokens is the BPE encoding of its word."""
        row_ids = proposed.owners()
        pair_idx = np.flatnonzero(row_ids[1:] == row_ids[:-1])
        compatible = self._stay_apart(
            proposed.values[pair_idx],
            proposed.values[pair_idx + 1],
            np.full(len(pair_idx), self._never),
        )
        is_valid = np.ones(len(proposed), bool)
        is_valid[row_ids[pair_idx[~compatible]]] = False
        return is_valid

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Apply standard BPE: each iteration merges the lowest-rank pair in every word, leftmost on ties."""
        token_at = np.full(len(words.values), -1)
        for row in np.flatnonzero(words.lengths > STRETCH):
            token_at[words.bounds[row] : words.bounds[row + 1]] = self._merge_long(
                words[row]
            )
        positions = np.flatnonzero(np.repeat(words.lengths <= STRETCH, words.lengths))
        tokens = words.values[positions]
        lengths = words.lengths[words.lengths <= STRETCH]
        while len(lengths):
            ends = np.cumsum(lengths)
            ranks = np.append(self._rank(tokens[:-1], tokens[1:]), 0)
            ranks[ends - 1] = self._never
            rank, pos = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), ends - lengths
                ),
                1 << 32,
            )
            can_merge = rank < self._never
            active = np.repeat(can_merge, lengths)
            token_at[positions[~active]] = tokens[~active]
            tokens[pos[can_merge]] = self._merged[rank[can_merge]]
            active[pos[can_merge] + 1] = False
            tokens = tokens[active]
            positions = positions[active]
            lengths = lengths[can_merge] - 1
        return RaggedArray(token_at, words.bounds).where(token_at >= 0)

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply BPE to one long word in ``O(n log n)`` using a heap. Positions removed by a merge hold -1."""
        tokens, size = word.tolist(), len(word)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._rank(word[:-1], word[1:]).tolist(), self._never]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._never
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[removed], ranks[pos] = (
                int(self._merged[rank]),
                -1,
                -1,
                -1,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = tokens[left] * self._size + tokens[next_pos[left]]
                    ranks[left] = (
                        int(self._pair_ranks[self._pairs.get_loc(pair)])
                        if pair in self._pairs
                        else -1
                    )
                    if ranks[left] >= 0:
                        heapq.heappush(heap, (ranks[left], left))
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left * self._size + right)]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by any merge of rank below ``rank_limit``.

        Merges on either side of the boundary are undone in reverse order. At each step, the two adjacent tokens
        would have merged if their own merge precedes the one just undone; equal ranks apply left to right.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            would_merge = self._rank(left, right) < rank_limit
            compatible[pending[would_merge]] = False
            active = ~would_merge & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._parts[left, 1], left)
            right = np.where(undo_left, right, self._parts[right, 0])
        return compatible

    def _spellings(
        self, merged_ids: np.ndarray, symbols: np.ndarray
    ) -> dict[int, tuple[int, ...]]:
        """Map each token that is the encoding of its own text to its symbols. Only these tokens may be proposed."""
        token_symbols = {symbol: (symbol,) for symbol in symbols.tolist()}
        merged_ids = merged_ids[
            self._stay_apart(*self._parts[merged_ids].T, self._born[merged_ids])
        ]
        for token, (left, right) in zip(
            merged_ids.tolist(), self._parts[merged_ids].tolist()
        ):
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        return token_symbols

    def _build_trie(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build the token trie. Node 0 is the root; edge ``i``, keyed by parent and symbol, leads to node ``i + 1``."""
        edges, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_of = np.full(len(edges) + 1, -1)
        self._token_of[terminal_nodes] = list(token_symbols)
