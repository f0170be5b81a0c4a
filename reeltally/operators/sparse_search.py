"""Top-k dot product search over sparse vectors, without materializing every pair that shares a feature.

Queries and items are hash-partitioned into blocks of bounded size. Each task processes a tile (one query block and one
item block) and returns only its top pairs. With a vector's features sorted by ascending frequency, its suffix norm at a
feature is the L2 norm of the entries from that feature onwards. The dot product of two vectors is at most the product
of their suffix norms at the first shared feature (prefix filtering; Bayardo, Ma and Srikant, 2007). Each task therefore
scans the features in that order and scores only the candidates whose upper bound can still beat the query's current
threshold. Most candidates are pruned by the time the frequent features are reached.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from reeltally.functions.scores import desc_rounded
from reeltally.operators.best_lists import BestLists
from reeltally.operators.joins import block_count, partitions_for, max_rows_per_task
from reeltally.operators.ranking import top_k

# Tolerance for bound comparisons, so that rounding errors cannot prune a pair that lies exactly on a bound.
ROUNDING_TOLERANCE = 1e-9

# Number of dot products computed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 18

_MATCH_SCHEMA = pa.schema(
    {"query": pa.int64(), "item": pa.int64(), "product": pa.float64()}
)


def best_products(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return ``query``, ``item``, ``product`` and ``pos`` for each query's top ``k`` items that meet its threshold.

    Both inputs are materialized tables of an integer id, a feature and its positive weight; queries have the threshold
    as a fourth column. The result is exact. Products are compared at nine decimals, and ties go to the smaller item id.
    """
    spark = queries.sparkSession
    query_rows = queries.count()
    item_rows = items.count()
    item_blocks = max(math.ceil(item_rows / max_rows_per_task(spark)), 1)
    query_blocks = math.ceil(
        max(
            query_rows / max_rows_per_task(spark),
            block_count(spark, query_rows, 1) / item_blocks,
        )
    )
    partitions = min(
        query_blocks * item_blocks,
        partitions_for(spark, query_rows * item_blocks + item_rows * query_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        id_column: str,
        blocks: int,
        stride: int,
        replicas: int,
        step: int,
    ) -> GroupedData:
        first_tile = pmod(xxhash64(id_column), lit(blocks)).cast("int") * stride
        tile = explode(
            sequence(first_tile, first_tile + (replicas - 1) * step, lit(step))
        )
        return (
            df.withColumn("tile", tile)
            .repartitionById(partitions, "tile")
            .groupBy("tile")
        )

    queries = queries.toDF("query", "asked", "need", "bar")
    items = items.toDF("item", "feature", "weight")
    query_tiles = group_by_tile(
        queries, "query", query_blocks, item_blocks, item_blocks, 1
    )
    matches = query_tiles.cogroup(
        group_by_tile(items, "item", item_blocks, 1, query_blocks, item_blocks)
    ).applyInArrow(
        lambda left, right: top_k_in_tile(left, right, k),
        "query long, item long, product double",
    )
    return top_k(matches, ["query"], [desc_rounded("product"), "item"], k)


def top_k_in_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items within one tile.

    A pair is revisited at each later shared feature, but only with a partial dot product, which has no effect.
    """
    if not len(queries) or not len(items):
        return _MATCH_SCHEMA.empty_table()
    query_features, item_features, count = _index_features_by_frequency(
        queries["asked"], items["feature"]
    )
    query_index = _Entries(
        queries["query"].to_numpy(),
        query_features,
        queries["need"].to_numpy(),
        query_features >= 0,
        count,
    )
    ids = items["item"].to_numpy()
    weights = items["weight"].to_numpy()
    item_index = _Entries(
        ids,
        item_features,
        weights,
        (item_features >= 0) & (_copy_numbers(ids, item_features, weights) < k),
        count,
    )
    min_scores = queries["bar"].to_numpy()[query_index.firsts]
    top_lists = BestLists(min_scores - ROUNDING_TOLERANCE, k)
    column_map = np.full(count, -1)

    for feature in range(count):
        probes = query_index.holders(feature)
        candidates = item_index.holders(feature)
        min_norms = (
            top_lists.bars[query_index.rows[probes]] - ROUNDING_TOLERANCE
        ) / query_index.rests[probes]
        suffix_norms = item_index.rests[candidates]
        order = min_norms.argsort()[: np.count_nonzero(min_norms <= suffix_norms[0])]
        if not len(order):
            continue
        probes = probes[order]
        cutoffs = (-suffix_norms).searchsorted(-min_norms[order], "right")
        left, right = _to_aligned_matrices(
            query_index.tails(probes),
            item_index.tails(candidates[: cutoffs[0]]),
            column_map,
        )
        chunk_rows = _CHUNK_SIZE // len(right) + 1
        for start in range(0, len(probes), chunk_rows):
            rows = query_index.rows[probes[start : start + chunk_rows]]
            scores = left[start : start + chunk_rows] @ right[: cutoffs[start]].T
            is_hit = (
                scores
                >= np.maximum(
                    top_lists.bars[rows] - ROUNDING_TOLERANCE, min_scores[rows]
                )[:, None]
            )
            if len(hit_rows := is_hit.any(axis=1).nonzero()[0]):
                hit_cols = is_hit[hit_rows].any(axis=0).nonzero()[0]
                hit_cols = hit_cols[candidates[hit_cols].argsort()]
                scores = scores[hit_rows][:, hit_cols]
                is_hit = is_hit[hit_rows][:, hit_cols]
                rounded = np.where(is_hit, np.floor(scores * 1e9 + 0.5) / 1e9, -np.inf)
                top_lists.offer(
                    rows[hit_rows],
                    item_index.rows[candidates[hit_cols]],
                    scores,
                    rounded,
                )
    rows, _, item_rows, products = top_lists.entries()
    return pa.table(
        [query_index.ids[rows], item_index.ids[item_rows], products],
        schema=_MATCH_SCHEMA,
    )


class _Entries:
    """Sparse vector entries selected by the ``kept`` mask, sorted by vector and then by ascending feature frequency."""

    def __init__(
        self,
        ids: np.ndarray,
        features: np.ndarray,
        weights: np.ndarray,
        kept: np.ndarray,
        count: int,
    ):
        self.ids, self.firsts, rows = np.unique(
            ids, return_index=True, return_inverse=True
        )
        order = np.flatnonzero(kept)[np.argsort(rows[kept] * count + features[kept])]
        self.rows = rows[order]
        self._features = features[order]
        self._weights = weights[order]
        self._ends = np.cumsum(np.bincount(self.rows))
        self.rests = np.sqrt(
            pd.Series(self._weights[::-1] ** 2)
            .groupby(self.rows[::-1])
            .cumsum()
            .to_numpy()[::-1]
        )
        self._by_feature = np.lexsort((-self.rests, self._features))
        self._bounds = np.searchsorted(
            self._features[self._by_feature], np.arange(count + 1)
        )

    def holders(self, feature: int) -> np.ndarray:
        """Return the feature's posting list: its entry indices, sorted by descending suffix norm (``rests``)."""
        return self._by_feature[self._bounds[feature] : self._bounds[feature + 1]]

    def tails(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vector suffixes starting at ``entries`` as COO (row, feature, weight) arrays, one row each."""
        ends = self._ends[self.rows[entries]]
        rows = np.arange(len(entries)).repeat(ends - entries)
        indices = (ends - (ends - entries).cumsum())[rows] + np.arange(len(rows))
        return rows, self._features[indices], self._weights[indices]


def _index_features_by_frequency(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return both columns encoded by feature frequency rank (-1 if not shared), and the number of shared features."""
    encoded = pa.concat_arrays([*left.chunks, *right.chunks]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left)])
    left_counts, right_counts = (
        np.bincount(side, minlength=len(encoded.dictionary)) for side in codes
    )
    shared = np.flatnonzero(left_counts * right_counts)
    ranks = np.full(len(encoded.dictionary), -1)
    ranks[shared[np.argsort((left_counts + right_counts)[shared])]] = np.arange(
        len(shared)
    )
    return ranks[codes[0]], ranks[codes[1]], len(shared)


def _copy_numbers(
    ids: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each entry, count the duplicates of its vector that have a smaller id. These always rank ahead of it."""
    hashes = pd.util.hash_array(
        pd.util.hash_array(features) + pd.util.hash_array(weights)
    )
    fingerprints = pd.Series(hashes).groupby(ids).sum()
    return (
        fingerprints.groupby(fingerprints)
        .cumcount()
        .to_numpy()[fingerprints.index.get_indexer(ids)]
    )


def _to_aligned_matrices(
    left: tuple, right: tuple, column_map: np.ndarray
) -> list[np.ndarray]:
    """Convert two ``tails`` results to dense matrices over their shared features.

    ``column_map`` is a scratch buffer filled with -1. Each shared feature has at least as many postings as there are
    matrix rows, so no matrix is larger than the tile.
    """
    column_map[left[1]] = 0
    shared = np.unique(right[1][column_map[right[1]] == 0])
    column_map[left[1]], column_map[shared] = -1, np.arange(len(shared))
    matrices = [
        np.zeros((rows[-1] + 1, len(shared) + 1)) for rows, _, _ in (left, right)
    ]
    for matrix, (rows, features, weights) in zip(matrices, (left, right)):
        matrix[rows, column_map[features]] = weights
    column_map[shared] = -1
    return [matrix[:, :-1] for matrix in matrices]
