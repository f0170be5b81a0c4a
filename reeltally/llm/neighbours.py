"""Nearest-neighbour search by Euclidean distance, using one-bit quantization to select candidates for exact reranking.

Input tables need an integer ``vec_id`` and an array ``embedding``; other columns are ignored. Rows are dropped if the
id is null or the vector is null, empty, all zeros or has a null or non-finite component. Only vectors of the same
dimension are compared. For duplicate ids, the greatest vector is used. Empty tables produce an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reeltally.llm.batches import (
    Batches,
    RaggedArray,
    CachedBroadcast,
    lengths_to_bounds,
    map_partitions,
)
from reeltally.llm.rabitq import Codes, Quantizer
from reeltally.operators.joins import shuffle_partitions
from reeltally.operators.ranking import greatest_per_key, top_k
from reeltally.workspace import materialize

# Number of (query, code) distances estimated per batch, sized to fit in the CPU cache.
PAIRS_PER_BATCH = 1 << 17

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id, embedding, code, radius, alignment``, with its row count and quantizer."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame, code_bits: int = 256, sample_size: int = 4096, seed: int = 0
) -> VectorIndex:
    """Quantize every vector. Only the centroid is fitted, as the mean of ``sample_size`` vectors sampled by hash."""
    valid_vectors = materialize(_clean_vectors(vectors))
    num_vectors, max_dim = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size).collect()
    )
    padded = [
        np.pad(row.embedding, (0, max_dim - len(row.embedding))) for row in sample
    ]
    quantizer = Quantizer(
        np.mean(padded, axis=0) if sample else np.zeros(1), code_bits, seed
    )
    quantizer_bc = CachedBroadcast(vectors.sparkSession, quantizer)

    def encode_partition(batches: Batches):
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for group in (batch.filter(dims == dim) for dim in np.unique(dims)):
                bits, radius, alignment = quantizer_bc.value.encode(
                    _to_matrix(group["embedding"])
                )
                codes = RaggedArray(
                    bits.ravel(), lengths_to_bounds(np.full(len(bits), bits.shape[1]))
                ).pack()
                yield group["vec_id"], group["embedding"], codes, radius, alignment

    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {embedding_type}, code binary, radius double, alignment double"
    return VectorIndex(
        materialize(map_partitions(valid_vectors, encode_partition, schema)),
        num_vectors,
        quantizer,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 3.0,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` nearest neighbours, excluding its own id.

    ``score`` is the exact distance in double precision, and ties go to the smaller id. A vector is pruned only if
    its estimate minus ``confidence`` standard errors still exceeds the k-th exact distance. At a confidence of 3,
    the chance of missing a true neighbour is at most about 1 in 700.

    The index and queries are hash-partitioned by id into blocks of about ``block_values`` components, and each task
    searches one pair of blocks. Neither table is broadcast or collected, and duplicate vectors do not cause skew.
    """
    spark = queries.sparkSession
    queries = materialize(_clean_vectors(queries))
    block_rows = max(block_values // len(index.quantizer.centre), 1)
    index_blocks, query_blocks = (
        max(math.ceil(count / block_rows), 1) for count in (index.size, queries.count())
    )
    num_partitions = max(
        shuffle_partitions(spark), min(index_blocks * query_blocks, 100_000)
    )
    quantizer_bc = CachedBroadcast(spark, index.quantizer)

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_tile(df: DataFrame, index_block: Column, query_block: Column):
        tile_keys = {
            "width": F.size("embedding"),
            "index_block": index_block,
            "query_block": query_block,
        }
        return (
            df.withColumns(tile_keys)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    def search(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(index_table)):
            return _RESULT_SCHEMA.empty_table()
        return _search_tile(quantizer_bc.value, query_table, index_table, k, confidence)

    query_tiles = group_by_tile(
        queries, explode_blocks(index_blocks), hash_to_block(query_blocks)
    )
    index_tiles = group_by_tile(
        index.rows, hash_to_block(index_blocks), explode_blocks(query_blocks)
    )
    candidates = query_tiles.cogroup(index_tiles).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    return top_k(candidates, ["query_id"], ["score", "vec_id"], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def select_rerank_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    lower_bounds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the top ``k`` rows by estimate, plus any whose lower bound is at most their largest exact distance."""
    if len(vectors) <= k:
        return np.arange(len(vectors))
    top_rows = np.argpartition(estimates, k)[:k]
    cutoff = _squared_distances(query, vectors[top_rows]).max()
    return np.union1d(top_rows, np.flatnonzero(lower_bounds <= cutoff * (1 + 1e-9)))


def _search_tile(
    quantizer: Quantizer,
    query_table: pa.Table,
    index_table: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    query_ids = query_table["vec_id"].to_numpy()
    queries = _to_matrix(query_table["embedding"].combine_chunks())
    ids = index_table["vec_id"].to_numpy()
    vectors = _to_matrix(index_table["embedding"].combine_chunks())
    bits = RaggedArray.unpack(
        index_table["code"].combine_chunks(), "<u8"
    ).values.reshape(len(ids), -1)
    codes = Codes(
        np.asfortranarray(bits),
        index_table["radius"].to_numpy(),
        index_table["alignment"].to_numpy(),
    )
    results = []
    batch_size = max(PAIRS_PER_BATCH // len(ids), 1)
    for start in range(0, len(queries), batch_size):
        estimates, errors = quantizer.estimate(
            queries[start : start + batch_size], codes
        )
        for query_id, query, estimate, error in zip(
            query_ids[start:], queries[start:], estimates, errors
        ):
            # Request k + 1 candidates because the query's own row may be one of them.
            rows = select_rerank_candidates(
                query, vectors, estimate, estimate - confidence * error, k + 1
            )
            rows = rows[ids[rows] != query_id]
            scores = np.sqrt(_squared_distances(query, vectors[rows]))
            nearest = np.lexsort((ids[rows], scores))[:k]
            results.append(
                (np.full(len(nearest), query_id), ids[rows[nearest]], scores[nearest])
            )
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_RESULT_SCHEMA)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_vectors = vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return greatest_per_key(
        valid_vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding"),
        ["vec_id"],
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _squared_distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors - query).sum(axis=1)
