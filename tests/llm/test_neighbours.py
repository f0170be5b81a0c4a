import numpy as np
import pytest

from reeltally.llm.neighbours import (
    build_index,
    nearest_neighbours,
    select_rerank_candidates,
)
from reeltally.llm.rabitq import Quantizer
from tests.llm.corpora import with_clashing_columns
from tests.support import collect_sorted_rows, table

SCHEMA = "vec_id long, embedding array<float>"


def test_distance_estimates_respect_error_bound_and_prune_most_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(3, size=(5000, 48))
    queries = rng.normal(3, size=(20, 48))
    quantizer = Quantizer(vectors.mean(axis=0), code_bits=256, seed=0)
    codes = quantizer.encode(vectors)
    estimates, errors = quantizer.estimate(queries, codes)
    z_scores = (estimates - np.square(queries[:, None] - vectors).sum(axis=2)) / errors
    assert codes.bits.nbytes == 5000 * 32
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.8 < z_scores.std() < 1.05
        and (z_scores > 3).mean() < 0.002
    )
    assert (
        len(
            select_rerank_candidates(
                queries[0], vectors, estimates[0], estimates[0] - 3 * errors[0], 10
            )
        )
        < 500
    )


def test_recall_and_exact_scores_across_tiles_with_many_duplicates(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours = nearest_neighbours(
        build_index(vectors_df),
        vectors_df.where("vec_id % 10 = 0"),
        block_values=32 * 100,
    ).collect()
    distances = np.linalg.norm(vectors[::10, None].astype(float) - vectors, axis=2)
    distances[np.arange(150), np.arange(0, 1500, 10)] = np.inf
    ground_truth = np.argsort(distances, axis=1, kind="stable")[:, :10]
    assert sorted(row[:2] for row in neighbours) == [
        (query, rank) for query in range(0, 1500, 10) for rank in range(1, 11)
    ]
    assert all(
        row.score == pytest.approx(distances[row.query_id // 10, row.vec_id], 1e-12)
        for row in neighbours
    )
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 10] for row in neighbours])
        >= 0.99
    )
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 30] == list(
        range(0, 30, 3)
    )


def test_ignores_invalid_vectors_and_matches_only_equal_dimensions(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (3, [4.0, -4.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [np.nan, 1.0]),
        (10, [1.0, -np.inf]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, SCHEMA, [*valid_rows, *invalid_rows, (None, [1.0, 1.0])])
    )
    expected = [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 8.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 8.0),
    ]
    assert (
        collect_sorted_rows(nearest_neighbours(build_index(vectors_df), vectors_df))
        == expected
    )


def test_handles_empty_inputs_and_single_vector_index(spark):
    empty_df, single_vector_df, queries_df = (
        table(spark, SCHEMA, rows)
        for rows in ([], [(1, [3.0])], [(2, [1.0]), (3, [1.0, 2.0])])
    )
    index = build_index(single_vector_df)
    assert (
        nearest_neighbours(build_index(empty_df), queries_df).isEmpty()
        and nearest_neighbours(index, empty_df).isEmpty()
    )
    assert collect_sorted_rows(nearest_neighbours(index, queries_df)) == [
        (2, 1, 1, 2.0)
    ]
