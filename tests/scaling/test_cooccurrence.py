import re

import numpy as np
import pyarrow as pa

from reeltally.operators import cooccurrence
from reeltally.recommend.neighbours import audience_neighbours
from tests.support import assert_same_rows, get_query_plan, clone_session, table


def test_rebatch_bounds_batch_size_without_splitting_items():
    stripes = pa.table(
        {
            "task": [0] * 300,
            "item": [n // 3 for n in range(300)],
            "partners": [[1, 2, 3, 4]] * 300,
        }
    )
    batches = list(cooccurrence.whole_items(stripes.to_batches(7), 40))
    assert [len(batch) for batch in batches] == [9] * 33 + [3]
    assert pa.concat_tables(batches).equals(stripes)


def test_basket_and_stripe_partition_counts_scale_with_input_size(spark):
    spark = clone_session(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.reeltally.rowsPerTask": "1000"},
    )
    basket_items = spark.range(20_000).selectExpr("id div 10 AS uid", "id % 997 AS mid")
    plan = get_query_plan(cooccurrence.cooccurrences(basket_items, ["uid"], "mid", 1))
    assert re.search(r"hashpartitioning\(uid#\w+, 20\)", plan) and re.search(
        r"task#\w+\)?, 23\)", plan
    )


def test_item_filter_runs_once_per_basket_before_explode(spark):
    basket_items = spark.range(120).selectExpr("id % 4 AS uid", "id div 4 AS mid")
    plan = get_query_plan(
        cooccurrence.cooccurrences(basket_items, ["uid"], "mid", 1, spark.range(3))
    )
    after_explode, before_explode = plan.split("Generate posexplode")
    assert "lambdafunction" not in after_explode and "lambdafunction" in before_explode


def test_pair_aggregation_and_ranking_partition_counts_scale_with_input_size(spark):
    spark = clone_session(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.reeltally.rowsPerTask": "1000"},
    )
    plan = get_query_plan(
        audience_neighbours(
            spark.range(20_000).selectExpr("id div 10 AS uid", "id % 997 AS mid")
        )
    )
    assert min(map(int, re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan))) >= 20


def test_neighbours_match_brute_force_with_ties_salted_items_and_large_baskets(spark):
    spark = clone_session(spark, {"spark.reeltally.rowsPerTask": "1000"})
    rng = np.random.default_rng(1)
    rated = rng.random((120, 60)) < rng.random(60) ** 3
    rated[:2], rated[:, 50:] = rng.random((2, 60)) < 0.8, rated[:, :10]
    common, expected = rated.T.astype(int) @ rated, []
    for a in range(60):
        candidates = [b for b in range(60) if b != a and common[a, b] >= 3]
        similarity = {
            b: float(common[a, b] / np.sqrt(common[a, a] * common[b, b]))
            for b in candidates
        }
        nearest = sorted(candidates, key=lambda b: -round(similarity[b], 9))[:3]
        expected += [
            (a, pos, b, int(common[a, b]), similarity[b])
            for pos, b in enumerate(nearest, 1)
        ]
    assert_same_rows(
        audience_neighbours(
            table(spark, "uid long, mid long", np.argwhere(rated).tolist()), 3
        ),
        expected,
    )
