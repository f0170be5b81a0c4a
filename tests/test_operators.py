"""Test the generic operators against brute-force results on the small-data and large-data code paths."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from reeltally.functions.flags import Flags
from reeltally.operators.cooccurrence import cooccurrences
from reeltally.operators.graphs import connected_components
from reeltally.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    lookup_join,
    max_rows_per_task,
    tiled_join,
)
from reeltally.operators.minhash import near_duplicate_sets
from reeltally.operators.ranking import running_total, top_k
from reeltally.operators.similarity import cosine_neighbours
from reeltally.recommend.picks import top_k_unseen
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    clone_session,
    table,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large_spark, how):
    facts = large_spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 40 END AS key", "id"
    )
    lookup = table(
        large_spark,
        "key long, label string",
        [(7, "a"), (7, "b"), (8, "c"), (99, "d"), (None, "e")],
    )
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_salting_splits_hot_key_into_bounded_buckets(large_spark):
    facts = large_spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    bucket_sizes = Counter(
        (row.key, row[SALT_COLUMN])
        for row in HotKeys(facts, ["key"]).split(facts).collect()
    )
    assert max(bucket_sizes.values()) < 2 * max_rows_per_task(large_spark)
    assert {salt for key, salt in bucket_sizes if key != -1} == {0}


def test_salting_spreads_duplicate_rows_across_buckets(large_spark):
    facts = large_spark.range(0, 3000, 1, 60).selectExpr("7 AS key")
    bucket_sizes = Counter(
        row[SALT_COLUMN] for row in HotKeys(facts, ["key"]).split(facts).collect()
    )
    assert max(bucket_sizes.values()) <= 300


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    spark = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    facts = spark.range(10**5)
    assert SALT_COLUMN not in get_query_plan(lookup_join(facts, spark.range(10), "id"))
    assert SALT_COLUMN in get_query_plan(lookup_join(facts, facts, "id"))


def test_tiled_join_matches_plain_join(large_spark):
    left = large_spark.range(120).selectExpr("if(id < 60, 0, id % 9) AS key", "id AS a")
    right = large_spark.range(90).selectExpr(
        "if(id < 40, 0, id % 11) AS key", "id AS b"
    )
    assert_same_rows(tiled_join(left, right, ["key"]), left.join(right, "key"))


@pytest.mark.parametrize("count", [0, 130])
def test_bit_flags_support_any_number_of_labels(spark, count):
    flags = Flags([str(n) for n in range(count)])
    df = spark.range(140).selectExpr("id", "string(id) AS label")
    partials = df.groupBy((col("id") % 6).alias("part")).agg(*flags.collect("label"))
    merged = (
        partials.groupBy((col("part") % 3).alias("rest"))
        .agg(*flags.union())
        .select("rest", flags.labels())
    )
    assert dict(merged.collect()) == {
        remainder: [str(n) for n in range(remainder, count, 3)]
        for remainder in range(3)
    }


def test_running_totals_span_partitions_and_keep_null_groups(any_spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), step, rng.randrange(9))
        for step in range(400)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        sums = list(accumulate(weight for *_, weight in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    df = table(any_spark, "name string, step int, weight int", rows)
    assert_same_rows(
        running_total(df, ["name"], [desc("step")], col("weight"), "so_far", "total"),
        expected,
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_supports_small_and_large_k(spark, k):
    actual = top_k(
        spark.range(3000).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], k
    )
    assert_same_rows(
        actual, [(n, n % 2, (2999 - n) // 2 + 1) for n in range(3000 - 2 * k, 3000)]
    )
    assert ("WindowGroupLimit" in get_query_plan(actual)) == (k == 3)


@pytest.mark.parametrize("min_common", [1, 3, 18])
def test_cooccurrences_match_brute_force(any_spark, min_common):
    rng = random.Random(min_common)
    items = [-(2**63), 2**63 - 1, *range(28)]
    baskets = (
        [rng.sample(items, rng.randrange(1, 12)) for _ in range(80)]
        + [items] * 4
        + [items[:5]] * 30
    )
    counts = Counter(item for basket in baskets for item in basket)
    sorted_baskets = [
        sorted(basket, key=lambda item: (counts[item], item)) for basket in baskets
    ]
    pair_counts = Counter(
        pair for basket in sorted_baskets for pair in combinations(basket, 2)
    )
    rows = [(uid, mid) for uid, basket in enumerate(baskets) for mid in basket]
    basket_items = table(any_spark, "uid long, mid long", rows)
    actual = cooccurrences(basket_items, ["uid"], "mid", min_common).select(
        "a", "b", "common", "size_a", "size_b"
    )
    assert_same_rows(
        actual,
        [
            (a, b, n, counts[a], counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_common
        ],
    )


def test_cooccurrences_can_be_filtered_to_pairs_with_selected_items(any_spark):
    basket_items = (
        any_spark.range(120)
        .selectExpr("id % 4 AS uid", "id div 4 AS mid")
        .where("uid < 3 OR mid < 9")
    )
    actual = cooccurrences(
        basket_items, ["uid"], "mid", 2, table(any_spark, "mid long", [(4,), (20,)])
    ).collect()
    expected = {
        (a, b): 4 if b < 9 else 3
        for a, b in combinations(range(30), 2)
        if {a, b} & {4, 20}
    }
    assert {(min(row[:2]), max(row[:2])): row.common for row in actual} == expected


def test_oversized_baskets_contribute_to_counts_without_generating_pairs(spark):
    bot_ratings = spark.range(400_000).selectExpr("id % 2 AS uid", "id div 2 AS mid")
    basket_items = bot_ratings.union(
        table(spark, "uid long, mid long", [(5, 10), (5, 199_999)])
    )
    assert collect_sorted_rows(
        cooccurrences(basket_items, ["uid"], "mid", 3).select("a", "b", "common")
    ) == [(10, 199_999, 3)]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    groups = [list(range(600)), list(range(1000, 1300)), [2**62, -1, -2]]
    edges = (
        list(zip(groups[0], groups[0][1:]))
        + [(n, 1299) for n in groups[1]]
        + [(2**62, -1), (-1, -2), (-2, 2**62)]
    )
    actual = defaultdict(list)
    for node, component in connected_components(
        table(spark, "a long, b long", edges * 2)
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, groups))


def test_cosine_neighbours_are_exact_and_independent_of_task_size(spark, large_spark):
    rng = np.random.default_rng(2)
    weights = rng.random((70, 25)) * (rng.random((70, 25)) < 0.15)
    weights[:, 0] = rng.random(70) + 0.1
    weights[55:] = weights[54]
    frequency = (weights > 0).sum(axis=0)
    rows = [
        (int(i), int(j), weights[i, j], int(frequency[j]))
        for i, j in zip(*np.nonzero(weights))
    ]
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(70)

    schema = "id long, feature int, weight double, frequency long"
    actual = cosine_neighbours(table(large_spark, schema, rows), 0.5, 4).collect()
    assert_same_rows(cosine_neighbours(table(spark, schema, rows), 0.5, 4), actual)
    assert Counter(row.a for row in actual) == +Counter(
        dict(enumerate(np.minimum((cosines >= 0.5).sum(axis=1), 4)))
    )
    for row in actual:
        assert row.similarity == pytest.approx(cosines[row.a, row.b])
        assert row.similarity >= np.sort(cosines[row.a])[-row.pos] - 1e-8


def test_near_duplicate_sets_finds_all_exact_and_near_duplicates(any_spark):
    rng = random.Random(4)
    sets = [set(rng.sample(range(300), rng.randrange(5, 40))) for _ in range(40)] + [
        set(range(300))
    ]
    sets += [set(range(30))] * 12 + [set(range(1, 31))] * 3 + [set(range(19))] * 2
    # These sets share a common subset, but each meets the Jaccard threshold only with the two before and after it.
    sets += [
        set(range(500, 522)) | set(range(600 + 2 * i, 606 + 2 * i)) for i in range(60)
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 20 and len(x & y) / len(x | y) >= 0.7
    ]
    members = table(
        any_spark,
        "id long, feature long",
        [(i, x) for i, elements in enumerate(sets) for x in elements],
    )
    assert len(expected) == math.comb(15, 2) + 59 + 58
    assert_same_rows(near_duplicate_sets(members, 0.7, 20), expected)


def test_top_k_unseen_scans_full_ranking_when_needed(any_spark):
    ranked = table(
        any_spark,
        "genre string, pos long, mid long",
        [("g", pos, pos * 10) for pos in range(1, 201)],
    )
    history = {
        1: [],
        2: [10, 30, 5],
        3: [mid for mid in range(10, 2001, 10) if mid != 1990],
    }
    seen = table(
        any_spark,
        "uid long, mid long",
        [(uid, mid) for uid, mids in history.items() for mid in mids],
    )
    requests = [(uid, "g", len(mids)) for uid, mids in history.items()] + [
        (4, "unlisted", 0)
    ]
    actual = top_k_unseen(
        table(any_spark, "uid long, genre string, seen long", requests),
        ranked,
        "genre",
        seen,
        2,
    )
    assert collect_sorted_rows(actual.select("uid", "pos", "mid")) == [
        (1, 1, 10),
        (1, 2, 20),
        (2, 1, 20),
        (2, 2, 40),
        (3, 1, 1990),
    ]
