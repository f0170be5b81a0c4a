from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, xxhash64

from reeltally.llm.batches import (
    RaggedArray,
    lengths_to_bounds,
    rebatch_by_size,
    slices,
    sum_counts,
    whole_groups,
)
from reeltally.llm.heavy_hitters import frequent_hashes, with_group_summary
from reeltally.llm.memo import VectorizedCache
from reeltally.llm.words import WORD_PATTERN, hash_words, split_words
from tests.support import collect_sorted_rows


def in_batches(values, sizes):
    batch = pa.record_batch({"value": values})
    bounds = [*lengths_to_bounds(sizes), len(values)]
    return [batch[start : max(start, end)] for start, end in zip(bounds, bounds[1:])]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1).map(sorted), st.lists(st.integers(0, 4)))
def test_rebatch_by_key_does_not_split_groups(keys, sizes):
    rebatched = [
        batch["value"].to_pylist()
        for batch in whole_groups(in_batches(keys, sizes), "value")
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


@settings(deadline=None)
@given(st.lists(st.binary(max_size=9), min_size=1), st.lists(st.integers(0, 4)))
def test_rebatching_flushes_at_target_size_and_slicing_preserves_rows(values, sizes):
    rebatched = [
        batch["value"].to_pylist()
        for batch in rebatch_by_size(in_batches(values, sizes), "value", 10)
    ]
    assert sum(rebatched, []) == values
    assert all(
        len(b"".join(batch[:-1])) < 10 <= len(b"".join(batch))
        for batch in rebatched[:-1]
    )
    assert (
        sum(
            (
                batch["value"].to_pylist()
                for batch in slices(in_batches(values, sizes), "value", 150)
            ),
            [],
        )
        == values
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 6))))
def test_ragged_array_pack_round_trip_preserves_value_counts(rows):
    packed = RaggedArray(
        np.array(sum(rows, []), "<u2"), lengths_to_bounds(list(map(len, rows)))
    ).pack()
    distinct, frequencies = RaggedArray.unpack(packed[1:], "<u2").counted(16)
    counts = RaggedArray(frequencies, distinct.bounds)
    assert [dict(zip(distinct[i], counts[i])) for i in range(len(distinct))] == list(
        map(Counter, rows[1:])
    )


def test_word_splitting_matches_regex_and_hashing_ignores_case():
    texts = [
        "",
        " ",
        *(f"{character}a{character}B " for character in map(chr, range(0x3100))),
    ]
    vocabulary, words = split_words(pa.array(texts))
    assert [vocabulary.take(words[i]).to_pylist() for i in range(len(texts))] == list(
        map(WORD_PATTERN.findall, texts)
    )
    hashes = hash_words(pa.array(["Été\nab ba", " éTÉ  AB"]))
    assert hashes[0][:2].tolist() == hashes[1].tolist() and len(set(hashes[0])) == 3


def test_cache_handles_collisions_and_evictions():
    computed = []

    def reverse(strings):
        computed.extend(strings)
        return pa.array([string[::-1] for string in strings], pa.binary())

    rng = np.random.default_rng(1)
    small_cache = VectorizedCache(reverse, size=256)
    large_cache = VectorizedCache(reverse)
    for _ in range(20):
        strings = rng.integers(0, 99, 60).astype(str).tolist() + [""]
        assert small_cache(pa.array(strings)).to_pylist() == [
            string[::-1].encode() for string in strings
        ]
    computed.clear()
    for strings in (["ab", "c", "ab"], ["c", "d"]):
        large_cache(pa.array(strings))
    assert computed == ["ab", "c", "d"]


def test_sum_counts_aggregates_across_partitions(spark):
    def accumulate_counts(batches, counts):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() % 300, 1)

    assert sum_counts(spark.range(0, 1000, 1, 3), accumulate_counts, 301).tolist() == [
        4
    ] * 100 + [3] * 200 + [0]


def test_small_sketch_finds_exactly_the_heavy_hitters(spark):
    df = spark.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, if(id > 22000, -2, id)) AS key"
    )
    frequent_df = df.where("key < 0").select(xxhash64("key")).distinct()
    assert set(frequent_hashes(df, "key", counters=64)) == {
        value for (value,) in frequent_df.collect()
    }
    summary_df = with_group_summary(df, "key", {"count": count("*")}, counters=64)
    assert collect_sorted_rows(summary_df.groupBy("count").agg(count("*"))) == [
        (1, 14_667),
        (10_000, 10_000),
        (5333, 5333),
    ]
