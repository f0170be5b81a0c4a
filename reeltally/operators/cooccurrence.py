"""Exact item co-occurrence counts, without generating a row per basket and item pair.

A self-join on (basket, item) would emit and shuffle every pair in every basket, and a large basket would do so
in a single task. This module uses the "stripes" pattern (Lin and Dyer, 2010) instead, with skew handling:

* Each basket entry becomes one row (a stripe) with an array of the basket's more popular items. The row count does
  not exceed the input's, and the most popular items have nearly empty arrays. Items are numbered by popularity,
  and the arrays are delta-encoded for the shuffle, at one or two bytes per element.
* Each task aggregates the stripes of a subset of items with NumPy and emits only pairs that can reach the minimum
  count. Items with too many stripes for one task are salted, and baskets too large for one array are chunked.
* A pair with ``n`` shared baskets must occur in at least one outside the ``n - 1`` largest. These hot baskets (bot
  accounts) therefore produce no stripes. Their contribution is added afterwards from a per-item bitmask.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from reeltally.functions.id_lists import pack_ids, unpack_ids
from reeltally.functions.scores import desc_rounded
from reeltally.operators.best_lists import best_places
from reeltally.operators.frames import run_concurrently
from reeltally.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    Lookup,
    partitions_for,
    max_rows_per_task,
    get_tile_size,
)
from reeltally.operators.ranking import number_rows, top_k
from reeltally.workspace import materialize

# Limited by the number of usable bits in the hot-basket bitmask.
MAX_HOT_BASKETS = 31

# Relative cost: NumPy counts a pair in a fraction of the time Spark takes to process a row.
PAIRS_PER_ROW = 4

# Target number of pairs counted at a time. A task never splits one item's pairs, so a batch can be larger.
PAIRS_PER_BATCH = 1 << 17

_MAX_BUFFERED_BATCHES = 32

# Similarities that differ by more than this cannot tie when rounded to nine decimals.
_TIE_TOLERANCE = 2e-9

_PAIR_COUNT_SCHEMA = (
    "a long, size_a long, mask_a int, b long, met long, is_near boolean"
)


def cooccurrences(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_common: int,
    target_items: DataFrame | None = None,
) -> DataFrame:
    """Return item pairs that share at least ``min_common`` baskets, with each item's basket count.

    The columns are ``a``, ``b``, ``common``, ``size_a`` and ``size_b``; ``a`` is the less frequent item, or the
    smaller id on ties. ``basket_items`` must be unique by basket and integer item id. It is read several times, so it
    should be materialized. If ``target_items`` (one column of distinct items) is given, only pairs that include
    one of those items are counted.
    """
    return _count_pairs(basket_items, basket_cols, item_col, min_common, target_items)[
        0
    ].drop("is_near")


def nearest_by_overlap(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_common: int,
    k: int,
) -> DataFrame:
    """Return the exact top ``k`` ``cooccurrences`` of each item ``a`` by ``similarity``, ranked in ``pos``.

    Similarity is ``common`` divided by the geometric mean of the two sizes (cosine similarity). Ties at nine
    decimals are broken by the smaller ``b``.
    """
    pairs, num_partitions = _count_pairs(
        basket_items, basket_cols, item_col, min_common, nearest=k
    )
    similarity = col("common") / sqrt(col("size_a").cast("double") * col("size_b"))
    # Pre-filter and repartition, or ``top_k`` would sort all pairs in the session's fixed number of shuffle partitions.
    candidates = (
        pairs.select("a", "b", "common", similarity.alias("similarity"), "is_near")
        .mapInArrow(
            lambda batches: _contenders(batches, k),
            "a long, b long, common long, similarity double",
        )
        .repartition(num_partitions, "a")
    )
    return top_k(candidates, ["a"], [desc_rounded("similarity"), "b"], k)


def _count_pairs(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_common: int,
    target_items: DataFrame | None = None,
    nearest: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the ``cooccurrences`` and a partition count that bounds the number of pairs per task.

    ``is_near`` is false only if ``b`` cannot be among the top ``nearest`` neighbours of ``a``.
    """
    spark = basket_items.sparkSession
    basket_cols = list(basket_cols)
    basket_items = basket_items.select(
        *basket_cols, col(item_col).cast("long").alias("item")
    )
    basket_sizes = basket_items.groupBy(basket_cols).agg(count("*").alias("load"))
    hot_baskets, max_basket_size, num_entries, num_pairs = _profile_baskets(
        basket_sizes, basket_cols, min(min_common - 1, MAX_HOT_BASKETS)
    )
    hot_bit = _hot_basket_bit(hot_baskets, basket_cols)
    item_stats = basket_items.groupBy("item").agg(
        count("*").alias("size"), bit_or(hot_bit).alias("mask")
    )
    if target_items is not None:
        target_flags = target_items.toDF("item").withColumn("wanted", lit(True))
        item_stats = item_stats.join(target_flags, "item", "left").fillna(
            {"wanted": False}
        )
    items = Lookup.of(
        number_rows(
            item_stats.where(col("size") >= min_common), [], ["size", "item"], "number"
        )
    )
    eligible_entries = items.join(basket_items.where(hot_bit == 0), "item", stored=True)
    stripes = _stripes(
        eligible_entries,
        basket_cols,
        basket_sizes,
        max_basket_size,
        partitions_for(spark, num_entries),
    )

    num_tasks = max(
        math.ceil(num_pairs / max_rows_per_task(spark) / PAIRS_PER_ROW),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = partitions_for(spark, num_entries + num_pairs / PAIRS_PER_ROW)
    avg_stripe_size = 1 + num_pairs / max(num_entries, 1)
    num_salts = ceil(col("size") * avg_stripe_size / max_rows_per_task(spark))
    candidate_filter = (
        _CandidateFilter(
            items.rows, nearest, min_common, max_rows_per_task(spark) // avg_stripe_size
        )
        if nearest
        else None
    )
    task_id = pmod(xxhash64("item", pmod("salt", num_salts)), lit(num_tasks)).cast(
        "int"
    )
    # A task sees only some of a salted item's stripes, so it must emit every partial count.
    min_count = when(num_salts > 1, 1).otherwise(min_common - bit_count("mask"))
    partial_counts = (
        stripes.select(
            task_id.alias("task"),
            "item",
            "size",
            "mask",
            min_count.alias("needed"),
            "partners",
        )
        .mapInArrow(
            _pack_stripes,
            "task int, item long, size long, mask int, needed int, partners binary",
        )
        .repartitionById(min(num_tasks, num_partitions), "task")
        .sortWithinPartitions("task", "item")
        .mapInArrow(
            lambda batches: _count_in_slices(batches, candidate_filter),
            _PAIR_COUNT_SCHEMA,
        )
    )
    # A single shuffle serves both the final aggregation and the join on ``b``.
    b_items = items.rows.select(
        col("number").alias("b"), "item", col("size").alias("size_b"), "mask"
    )
    hot_keys = HotKeys(b_items, ["b"], col("size_b") * avg_stripe_size)
    common = col("met") + bit_count(col("mask_a").bitwiseAND(col("mask")))
    pair_counts = (
        hot_keys.split_by(partial_counts, "a")
        .repartition(num_partitions, "b", SALT_COLUMN)
        .groupBy("b", SALT_COLUMN, "a", "size_a", "mask_a", "is_near")
        .agg(F.sum("met").alias("met"))
        .join(
            hot_keys.replicate(b_items)
            .repartition(num_partitions, "b", SALT_COLUMN)
            .hint("shuffle_hash"),
            ["b", SALT_COLUMN],
        )
        .where(common >= min_common)
        .select(
            "a",
            col("item").alias("b"),
            common.alias("common"),
            "size_a",
            "size_b",
            "is_near",
        )
    )
    return pair_counts, num_partitions


class _CandidateFilter:
    """Identifies which partners can be among the ``k`` nearest neighbours of item ``a``, using only its own counts.

    Items are numbered in size order, so the first item number for each size is enough to look up any partner's size.
    The distinct sizes sum to at most the number of entries, so there are fewer than ``sqrt(2 * entries)`` of them.
    """

    def __init__(
        self, items: DataFrame, k: int, min_common: int, salting_threshold: float
    ):
        size_boundaries = sorted(
            map(tuple, items.groupBy("size").agg(F.min("number")).collect())
        )
        self._sizes, self._firsts = np.array(size_boundaries, np.int64).reshape(-1, 2).T
        self._k = k
        self._min_common = min_common
        self._salted_from = salting_threshold

    def holds(self, counts: pa.Table) -> np.ndarray:
        """Flag ``count_stripes`` rows whose similarity upper bound reaches their item's ``k``-th best lower bound.

        Rows of salted items always pass, because their counts are partial.
        """
        a, size, mask, b, pair_counts = (column.to_numpy() for column in counts.columns)
        norm = np.sqrt(
            size.astype(float) * self._sizes[self._firsts.searchsorted(b, "right") - 1]
        )
        lower_bound = np.where(pair_counts >= self._min_common, pair_counts / norm, 0)
        upper_bound = (pair_counts + np.bitwise_count(mask)) / norm
        group_ids = np.unique(a, return_inverse=True)[1]
        thresholds = np.zeros(len(a))
        top_indices, ranks = best_places(group_ids, lower_bound, b, self._k)
        kth_indices = top_indices[ranks == self._k]
        thresholds[group_ids[kth_indices]] = lower_bound[kth_indices]
        return (upper_bound >= thresholds[group_ids] - _TIE_TOLERANCE) | (
            size >= self._salted_from
        )


def _contenders(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Symmetrize pairs and keep each item's top ``k`` per group of batches, so hot items shuffle few rows."""
    for batch_group in batched(batches, _MAX_BUFFERED_BATCHES):
        flagged_pairs = pa.Table.from_batches(batch_group)
        a, b, *metrics, is_near = flagged_pairs.columns
        forward_pairs = flagged_pairs.filter(is_near).drop_columns("is_near")
        pairs = pa.concat_tables(
            [forward_pairs, pa.table([b, a, *metrics], schema=forward_pairs.schema)]
        )
        top_indices, _ = best_places(
            *(pairs[name].to_numpy() for name in ("a", "similarity", "b")), k
        )
        yield from pairs.take(top_indices).to_batches()


def _pack_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _recode_partners(batches, pc.list_value_length, pack_ids)


def _count_in_slices(
    batches: Iterable[pa.RecordBatch], candidate_filter: _CandidateFilter | None
) -> Iterator[pa.RecordBatch]:
    for stripes in whole_items(
        _recode_partners(batches, pc.binary_length, unpack_ids), PAIRS_PER_BATCH
    ):
        counts = count_stripes(stripes)
        is_near = (
            candidate_filter.holds(counts)
            if candidate_filter
            else np.ones(len(counts), bool)
        )
        yield from counts.append_column("is_near", pa.array(is_near)).to_batches()


def _recode_partners(
    batches: Iterable[pa.RecordBatch], length_fn: Callable, recode_fn: Callable
) -> Iterator[pa.RecordBatch]:
    """Apply ``recode_fn`` to the ``partners`` column, in chunks of bounded size as measured by ``length_fn``."""
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(length_fn(batch["partners"]).to_numpy()) // PAIRS_PER_BATCH
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            chunk = batch[start:end]
            yield chunk.drop_columns(["partners"]).append_column(
                "partners", recode_fn(chunk["partners"])
            )


def whole_items(
    batches: Iterable[pa.RecordBatch], target_size: int
) -> Iterator[pa.Table]:
    """Rebatch sorted stripes, splitting at the first (``task``, ``item``) boundary after ``target_size`` values."""
    buffer, buffered_size, last_key = [], 0, None
    for batch in filter(len, batches):
        tasks = batch["task"].to_numpy()
        items = batch["item"].to_numpy()
        is_group_start = np.append(
            (tasks[0], items[0]) != last_key,
            (tasks[1:] != tasks[:-1]) | (items[1:] != items[:-1]),
        )
        cumulative_sizes = np.append(
            0, np.cumsum(batch["partners"].value_lengths().to_numpy() + 1)
        )
        group_starts = np.flatnonzero(is_group_start)
        offset = 0
        while (
            index := np.searchsorted(
                cumulative_sizes[group_starts], target_size - buffered_size
            )
        ) < len(group_starts):
            yield pa.Table.from_batches([*buffer, batch[offset : group_starts[index]]])
            buffer = []
            buffered_size = -cumulative_sizes[group_starts[index]]
            offset = group_starts[index]
        buffer = [*buffer, batch[offset:]]
        buffered_size = buffered_size + cumulative_sizes[-1]
        last_key = (tasks[-1], items[-1])
    if buffer:
        yield pa.Table.from_batches(buffer)


def count_stripes(stripes: pa.Table) -> pa.Table:
    """Count each (``item``, partner) pair as ``met``, keeping counts of at least ``needed``."""
    partner_lists = stripes["partners"].combine_chunks()
    partners = partner_lists.flatten().dictionary_encode()
    _, first_stripe, item_indices = np.unique(
        stripes["item"].to_numpy(), return_index=True, return_inverse=True
    )
    # Encode each pair as one integer so that a single sort groups identical pairs.
    num_partners = len(partners.dictionary)
    pair_codes = (
        np.repeat(item_indices * num_partners, partner_lists.value_lengths().to_numpy())
        + partners.indices.to_numpy()
    )
    unique_codes, counts = np.unique(pair_codes, return_counts=True)
    stripe_indices = first_stripe[unique_codes // num_partners]
    is_frequent = counts >= stripes["needed"].to_numpy()[stripe_indices]
    item_columns = (
        stripes.select(["item", "size", "mask"])
        .take(stripe_indices[is_frequent])
        .columns
    )
    columns = [
        *item_columns,
        partners.dictionary.take(unique_codes[is_frequent] % num_partners),
        counts[is_frequent],
    ]
    return pa.table(columns, names=["a", "size_a", "mask_a", "b", "met"])


def _profile_baskets(
    basket_sizes: DataFrame, basket_cols: Sequence[str], num_hot: int
) -> tuple[list[Row], int, int, int]:
    """Return the ``num_hot`` largest baskets, and the maximum size, entry count and pair count of the rest."""
    basket_size = col("load").cast("decimal(18,0)")
    largest_df = basket_sizes.orderBy(desc("load"), *basket_cols).limit(num_hot + 1)
    totals_df = basket_sizes.agg(F.sum(basket_size), F.sum(basket_size * basket_size))
    largest, totals = run_concurrently(
        basket_sizes.sparkSession, [largest_df.collect, totals_df.first]
    )
    hot_baskets = largest[:num_hot]
    remaining = largest[num_hot:]
    num_entries = int(totals[0] or 0) - sum(row.load for row in hot_baskets)
    sum_of_squares = int(totals[1] or 0) - sum(row.load**2 for row in hot_baskets)
    return (
        hot_baskets,
        remaining[0].load if remaining else 0,
        num_entries,
        (sum_of_squares - num_entries) // 2,
    )


def _hot_basket_bit(hot_baskets: Sequence[Row], basket_cols: Sequence[str]) -> Column:
    """Return a column with a distinct bit flag for each hot basket, and 0 for all other baskets."""
    bits = [
        when(
            array(*basket_cols) == lit([row[name] for name in basket_cols]),
            1 << bit_index,
        )
        for bit_index, row in enumerate(hot_baskets)
    ]
    return coalesce(*bits, lit(0))


def _stripes(
    entries: DataFrame,
    basket_cols: list[str],
    basket_sizes: DataFrame,
    max_basket_size: int,
    num_partitions: int,
) -> DataFrame:
    """Return each entry with a ``salt`` and ``partners``, the sorted numbers of its basket's higher-numbered items."""
    chunk_size = 2 * get_tile_size(entries.sparkSession)
    has_targets = "wanted" in entries.columns
    fields = "number", "size", "item", "mask", *["wanted"] * has_targets
    sorted_entries = sort_array(collect_list(struct(*fields))).alias("own")

    def is_partner(other: Column) -> Column:
        is_after_entry = other > col("entry")
        return (
            is_after_entry & (other["wanted"] | col("entry.wanted"))
            if has_targets
            else is_after_entry
        )

    def explode_stripes(
        arrays: DataFrame, partners: Column, *extra_salt_cols: str
    ) -> DataFrame:
        exploded = arrays.select(
            "*",
            xxhash64(*basket_cols, *extra_salt_cols).alias("salt"),
            posexplode("own").alias("i", "entry"),
        )
        return exploded.select("entry.*", "salt", partners.alias("partners"))

    def build_unchunked_stripes(df: DataFrame) -> DataFrame:
        # The explode multiplies the row count, so fix the partition count rather than derive it from the input size.
        arrays = (
            df.repartition(num_partitions, *basket_cols)
            .groupBy(basket_cols)
            .agg(sorted_entries)
        )
        stripe_cols = {
            "ids": col("own.number"),
            "own": F.slice("own", 1, F.size("own") - 1),
        }
        subsequent_ids = F.slice("ids", col("i") + 2, chunk_size)
        if not has_targets:
            return explode_stripes(arrays.withColumns(stripe_cols), subsequent_ids)
        # Extract the target items once per basket. Filtering the array for each entry would be many times slower.
        target_cols = {
            "flags": col("own.wanted"),
            "wanted_ids": F.filter("own", lambda entry: entry["wanted"])["number"],
        }
        num_remaining_targets = F.size(
            array_remove(F.slice("flags", col("i") + 2, chunk_size), False)
        )
        subsequent_target_ids = F.slice(
            "wanted_ids", F.size("wanted_ids") - num_remaining_targets + 1, chunk_size
        )
        target_baskets = arrays.where(array_contains("own.wanted", True)).withColumns(
            target_cols | stripe_cols
        )
        return explode_stripes(
            target_baskets,
            when(col("entry.wanted"), subsequent_ids).otherwise(subsequent_target_ids),
        )

    if max_basket_size <= chunk_size:
        return build_unchunked_stripes(entries)
    large_baskets = Lookup.of(basket_sizes.where(col("load") > chunk_size))
    num_chunks = ceil(col("load") / chunk_size)
    chunk_id = pmod(xxhash64("item"), num_chunks).alias("chunk")
    chunks = materialize(
        large_baskets.join(entries, basket_cols)
        .groupBy(*basket_cols, "load", chunk_id)
        .agg(sorted_entries)
    )
    other_chunks = chunks.drop("load").toDF(*basket_cols, "other_chunk", "other")
    chunk_pairs = chunks.withColumn(
        "other_chunk", explode(sequence(lit(0), num_chunks - 1))
    )
    chunk_pairs = chunk_pairs.join(other_chunks, [*basket_cols, "other_chunk"])
    partner_ids = F.filter("other", is_partner)["number"]
    chunked_stripes = explode_stripes(
        chunk_pairs.repartition(num_partitions, *basket_cols, "chunk", "other_chunk"),
        partner_ids,
        "other_chunk",
    )
    return build_unchunked_stripes(
        large_baskets.join(entries, basket_cols, "left_anti")
    ).union(chunked_stripes)
