"""Rank each user's unseen movies by summed similarity to the movies they liked.

``history`` is a materialized table of distinct ``uid`` and ``mid`` pairs with ``is_liked``. ``neighbours`` has a few
rows of ``other_mid`` and ``similarity`` for each ``mid``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    every,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from reeltally.functions.scores import desc_rounded
from reeltally.operators.best_lists import best_places
from reeltally.operators.frames import union_by_name
from reeltally.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    Lookup,
    block_count,
    partitions_for,
)
from reeltally.operators.ranking import top_k

# Maximum history rows per block, as a multiple of ``max_rows_per_task``. Fewer blocks mean fewer neighbour list copies.
BLOCK_ROWS = 4

# A task generates candidates for about this many history rows at a time, never splitting a user across batches.
ROWS_PER_BATCH = 1 << 14

_RECOMMENDATION_SCHEMA = pa.schema(
    {"uid": pa.int64(), "pos": pa.int32(), "mid": pa.int64(), "score": pa.float64()}
)


def best_offers(
    history: DataFrame, neighbours: Lookup, max_neighbours: int, k: int
) -> DataFrame:
    """Return each user's top ``k`` recommendations as ``uid``, ``pos``, ``mid`` and ``score``.

    Each movie has up to ``max_neighbours`` neighbours, so candidates far outnumber ratings. When ``neighbours`` is
    too large to broadcast, candidates are therefore generated in the task that holds their user. Candidates of
    skewed users are still shuffled, since there are too many for a single task.
    """
    weight = when(col("is_liked"), 1 + max_neighbours).otherwise(1)
    skewed_users = HotKeys(history, ["uid"], weight)
    if neighbours.fits_broadcast:
        return _recommend_by_shuffle(history, neighbours, skewed_users, weight, k)
    flagged = skewed_users.marked(history, "is_hot")
    needs_shuffle = col("is_hot") | col("uid").isNull()
    recs = _in_blocks(flagged.where(~needs_shuffle), neighbours.rows, k)
    shuffle_history = flagged.where(needs_shuffle).drop("is_hot")
    return (
        recs
        if shuffle_history.isEmpty()
        else recs.union(
            _recommend_by_shuffle(shuffle_history, neighbours, skewed_users, weight, k)
        )
    )


def _recommend_by_shuffle(
    history: DataFrame,
    neighbours: Lookup,
    skewed_users: HotKeys,
    weight: Column,
    k: int,
) -> DataFrame:
    liked_neighbours = neighbours.join(history.where("is_liked"), "mid", stored=True)
    # Seen movies are shuffled with the candidates as rows with a null similarity. Once a user's rows are co-located,
    # they are aggregated, filtered and limited to the top k before the next shuffle.
    combined = union_by_name(
        [
            liked_neighbours.select("uid", col("other_mid").alias("mid"), "similarity"),
            history.select("uid", "mid"),
        ]
    )
    candidates = (
        skewed_users.split_by(combined, "mid")
        .repartition(
            partitions_for(
                history.sparkSession, history.agg(F.sum(weight)).first()[0] or 0
            ),
            "uid",
            SALT_COLUMN,
        )
        .groupBy("uid", SALT_COLUMN, "mid")
        .agg(
            F.sum("similarity").alias("score"),
            every(col("similarity").isNotNull()).alias("is_unseen"),
        )
        .where("is_unseen")
    )
    return top_k(candidates, ["uid"], [desc_rounded("score"), "mid"], k).select(
        _RECOMMENDATION_SCHEMA.names
    )


def _in_blocks(history: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Hash-partition users into blocks and replicate a movie's neighbour list to each block where a user likes it."""
    spark = history.sparkSession
    num_rows = history.count()
    num_blocks = block_count(spark, num_rows, BLOCK_ROWS)
    block = pmod(xxhash64("uid"), lit(num_blocks)).cast("int").alias("block")
    history = (
        history.dropna(subset="mid")
        .select(block, "uid", "mid", "is_liked")
        .fillna({"is_liked": False})
    )
    routes = (
        history.where("is_liked").select("mid", col("block").alias("to")).distinct()
    )
    neighbour_lists = neighbours.groupBy("mid").agg(
        collect_list(struct("other_mid", "similarity")).alias("list")
    )
    replicated = neighbour_lists.join(routes, "mid").select(
        "to", "mid", "list.other_mid", "list.similarity"
    )
    grouped_history, grouped_neighbours = (
        df.repartitionById(
            min(num_blocks, partitions_for(spark, num_rows)), key
        ).groupBy(key)
        for df, key in ((history, "block"), (replicated, "to"))
    )
    schema = "uid long, pos int, mid long, score double"
    return grouped_history.cogroup(grouped_neighbours).applyInArrow(
        lambda left, right: top_k_in_block(left, right, k), schema
    )


def top_k_in_block(history: pa.Table, neighbour_lists: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` movies, given their full ``history`` and one ``neighbour_lists`` row per movie."""
    if not len(history) or not len(neighbour_lists):
        return _RECOMMENDATION_SCHEMA.empty_table()
    history, lengths = (
        history.sort_by("uid"),
        pc.list_value_length(neighbour_lists["other_mid"]).to_numpy(),
    )
    uids = history["uid"].to_numpy()
    list_ends = np.cumsum(lengths)
    neighbours, similarities = (
        pc.list_flatten(neighbour_lists[name]) for name in ("other_mid", "similarity")
    )
    movies = neighbours.unique().sort()
    neighbours, seen = (
        pc.index_in(mids, movies).fill_null(-1).to_numpy()
        for mids in (neighbours, history["mid"])
    )
    liked = (
        pc.if_else(
            history["is_liked"],
            pc.index_in(history["mid"], neighbour_lists["mid"]),
            None,
        )
        .fill_null(-1)
        .to_numpy()
    )
    movies, similarities, recs = movies.to_numpy(), similarities.to_numpy(), []
    for bounds in pairwise(
        [*np.unique(uids.searchsorted(uids[::ROWS_PER_BATCH])), len(uids)]
    ):
        batch = slice(*bounds)
        users, row_user_idx = np.unique(uids[batch], return_inverse=True)
        # Encode each (user, movie) pair as one integer key, so that a single sort groups its similarities.
        user_offsets = row_user_idx * len(movies)
        list_idx = liked[batch][liked[batch] >= 0]
        counts = lengths[list_idx]
        neighbour_idx = np.repeat(
            list_ends[list_idx] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        pair_keys, pair_idx = np.unique(
            np.repeat(user_offsets[liked[batch] >= 0], counts)
            + neighbours[neighbour_idx],
            return_inverse=True,
        )
        is_unseen = ~np.isin(
            pair_keys,
            (user_offsets + seen[batch])[seen[batch] >= 0],
            assume_unique=True,
        )
        scores = np.bincount(pair_idx, similarities[neighbour_idx])[is_unseen]
        user_idx, movie_idx = np.divmod(pair_keys[is_unseen], len(movies))
        top_idx, positions = best_places(user_idx, scores, movie_idx, k)
        recs.append(
            pa.table(
                [
                    users[user_idx[top_idx]],
                    positions,
                    movies[movie_idx[top_idx]],
                    scores[top_idx],
                ],
                schema=_RECOMMENDATION_SCHEMA,
            )
        )
    return pa.concat_tables(recs)
