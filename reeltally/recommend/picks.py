"""Per-user recommendations from shared ranked lists, such as a genre ranking or what a movie's fans also liked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
)

from reeltally.analytics.genres import genre_ranking
from reeltally.analytics.statistics import average_scores
from reeltally.analytics.users import build_viewing_history
from reeltally.functions.flags import Flags
from reeltally.operators.cooccurrence import cooccurrences
from reeltally.operators.graphs import both_ways
from reeltally.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    Lookup,
    build_bloom_filter,
    lookup_join,
    partitions_for,
    max_rows_per_task,
)
from reeltally.operators.ranking import number_rows, top_k
from reeltally.workspace import materialize


def top_k_unseen(
    requests: DataFrame, ranked: DataFrame, list_key: str, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's first ``k`` unseen movies from one ranked list, renumbered from 1.

    ``requests`` is a materialized table of ``uid``, the list key and ``seen``, an upper bound on how many of the
    list's movies the user has seen. The result lies within the first ``k + seen`` positions, so only those are
    scanned: cost scales with the number of ratings, not users times movies, and no list is truncated too early.
    Each user's seen positions are collected into arrays, and only the first ``k`` unseen ones are exploded to rows.
    """
    chunk_size = max_rows_per_task(requests.sparkSession)
    request_keys = ["uid", list_key]
    depth = col("seen") + k

    def truncate_lists(depths: DataFrame, lists: DataFrame) -> Lookup:
        max_depths = (
            depths.toDF(list_key, "depth")
            .groupBy(list_key)
            .agg(F.max("depth").alias("depth"))
        )
        return Lookup.of(
            lookup_join(lists, max_depths, list_key)
            .where(col("pos") <= col("depth"))
            .drop("depth")
        )

    top_ranked = truncate_lists(requests.select(list_key, depth), ranked)
    filtered_seen = build_bloom_filter(top_ranked.rows.select("mid"))(
        seen.select("uid", "mid")
    )
    seen_by_request = lookup_join(
        filtered_seen, requests.select(*request_keys, "seen"), "uid"
    )
    # Chunk the positions so that a user with a very long history is spread across the cluster.
    seen_positions = (
        top_ranked.select(list_key, "mid", "pos")
        .join(seen_by_request, [list_key, "mid"])
        .where(col("pos") <= depth)
        .groupBy(
            *request_keys, (col("pos") - (col("pos") - 1) % chunk_size).alias("start")
        )
        .agg(collect_list(col("pos").cast("long")).alias("taken"))
    )
    end = least(col("start") + least(lit(chunk_size), size("taken") + k) - 1, depth)
    unseen_positions = materialize(
        requests.select(
            *request_keys,
            "seen",
            explode(sequence(lit(1), depth, lit(chunk_size))).alias("start"),
        )
        .join(seen_positions, [*request_keys, "start"], "left")
        .withColumn("taken", coalesce("taken", array()))
        .withColumn(
            "free", F.slice(array_except(sequence("start", end), "taken"), 1, k)
        )
        .groupBy(request_keys)
        .agg(F.slice(sort_array(flatten(collect_list("free"))), 1, k).alias("free"))
    )
    positions = unseen_positions.select(
        *request_keys, posexplode("free").alias("index", "pos")
    )
    recs = truncate_lists(
        unseen_positions.select(list_key, array_max("free")), top_ranked.rows
    ).join(positions, [list_key, "pos"], stored=True)
    return recs.drop("pos").withColumn("pos", col("index") + 1).drop("index")


def genre_picks(
    members: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` best-rated movies that each user has not rated from their most-watched genre.

    Pass ``history`` to reuse an existing ``build_viewing_history`` result for these ratings.
    """
    seen = build_viewing_history(ratings) if history is None else history
    genres = materialize(members)
    favourites = materialize(_favourite_genres(seen.select("uid", "mid"), genres))
    rankings = genre_ranking(genres, average_scores(ratings)).drop("genre_size")
    return top_k_unseen(favourites, rankings, "genre", seen, k).select(
        "uid", "genre", "pos", "mid", "avg"
    )


def _favourite_genres(seen: DataFrame, members: DataFrame) -> DataFrame:
    """Return each user's most ``seen`` ``genre``, breaking ties by name. Genres are shuffled as bit flags."""
    spark = seen.sparkSession
    genres = [
        row.genre for row in members.select("genre").dropna().distinct().collect()
    ]
    flags = Flags(sorted(genres))
    flagged = lookup_join(
        seen, members.groupBy("mid").agg(*flags.collect("genre")), "mid", stored=True
    )
    skewed_users = HotKeys(seen, ["uid"])
    sort_order = [desc("seen"), "genre"]
    partial_counts = (
        skewed_users.split_by(flagged, "mid")
        .repartition(partitions_for(spark, seen.count()), "uid", SALT_COLUMN)
        .withColumn("genre", explode(flags.labels()))
        .groupBy("uid", SALT_COLUMN, "genre")
        .agg(count("*").alias("seen"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("uid", SALT_COLUMN).orderBy(*sort_order)
            ),
        )
    )
    # Only skewed users span several salt values, so keep all of their partial counts for the final aggregation.
    candidates = (
        skewed_users.marked(partial_counts, "is_hot")
        .where(col("is_hot") | (col("place") == 1))
        .repartition("uid")
    )
    return top_k(
        candidates.groupBy("uid", "genre").agg(F.sum("seen").alias("seen")),
        ["uid"],
        sort_order,
        1,
    ).drop("pos")


def popular_picks(
    ratings: DataFrame, k: int = 10, history: DataFrame | None = None
) -> DataFrame:
    """Return the popularity baseline: the ``k`` movies with the most raters that each user has not rated.

    Pass ``history`` to reuse an existing ``build_viewing_history`` result for these ratings.
    """
    seen = build_viewing_history(ratings) if history is None else history
    global_key = lit("site")
    ranking = number_rows(
        seen.groupBy("mid").count(), [], [desc("count"), "mid"]
    ).withColumn("chart", global_key)
    requests = materialize(
        seen.groupBy("uid").agg(count("*").alias("seen"), global_key.alias("chart"))
    )
    return top_k_unseen(requests, ranking, "chart", seen, k).select("uid", "pos", "mid")


def also_liked(likes: DataFrame, seeds: Lookup, min_fans: int = 3) -> DataFrame:
    """Return the top ``depth`` movies by shared ``fans`` (at least ``min_fans``) for each ``seed_mid`` in ``seeds``.

    ``likes`` is a materialized table of distinct user-movie pairs. It only needs to cover users who liked a seed.
    """
    pairs = cooccurrences(
        likes, ["uid"], "mid", min_fans, seeds.rows.select("seed_mid")
    )
    edges = both_ways(
        pairs.select("a", "b", "common").toDF("seed_mid", "mid", "fans"),
        "seed_mid",
        "mid",
    )
    ranked = number_rows(
        materialize(seeds.join(edges, "seed_mid")), ["seed_mid"], [desc("fans"), "mid"]
    )
    return ranked.where(col("pos") <= col("depth"))
