"""Segment users by the genre distribution of the movies they rated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from reeltally.analytics.genres import genre_members
from reeltally.analytics.users import seen_movies
from reeltally.models.factors import SEED
from reeltally.operators.joins import lookup_join
from reeltally.sources.store import Store
from reeltally.workspace import materialize

USER_SEGMENTS = "user_segments"
SEGMENT_CENTRES = "segment_centres"


def genre_mix(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str]
) -> DataFrame:
    """Return each user's ``mix``: the genre distribution of the movies they rated, in the order of ``genres``."""
    shares = array(
        [count_if(col("genre") == genre) / count("*") for genre in genres]
    ).cast("array<double>")
    rated_genres = lookup_join(
        seen_movies(ratings), genre_members(movies, genres), "mid"
    )
    return rated_genres.groupBy("uid").agg(shares.alias("mix"))


def publish_segments(
    store: Store,
    ratings: DataFrame,
    movies: DataFrame,
    genres: Sequence[str],
    k: int = 8,
) -> None:
    """Cluster users by genre mix with k-means; publish each user's ``segment`` and each segment's centroid."""
    with store.commit() as commit:
        users = materialize(genre_mix(ratings, movies, genres))
        if len(users.select("mix").distinct().take(k + 1)) <= k:
            users = _fill_empty_segments(
                users.withColumn("segment", lit(0)), unused=range(1, k)
            )
        else:
            users = users.withColumn("features", array_to_vector(col("mix")))
            model = KMeans(
                k=k, predictionCol="segment", maxIter=40, tol=1e-3, seed=SEED
            ).fit(users)
            sizes = model.summary.clusterSizes
            users = _fill_empty_segments(
                model.transform(users),
                unused=[s for s in range(k) if s >= len(sizes) or not sizes[s]],
            )
        share_by_genre = map_from_arrays(lit(list(genres)).cast("array<string>"), "mix")
        shares = users.select(
            "segment", explode(share_by_genre).alias("genre", "share")
        )
        centroids = shares.groupBy("segment", "genre").agg(
            avg("share").alias("share"), count("*").alias("users")
        )
        commit.replace(USER_SEGMENTS, users.select("uid", "segment"))
        commit.replace(SEGMENT_CENTRES, centroids)


def _fill_empty_segments(users: DataFrame, unused: Sequence[int]) -> DataFrame:
    """Reassign the users of one genre mix to each empty segment, stopping when no segment has multiple mixes."""
    for segment in unused:
        mix_ranges = users.groupBy("segment").agg(
            F.min("mix").alias("lowest"), F.max("mix").alias("highest")
        )
        segment_to_split = (
            mix_ranges.where(col("lowest") != col("highest")).orderBy("segment").first()
        )
        if segment_to_split is None:
            break
        should_reassign = col("mix") == lit(segment_to_split.highest)
        users = users.withColumn(
            "segment", when(should_reassign, segment).otherwise(col("segment"))
        )
    return users
