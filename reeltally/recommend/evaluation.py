"""Offline evaluation of how well recommendations predict users' later ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from reeltally.analytics.users import seen_movies
from reeltally.operators.frames import union_by_name
from reeltally.operators.joins import build_bloom_filter
from reeltally.workspace import materialize

# At this load, the Bloom filter has a false positive rate of about 1 in 16.
KEYS_PER_WORD = 4


def compare_recommenders(
    recommendations: Mapping[str, DataFrame], test_ratings: DataFrame
) -> DataFrame:
    """Return one row of metrics per ``recommender``, given its ``uid``, ``pos`` and ``mid`` recommendations.

    Only users in ``test_ratings`` are evaluated. ``users`` counts those who received recommendations, ``movies``
    the distinct movies recommended to them, and ``hits`` the users who rated a recommended movie. ``hit_rate`` and
    ``reciprocal_rank`` (1 / rank of the first hit) are averaged over all test users, so a user without
    recommendations counts as a miss, and a recommender with no output scores zero on every metric.
    """
    test_pairs = materialize(seen_movies(test_ratings))
    test_users = materialize(test_pairs.select("uid").distinct())
    all_recs = union_by_name(
        df.select(lit(name).alias("recommender"), "uid", "pos", "mid")
        for name, df in recommendations.items()
    )
    # Many users have no test ratings and few recommendations are hits, so Bloom-filter before each join's shuffle.
    test_recs = materialize(
        build_bloom_filter(test_users, KEYS_PER_WORD)(all_recs).join(
            test_users, "uid", "left_semi"
        )
    )
    hits = build_bloom_filter(test_pairs, KEYS_PER_WORD)(test_recs).join(
        test_pairs, ["uid", "mid"], "left_semi"
    )
    first_hits = hits.groupBy("recommender", "uid").agg(F.min("pos").alias("pos"))
    movie_coverage = test_recs.groupBy("recommender").agg(
        count_distinct("mid").alias("movies")
    )
    user_coverage = test_recs.groupBy("recommender").agg(
        count_distinct("uid").alias("users")
    )
    num_test_users = test_users.count()
    hit_metrics = first_hits.groupBy("recommender").agg(
        count("pos").alias("hits"),
        (count("pos") / num_test_users).alias("hit_rate"),
        (F.sum(1 / col("pos")) / num_test_users).alias("reciprocal_rank"),
    )
    recommenders = test_pairs.sparkSession.range(1).select(
        explode(lit(list(recommendations))).alias("recommender")
    )
    metrics = movie_coverage.join(user_coverage, "recommender").join(
        hit_metrics, "recommender", "left"
    )
    return recommenders.join(metrics, "recommender", "left").fillna(0)
