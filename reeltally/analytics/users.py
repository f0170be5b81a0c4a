"""User analytics: profiles, cohort retention and top movies by town."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
)

from reeltally.analytics.statistics import filter_dated_ratings
from reeltally.functions.periods import month_number
from reeltally.functions.scores import finite_score, is_like
from reeltally.functions.text import trim_and_lower
from reeltally.operators.joins import Lookup, partitions_for
from reeltally.operators.ranking import top_k
from reeltally.workspace import materialize


def seen_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs in ``ratings``, regardless of score."""
    return ratings.select("uid", "mid").distinct()


def build_viewing_history(ratings: DataFrame) -> DataFrame:
    """Materialize the ``seen_movies`` pairs with an ``is_liked`` flag.

    The table is range-partitioned evenly and sorted by user and movie, so per-user counts are mostly aggregated
    map-side while a hot user still spans partitions. Each batch is deduplicated first so duplicates do not cause skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    flagged_ratings = ratings.select("uid", "mid", is_like().alias("is_liked"))
    history = (
        flagged_ratings.mapInArrow(deduplicate_batches, flagged_ratings.schema)
        .repartitionByRange(
            partitions_for(ratings.sparkSession, ratings.count()), "uid", "mid"
        )
        .groupBy("uid", "mid")
        .agg(bool_or("is_liked").alias("is_liked"))
    )
    return materialize(history.sortWithinPartitions("uid", "mid"), compression="zstd")


def liked_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with at least one rating of four to five stars."""
    return seen_movies(ratings.where(is_like()))


def user_profiles(ratings: DataFrame, tags: DataFrame, people: DataFrame) -> DataFrame:
    """Return the name, activity counts, mean score, and first and last timestamps of each user who rated or tagged."""
    rating_stats = ratings.groupBy("uid").agg(
        count("*").alias("ratings"),
        count_distinct("mid").alias("movies"),
        avg(finite_score()).alias("avg"),
        F.min("ts").alias("first_rated"),
        F.max("ts").alias("last_rated"),
    )
    tag_stats = tags.groupBy("uid").agg(
        count("tag").alias("tags"),
        F.min("ts").alias("first_tagged"),
        F.max("ts").alias("last_tagged"),
    )
    return (
        rating_stats.join(tag_stats, "uid", "full")
        .join(people.select(col("id").alias("uid"), "name"), "uid", "left")
        .fillna({"ratings": 0, "movies": 0, "tags": 0})
        .withColumn("first_ts", least("first_rated", "first_tagged"))
        .withColumn("last_ts", greatest("last_rated", "last_tagged"))
        .select(
            "uid", "name", "ratings", "movies", "avg", "tags", "first_ts", "last_ts"
        )
    )


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly active users and retention per ``cohort``, the month of a user's first rating."""
    # Both windows have one row per month in each partition, so partition size is bounded by the number of months.
    active_months = filter_dated_ratings(ratings).select("uid", "yearmonth").distinct()
    cohort_size = F.max("users").over(Window.partitionBy("cohort"))
    return (
        active_months.withColumn(
            "cohort", F.min("yearmonth").over(Window.partitionBy("uid"))
        )
        .groupBy(
            "cohort",
            (month_number("yearmonth") - month_number("cohort")).alias("months_since"),
        )
        .agg(count("*").alias("users"))
        .withColumn("share", col("users") / cohort_size)
    )


def top_movies_by_town(ratings: DataFrame, people: DataFrame, k: int = 10) -> DataFrame:
    """Return each town's top ``k`` movies by rater count, with the ``share`` of its raters who rated each one."""
    user_towns = people.select(
        col("id").alias("uid"), trim_and_lower("address").alias("town")
    ).where(col("town") != "")
    raters = Lookup.of(
        user_towns.join(ratings.select("uid").distinct(), "uid", "left_semi")
    )
    town_sizes = raters.rows.groupBy("town").agg(count("*").alias("town_size"))
    rater_counts = (
        raters.join(seen_movies(ratings), "uid")
        .groupBy("town", "mid")
        .agg(count("*").alias("raters"))
    )
    ranked = top_k(rater_counts, ["town"], [desc("raters"), "mid"], k).join(
        town_sizes, "town"
    )
    return ranked.select(
        "town",
        "pos",
        "mid",
        "raters",
        (col("raters") / col("town_size")).alias("share"),
    )
