"""Popularity over time: monthly charts, trending scores, burst detection and chart backtesting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from reeltally.analytics.statistics import filter_dated_ratings, movie_totals
from reeltally.functions.periods import (
    SECONDS_PER_DAY,
    to_local_date,
    epoch_seconds,
    previous_yearmonth,
    month_number,
    year_month,
)
from reeltally.functions.scores import finite_score
from reeltally.operators.joins import Lookup, build_key_filter
from reeltally.operators.ranking import top_k
from reeltally.workspace import materialize


def top_movies_by_month(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's ``k`` most rated movies, with their count and rank in the previous month.

    Previous ranks can exceed ``k``. They are computed by counting higher-ranked movies to avoid a full sort per month.
    """
    counts = materialize(
        filter_dated_ratings(ratings)
        .groupBy("yearmonth", "mid")
        .count()
        .withColumn("month", month_number("yearmonth"))
    )
    top_movies = Lookup.of(top_k(counts, ["month"], [desc("count"), "mid"], k))
    prev_counts = counts.select(
        (col("month") + 1).alias("month"), "mid", col("count").alias("prev_count")
    )
    top_movie_prev_counts = Lookup.of(
        top_movies.join(prev_counts, ["month", "mid"], "left_semi")
    )
    comparison_counts = prev_counts.toDF("month", "rival", "rival_count")
    is_ranked_higher = (col("rival_count") > col("prev_count")) | (
        (col("rival_count") == col("prev_count")) & (col("rival") < col("mid"))
    )
    prev_ranks = (
        top_movie_prev_counts.join(comparison_counts, "month")
        .groupBy("month", "mid", "prev_count")
        .agg((count_if(is_ranked_higher) + 1).alias("prev_pos"))
    )
    charts = top_movies.rows.join(prev_ranks, ["month", "mid"], "left").fillna(
        {"prev_count": 0}
    )
    return charts.select("yearmonth", "pos", "mid", "count", "prev_count", "prev_pos")


def trending(ratings: DataFrame, as_of: date, half_life_days: float = 30) -> DataFrame:
    """Compute each movie's exponentially decayed rating count (``heat``) up to the start of ``as_of``.

    ``recent`` and ``earlier`` count ratings in the last half-life and the one before it; ``growth`` is their ratio.
    """
    half_lives = (
        (epoch_seconds(as_of) - col("ts").cast("double"))
        / SECONDS_PER_DAY
        / half_life_days
    )
    return (
        ratings.where(col("ts") < epoch_seconds(as_of))
        .groupBy("mid")
        .agg(
            F.sum(F.pow(0.5, half_lives)).alias("heat"),
            count_if(half_lives <= 1).alias("recent"),
            count_if((half_lives > 1) & (half_lives <= 2)).alias("earlier"),
        )
        .withColumn("growth", try_divide("recent", "earlier"))
    )


def rating_bursts(
    ratings: DataFrame,
    baseline_days: int = 28,
    min_ratings: int = 20,
    min_ratio: int = 5,
) -> DataFrame:
    """Find days when a movie got at least ``min_ratings`` ratings and ``min_ratio`` times its trailing daily mean.

    Bursts are rare, so they are detected from daily counts. Distinct raters and scores are aggregated only for bursts.
    """
    # Wrap the movie id in a struct to make the join key null-safe.
    key_cols = {"movie": struct("mid"), "burst_day": to_local_date("ts")}
    dated_ratings = ratings.withColumns(key_cols).where(col("burst_day").isNotNull())
    daily_counts = materialize(
        dated_ratings.groupBy("mid", "burst_day").agg(count("*").alias("ratings"))
    )
    daily_counts = daily_counts.withColumn("movie", key_cols["movie"])
    candidate_movies = Lookup.of(
        daily_counts.where(col("ratings") >= min_ratings).select("movie").distinct()
    )
    # The window runs over daily aggregates rather than individual ratings.
    baseline_window = (
        Window.partitionBy("mid")
        .orderBy(unix_date("burst_day"))
        .rangeBetween(-baseline_days, -1)
    )
    bursts = Lookup.of(
        build_key_filter(candidate_movies)(daily_counts)
        .withColumn("before", coalesce(F.sum("ratings").over(baseline_window), lit(0)))
        .where(
            (col("ratings") >= min_ratings)
            & (col("ratings") * baseline_days >= col("before") * min_ratio)
        )
    )
    burst_ratings = build_key_filter(bursts.select(*key_cols))(dated_ratings)
    burst_stats = burst_ratings.groupBy(*key_cols).agg(
        count_distinct("uid").alias("raters"), avg(finite_score()).alias("avg")
    )
    baseline = (col("before") / baseline_days).alias("baseline")
    return bursts.rows.join(burst_stats, list(key_cols)).select(
        "mid", "burst_day", "ratings", "raters", baseline, "avg"
    )


def burst_free_scores(ratings: DataFrame) -> DataFrame:
    """For each movie with a burst, return its burst rating count and mean score with and without burst days."""
    daily_totals = movie_totals(
        ratings.withColumn("burst_day", to_local_date("ts")), "burst_day"
    )
    bursts = rating_bursts(ratings).select(
        "mid", "burst_day", col("ratings").alias("in_burst")
    )
    is_non_burst = col("in_burst").isNull()
    non_burst_sum, non_burst_count = (
        F.sum(when(is_non_burst, col(name))) for name in ("score_sum", "scored")
    )
    return (
        daily_totals.join(bursts, ["mid", "burst_day"], "left")
        .groupBy("mid")
        .agg(
            F.sum("in_burst").alias("burst_ratings"),
            try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg"),
            try_divide(non_burst_sum, non_burst_count).alias("calm_avg"),
        )
        .where(col("burst_ratings").isNotNull())
    )


def backtest_charts(
    genre_movies: DataFrame,
    ratings: DataFrame,
    holdout_ratings: DataFrame,
    as_of: date,
    k: int = 10,
) -> DataFrame:
    """Compute the hit rate per genre and chart: the fraction of the genre's holdout users who rated a charted movie.

    The three charts rank by total rating count (``count``), rating count in the month before ``as_of``
    (``recent``) and mean score (``average``).
    """
    metrics = ratings.groupBy("mid").agg(
        count("*").cast("double").alias("count"),
        F.sum(when(year_month("ts") == previous_yearmonth(as_of), 1.0)).alias("recent"),
        avg(finite_score()).alias("average"),
    )
    genres = Lookup.of(genre_movies)
    candidates = (
        genres.rows.join(metrics, "mid")
        .unpivot(["genre", "mid"], None, "chart", "value")
        .dropna()
    )
    top_movies = Lookup.of(
        top_k(candidates, ["genre", "chart"], [desc("value"), "mid"], k).select(
            "genre", "chart", "mid"
        )
    )
    holdout_pairs = holdout_ratings.select("uid", "mid").distinct()
    audiences = (
        genres.join(holdout_pairs, "mid")
        .groupBy("genre")
        .agg(count_distinct("uid").alias("audience"))
    )
    hits = (
        top_movies.join(holdout_pairs, "mid")
        .groupBy("genre", "chart")
        .agg(count_distinct("uid").alias("hits"))
    )
    return (
        top_movies.rows.select("genre", "chart")
        .distinct()
        .join(audiences, "genre", "left")
        .join(hits, ["genre", "chart"], "left")
        .fillna({"audience": 0, "hits": 0})
        .withColumn("hit_rate", try_divide("hits", "audience"))
    )
