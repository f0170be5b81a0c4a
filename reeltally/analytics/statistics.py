"""Rating count and score statistics per movie.

All rating rows are included, even duplicates and ratings of movies missing from the catalogue. These aggregations
use map-side partial aggregation, so a movie with a third of the ratings does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    floor,
    sqrt,
    try_divide,
    when,
)

from reeltally.functions.periods import year_month
from reeltally.functions.scores import finite_score, is_on_scale
from reeltally.operators.ranking import running_total


def with_month(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``yearmonth``, the calendar month of each row as ``yyyyMM``."""
    return ratings.withColumn("yearmonth", year_month("ts", time_zone))


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that have a valid timestamp, adding their UTC ``yearmonth``."""
    return with_month(ratings).where(col("yearmonth").isNotNull())


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return the number of ratings per movie as ``cnt``."""
    return ratings.groupBy("mid").agg(count("*").alias("cnt"))


def monthly_counts(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the rating ``count`` per movie and month. Rows without a timestamp are grouped under a null month."""
    return (
        with_month(ratings, time_zone)
        .groupBy("mid", "yearmonth")
        .count()
        .select("mid", "count", "yearmonth")
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Return the unweighted mean of each movie's finite scores as ``avg``, or null if it has none."""
    return ratings.groupBy("mid").agg(avg(finite_score()).alias("avg"))


def movie_totals(ratings: DataFrame, *also_by: str) -> DataFrame:
    """Compute each movie's row count (``cnt``) and the count (``scored``), sum and mean (``avg``) of its finite scores.

    Runs in a single pass. Unlike a mean alone, these totals can be merged across batches; see ``merge_totals``.
    """
    totals = ratings.groupBy("mid", *also_by).agg(
        count("*").alias("cnt"),
        count(finite_score()).alias("scored"),
        F.sum(finite_score()).alias("score_sum"),
    )
    return totals.withColumn("avg", try_divide("score_sum", "scored"))


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial ``movie_totals`` into one row per movie. Any additional columns are also summed."""
    sums = [
        F.sum(name).alias(name) for name in totals.columns if name not in ("mid", "avg")
    ]
    return (
        totals.groupBy("mid")
        .agg(*sums)
        .withColumn("avg", try_divide("score_sum", "scored"))
    )


def score_history(ratings: DataFrame) -> DataFrame:
    """Return the monthly and cumulative rating count and mean score for each movie and month."""
    # The window runs over monthly aggregates rather than individual ratings.
    cumulative_window = (
        Window.partitionBy("mid")
        .orderBy("yearmonth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return movie_totals(filter_dated_ratings(ratings), "yearmonth").select(
        "mid",
        "yearmonth",
        col("cnt").alias("count"),
        "avg",
        F.sum("cnt").over(cumulative_window).alias("total_count"),
        try_divide(
            F.sum("score_sum").over(cumulative_window),
            F.sum("scored").over(cumulative_window),
        ).alias("total_avg"),
    )


def score_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the star histogram, exact quartiles and population standard deviation of each movie's in-range scores.

    Ratings are first counted per distinct score, and the quartiles are derived from the cumulative counts,
    so no task has to hold all of a movie's ratings in memory.
    """
    score = col("score")
    frequency = col("count")
    num_votes = col("votes")
    frequencies = ratings.where(is_on_scale()).groupBy("mid", "score").count()
    cumulative_counts = running_total(
        frequencies, ["mid"], ["score"], frequency, "up_to", total="votes"
    )

    def quantile(probability: float) -> Column:
        position = (num_votes - 1) * probability
        lower = F.min(when(col("up_to") > floor(position), score))
        upper = F.min(when(col("up_to") > ceil(position), score))
        return lower + (position - floor(position)) * (upper - lower)

    half_stars = floor(score * 2 + 0.5)
    variance_numerator = num_votes * F.sum(frequency * score * score) - F.pow(
        F.sum(frequency * score), 2
    )
    return cumulative_counts.groupBy("mid", "votes").agg(
        array(
            [
                F.sum(when(half_stars == bucket, frequency).otherwise(0))
                for bucket in range(1, 11)
            ]
        ).alias("stars"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        when(
            (count("*") > 1) & (variance_numerator > 0),
            sqrt(variance_numerator) / num_votes,
        )
        .otherwise(0.0)
        .alias("spread"),
    )
