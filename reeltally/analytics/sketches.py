"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from reeltally.analytics.statistics import filter_dated_ratings
from reeltally.analytics.tags import folded_tags
from reeltally.functions.periods import enclosing_periods, extract_year
from reeltally.operators.frames import union_by_name
from reeltally.operators.joins import lookup_join

# HyperLogLog with 2**13 registers: at most 8 KB and about 1% standard error; small sets stay small and exact.
HLL_PRECISION = 13


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return each movie's exact rating count and approximate number of distinct ``raters``."""
    approx_raters = hll_sketch_estimate(hll_sketch_agg("uid", HLL_PRECISION))
    return ratings.groupBy("mid").agg(
        count("*").alias("cnt"), approx_raters.alias("raters")
    )


def audience_sketches(genre_movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of raters for each genre and month."""
    return (
        lookup_join(
            filter_dated_ratings(ratings).select("uid", "mid", "yearmonth"),
            genre_movies,
            "mid",
            stored=True,
        )
        .groupBy("genre", "yearmonth")
        .agg(hll_sketch_agg("uid", HLL_PRECISION).alias("sketch"))
    )


def genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``raters`` per genre by month, year and all time by merging ``audience_sketches``."""
    return (
        sketches.withColumn("period", explode(enclosing_periods("yearmonth")))
        .groupBy("genre", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("raters"))
    )


def activity_quantiles(
    ratings: DataFrame,
    tags: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99, 100),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of row counts per movie and per user, with rank error of at most ``n / accuracy`` keys."""
    counts = union_by_name(
        df.groupBy(key)
        .count()
        .select(lit(f"{name}_per_{entity}").alias("measure"), "count")
        for name, df in (("ratings", ratings), ("tags", tags))
        for entity, key in (("movie", "mid"), ("user", "uid"))
    )
    summary = counts.groupBy("measure").agg(
        count("*").alias("n"),
        F.max("count").alias("largest"),
        percentile_approx(
            "count", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("value"),
        lit(list(percentiles)).alias("pct"),
    )
    value = when(col("pct") == 100, col("largest")).otherwise(col("value"))
    quantiles = summary.select(
        "measure", "n", "largest", inline(arrays_zip("pct", "value"))
    )
    return quantiles.select("measure", "pct", "n", value.alias("value"))


def frequent_tags(
    tags: DataFrame, min_support: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find tags that make up at least ``min_support`` of a year's tag usage, using a frequent-items sketch per year.

    There are no false negatives, no tag below ``min_support - max_error`` is reported, and the error in ``uses``
    is less than ``max_error`` times the year's exact ``total``.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total; allow half the error in each direction.
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_items = math.ceil(1 / (min_support - max_error))
    yearly_top_tags = (
        filter_dated_ratings(folded_tags(tags))
        .groupBy(extract_year("yearmonth").alias("tag_year"))
        .agg(
            count("*").alias("total"),
            call_function(
                "approx_top_k", "tag", lit(max_items), lit(num_counters)
            ).alias("leaders"),
        )
    )
    return yearly_top_tags.select(
        "tag_year", inline("leaders").alias("tag", "uses"), "total"
    ).where(col("uses") >= col("total") * (min_support - max_error / 2))
