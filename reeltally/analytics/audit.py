"""Data quality checks for tables stored without key or constraint enforcement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from reeltally.functions.periods import epoch_seconds
from reeltally.functions.text import trim

HALF_STARS = [step / 2 for step in range(1, 11)]


def audit_integrity(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per table and check, with the violation count (``found``) and the table's row count.

    Each table is scanned once and aggregated per movie. A full outer join of the three aggregates then
    identifies unknown, unrated and untagged movies. Timestamps on or after ``as_of`` are invalid.
    """
    has_valid_timestamp = col("ts").between(1, epoch_seconds(as_of) - 1)
    user_movie_stats = _count_violations(
        ratings,
        ["uid", "mid"],
        bad_time=has_valid_timestamp,
        bad_score=col("score").isin(HALF_STARS),
    )
    rating_stats = user_movie_stats.groupBy("mid").agg(
        *[F.sum(name).alias(name) for name in user_movie_stats.columns[2:]],
        F.sum(col("rows") - 1).alias("repeated_vote"),
    )
    tag_stats = _count_violations(
        tags, ["mid"], bad_time=has_valid_timestamp, empty_tag=trim("tag") != ""
    )
    movie_stats = movies.groupBy("mid").agg(
        count("*").alias("rows"), (count("*") - 1).alias("repeated_id")
    )
    table_stats = {
        "ratings": rating_stats,
        "movie_tags": tag_stats,
        "movies": movie_stats,
    }

    findings = {
        (table, name): col(f"{table}.{name}")
        for table, stats in table_stats.items()
        for name in stats.columns[2:]
    }
    for table, check_name in (("ratings", "unrated"), ("movie_tags", "untagged")):
        findings[table, "unknown_movie"] = when(
            col("movies.rows").isNull(), col(f"{table}.rows")
        )
        findings["movies", check_name] = when(
            col("movies.rows").isNotNull() & col(f"{table}.rows").isNull(), 1
        )
    report = [
        struct(
            lit(table).alias("table_name"),
            lit(finding).alias("finding"),
            _total(violation_count).alias("found"),
            _total(col(f"{table}.rows")).alias("table_rows"),
        )
        for (table, finding), violation_count in findings.items()
    ]
    per_movie = (
        movie_stats.alias("movies")
        .join(rating_stats.alias("ratings"), "mid", "full")
        .join(tag_stats.alias("movie_tags"), "mid", "full")
    )
    return per_movie.agg(array(report).alias("report")).select(inline("report"))


def _count_violations(
    df: DataFrame, key_cols: list[str], **checks: Column
) -> DataFrame:
    """Count total ``rows``, exact duplicates (``repeated_row``) and rows failing each named check, per key."""
    row_count = col("count")
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(key_cols)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count - 1).alias("repeated_row"),
            *[
                F.sum(when(is_valid, 0).otherwise(row_count)).alias(name)
                for name, is_valid in checks.items()
            ],
        )
    )


def _total(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
