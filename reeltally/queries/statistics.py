"""Queries for the published statistics: counts, averages and their trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltally.analytics import statistics
from reeltally.analytics.views import register_views
from reeltally.operators.frames import union_by_name
from reeltally.operators.ranking import list_rows
from reeltally.plans.statistics import (
    AVERAGES,
    COUNTS,
    GENRE_LISTS,
    MONTHLY_COUNTS,
    publish_statistics,
)
from reeltally.queries import sql_parts as sql
from reeltally.sources.site import Site
from reeltally.sources.store import Store

REPORTING_ZONES = ["UTC", "Asia/Shanghai", "America/Los_Angeles"]

RATING_COUNTS_SQL = "SELECT mid, count(*) AS cnt FROM ratings GROUP BY mid"


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the rating count per movie."""
    return Store.scratch(spark).publish(
        COUNTS, statistics.rating_counts(Site.at(spark, data_dir).ratings)
    )


RATINGS_WITH_MONTH_SQL = f"SELECT mid, score, {sql.month()} AS yearmonth FROM ratings"


def ratings_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie, score and UTC calendar month of each rating."""
    return statistics.with_month(Site.at(spark, data_dir).ratings).select(
        "mid", "score", "yearmonth"
    )


MONTHLY_RATING_COUNTS_SQL = f"SELECT mid, count(*) AS count, {sql.month()} AS yearmonth FROM ratings GROUP BY ALL"


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the rating count per movie and month."""
    return Store.scratch(spark).publish(
        MONTHLY_COUNTS, statistics.monthly_counts(Site.at(spark, data_dir).ratings)
    )


AVERAGE_SCORES_SQL = f"SELECT mid, {sql.MEAN} AS avg FROM ratings GROUP BY mid"


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the unweighted mean score per movie."""
    return Store.scratch(spark).publish(
        AVERAGES, statistics.average_scores(Site.at(spark, data_dir).ratings)
    )


STATISTICS_JOB_SQL = f"""
WITH {sql.TOTALS}, {sql.GENRE_MEMBERS}
SELECT table_name, mid, yearmonth, genres, pos, cnt, avg FROM (
    SELECT 'counts' AS table_name, mid, cnt FROM totals
    UNION ALL BY NAME
    SELECT 'monthly' AS table_name, mid, {sql.month()} AS yearmonth, count(*) AS cnt FROM ratings GROUP BY ALL
    UNION ALL BY NAME SELECT 'averages' AS table_name, mid, avg FROM totals
    UNION ALL BY NAME
    SELECT 'genre_top' AS table_name, genre AS genres, pos, mid, avg FROM ({sql.genre_top("ratings")}))
"""


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job and return the union of the four tables it publishes."""
    target = Store.scratch(spark)
    publish_statistics(Store(spark, data_dir), target)
    tables = {
        "counts": target.read(COUNTS),
        "monthly": target.read(MONTHLY_COUNTS).withColumnRenamed("count", "cnt"),
        "averages": target.read(AVERAGES),
        "genre_top": list_rows(target.read(GENRE_LISTS), "recs").withColumnsRenamed(
            {"rid": "mid", "score": "avg"}
        ),
    }
    combined = union_by_name(
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    return combined.select(
        "table_name", "mid", "yearmonth", "genres", "pos", "cnt", "avg"
    )


SQL_OVER_VIEWS_SQL = MONTHLY_RATING_COUNTS_SQL


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly counts in Spark SQL, using the ``ratings`` view and the ``year_month`` function."""
    register_views(Site.at(spark, data_dir).ratings)
    return spark.sql(
        "SELECT mid, count(*) AS count, year_month(ts) AS yearmonth FROM ratings GROUP BY ALL"
    )


LOCAL_MONTH_SQL_SQL = f"""
SELECT time_zone, strftime(timezone(time_zone, to_timestamp(ts)), '%Y%m')::INT AS yearmonth,
       count(*) AS ratings, count(DISTINCT mid) AS movies, {sql.MEAN} AS avg
FROM (SELECT *, unnest({REPORTING_ZONES}) AS time_zone FROM ratings) GROUP BY ALL
"""


def local_month_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for rating count, distinct movies and mean score per local month in three time zones."""
    register_views(Site.at(spark, data_dir).ratings, REPORTING_ZONES)
    return spark.sql("""
        SELECT time_zone, yearmonth, count(*) AS ratings, count(DISTINCT mid) AS movies,
               avg(CASE WHEN abs(score) < double('inf') THEN score END) AS avg
        FROM ratings_by_month GROUP BY time_zone, yearmonth
    """)


MOVIE_SCORE_HISTORY_SQL = f"""
SELECT DISTINCT mid, yearmonth, count(*) OVER this_month AS count, {sql.MEAN} OVER this_month AS avg,
       count(*) OVER to_date AS total_count, {sql.MEAN} OVER to_date AS total_avg
FROM (SELECT mid, score, {sql.month()} AS yearmonth FROM ratings WHERE ts IS NOT NULL)
WINDOW this_month AS (PARTITION BY mid, yearmonth), to_date AS (PARTITION BY mid ORDER BY yearmonth)
"""


def movie_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean score, both per month and cumulative to month end."""
    return statistics.score_history(Site.at(spark, data_dir).ratings)


SCORE_DISTRIBUTION_SQL = f"""
SELECT mid, count(*) AS votes,
       [{", ".join(f"count(*) FILTER (WHERE floor(score * 2 + 0.5) = {bucket})" for bucket in range(1, 11))}] AS stars,
       quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3,
       stddev_pop(score) AS spread
FROM ratings WHERE {sql.VALID_SCORE} GROUP BY mid
"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's star histogram, quartiles and standard deviation, which help identify divisive movies."""
    return statistics.score_distribution(Site.at(spark, data_dir).ratings)
