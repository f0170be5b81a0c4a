"""Queries for audience analytics and rating activity over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import charts, sketches, users
from reeltally.analytics.genres import genre_members
from reeltally.functions.periods import epoch_seconds, previous_yearmonth
from reeltally.queries import sql_parts as sql
from reeltally.sources.site import Site
from reeltally.sources.store import Store

# Cutoff date at which the stored ratings end and the feed begins.
CHART_DAY = date(2024, 1, 1)

MONTHLY_TOP_MOVIES_SQL = f"""
WITH counts AS (
    SELECT date_trunc('month', {sql.to_timestamp()}) AS start, mid, count(*) AS count
    FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
), ranked AS (SELECT *, {sql.place("start", "count DESC, mid")} AS pos FROM counts)
SELECT strftime(a.start, '%Y%m')::INT AS yearmonth, a.pos, a.mid, a.count,
       coalesce(b.count, 0) AS prev_count, b.pos::BIGINT AS prev_pos
FROM ranked a LEFT JOIN ranked b ON a.mid = b.mid AND a.start = b.start + INTERVAL 1 MONTH WHERE a.pos <= 10
"""


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten most rated movies, with their rank in the previous month."""
    return charts.top_movies_by_month(Site.at(spark, data_dir).ratings)


TRENDING_MOVIES_SQL = f"""
SELECT mid, sum(pow(0.5, age / 30)) AS heat, count(*) FILTER (WHERE age <= 30) AS recent,
       count(*) FILTER (WHERE age > 30 AND age <= 60) AS earlier, recent / nullif(earlier, 0) AS growth
FROM (SELECT mid, ({epoch_seconds(CHART_DAY)} - ts::BIGINT) / 86400 AS age FROM ratings) WHERE age > 0 GROUP BY mid
"""


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's popularity as of ``CHART_DAY``, weighting ratings by exponential time decay."""
    return charts.trending(Site.at(spark, data_dir).ratings, CHART_DAY)


RATING_BURSTS_SQL = f"""
WITH days AS (
    SELECT mid, {sql.to_timestamp()}::DATE AS burst_day, count(*) AS ratings, count(DISTINCT uid) AS raters, {sql.MEAN} AS avg
    FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(b.ratings), 0) FROM days b
               WHERE b.mid = a.mid AND b.burst_day BETWEEN a.burst_day - 28 AND a.burst_day - 1) AS earlier
    FROM days a WHERE ratings >= 20)
SELECT mid, burst_day, ratings, raters, earlier / 28 AS baseline, avg FROM compared WHERE 28 * ratings >= 5 * earlier
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a movie's rating count spiked far above its baseline, as in a voting campaign."""
    return charts.rating_bursts(Site.at(spark, data_dir).ratings)


BURST_FREE_SCORES_SQL = f"""
SELECT r.mid, count(burst_day) AS burst_ratings, {sql.MEAN} AS avg,
       avg(score) FILTER (WHERE isfinite(score) AND burst_day IS NULL) AS calm_avg
FROM ratings r LEFT JOIN ({RATING_BURSTS_SQL}) b ON r.mid = b.mid AND {sql.to_timestamp()}::DATE = burst_day
GROUP BY r.mid HAVING burst_ratings > 0
"""


def burst_free_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average scores with and without burst days for each movie that had a rating burst."""
    return charts.burst_free_scores(Site.at(spark, data_dir).ratings)


CHART_BACKTEST_SQL = f"""
WITH {sql.GENRE_MEMBERS}, measures AS (
    SELECT 'count' AS chart, mid, count(*) AS value FROM ratings GROUP BY mid
    UNION ALL SELECT 'recent', mid, count(*) FROM ratings WHERE {sql.month()} = {previous_yearmonth(CHART_DAY)} GROUP BY mid
    UNION ALL SELECT 'average', mid, avg(score) FROM ratings WHERE isfinite(score) GROUP BY mid
), listed AS (FROM members JOIN measures USING (mid) QUALIFY {sql.place("genre, chart", "value DESC, mid")} <= 10)
SELECT genre, chart, audience, hits, hits / nullif(audience, 0) AS hit_rate
FROM (SELECT genre, chart, count(DISTINCT uid) AS hits FROM listed LEFT JOIN rating_feed USING (mid) GROUP BY ALL)
JOIN (SELECT genre, count(DISTINCT uid) AS audience FROM members LEFT JOIN rating_feed USING (mid) GROUP BY ALL)
    USING (genre)
"""


def chart_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well all-time count, last month's count and mean score predict what each genre's users rate next."""
    site = Site.at(spark, data_dir)
    return charts.backtest_charts(
        genre_members(site.movies, site.terms),
        site.ratings,
        site.rating_feed,
        CHART_DAY,
    )


USER_PROFILES_SQL = f"""
WITH activity AS (SELECT *, true AS is_rating FROM ratings UNION ALL BY NAME FROM movie_tags)
SELECT uid, name, count(is_rating) AS ratings, count(DISTINCT mid) FILTER (WHERE is_rating) AS movies,
       {sql.MEAN} AS avg, count(tag) AS tags, min(ts) AS first_ts, max(ts) AS last_ts
FROM activity LEFT JOIN people ON id = uid GROUP BY uid, name
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user from their ratings and tags."""
    site = Site.at(spark, data_dir)
    return users.user_profiles(site.ratings, site.tags, site.people)


COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT uid, date_trunc('month', {sql.to_timestamp()}) AS start FROM ratings WHERE ts IS NOT NULL
), joined AS (SELECT uid, min(start) AS since, count(*) OVER (PARTITION BY min(start)) AS size FROM active GROUP BY uid)
SELECT strftime(since, '%Y%m')::INT AS cohort, date_diff('month', since, start)::INT AS months_since,
       count(*) AS users, count(*) / min(size) AS share
FROM active JOIN joined USING (uid) GROUP BY since, start
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention, with cohorts defined by the month of each user's first rating."""
    return users.cohort_retention(Site.at(spark, data_dir).ratings)


TOWN_TOP_MOVIES_SQL = f"""
WITH local AS (
    FROM (SELECT DISTINCT lower({sql.trimmed("address")}) AS town, uid, mid FROM ratings JOIN people ON id = uid)
    WHERE town <> '')
SELECT town, {sql.place("town", "raters DESC, mid")} AS pos, mid, raters, raters / size AS share
FROM (SELECT town, mid, count(*) AS raters FROM local GROUP BY ALL)
JOIN (SELECT town, count(DISTINCT uid) AS size FROM local GROUP BY ALL) USING (town) QUALIFY pos <= 10
"""


def town_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies among the users of each town."""
    site = Site.at(spark, data_dir)
    return users.top_movies_by_town(site.ratings, site.people)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct rater count, a popularity metric that repeated votes cannot inflate."""
    return sketches.distinct_raters(Site.at(spark, data_dir).ratings)


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's monthly, yearly and all-time audience from one stored sketch per genre and month."""
    site = Site.at(spark, data_dir)
    monthly_sketches = sketches.audience_sketches(
        genre_members(site.movies, site.terms), site.ratings
    )
    return sketches.genre_reach(
        Store.scratch(spark).publish("audience_sketches", monthly_sketches)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating and tag counts per movie and per user, to choose minimum counts and detect skew."""
    site = Site.at(spark, data_dir)
    return sketches.activity_quantiles(site.ratings, site.tags)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequent tags without counting the long tail."""
    return sketches.frequent_tags(Site.at(spark, data_dir).tags)
