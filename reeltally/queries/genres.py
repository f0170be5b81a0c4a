"""Queries for genre rankings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import genres
from reeltally.analytics.genres import genre_members
from reeltally.analytics.statistics import average_scores
from reeltally.plans.statistics import GENRE_LISTS
from reeltally.queries import sql_parts as sql
from reeltally.sources.site import Site
from reeltally.sources.store import Store

FILTER_BY_GENRE_SQL = "FROM movies WHERE contains(lower(genres), 'drama')"


def filter_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalogue to Drama by case-insensitive substring match, which also includes Melodrama."""
    return Site.at(spark, data_dir).movies.where(genres.has_genre("Drama"))


GENRE_MEMBERSHIP_SQL = f"""
WITH {sql.GENRE_MEMBERS}, {sql.TOTALS} SELECT genre, mid, avg FROM members JOIN totals USING (mid) WHERE avg IS NOT NULL
"""


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre list candidates: one row per rated movie and genre, with the movie's average rating."""
    site = Site.at(spark, data_dir)
    return genres.scored_members(
        genre_members(site.movies, site.terms), average_scores(site.ratings)
    )


GENRE_TOP_K_SQL = f"WITH {sql.GENRE_MEMBERS} {sql.genre_top('ratings')}"


def genre_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre, with one row per genre and movie."""
    site = Site.at(spark, data_dir)
    return genres.genre_top(
        genre_members(site.movies, site.terms), average_scores(site.ratings)
    )


GENRE_TOP_MOVIES_SQL = f"WITH {sql.GENRE_MEMBERS} {sql.genre_lists('ratings')}"


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per genre with an ordered list of its ten highest-rated movies."""
    site = Site.at(spark, data_dir)
    top_lists = genres.genre_top_lists(
        genre_members(site.movies, site.terms), average_scores(site.ratings)
    )
    return Store.scratch(spark).publish(GENRE_LISTS, top_lists)


GENRE_RANKING_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg DESC, mid) AS pos,
       count(*) OVER (PARTITION BY genre) AS genre_size
FROM ({GENRE_MEMBERSHIP_SQL})
"""


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated movie within each of its genres, for browsing beyond the top ten."""
    site = Site.at(spark, data_dir)
    return genres.genre_ranking(
        genre_members(site.movies, site.terms), average_scores(site.ratings)
    )


WEIGHTED_GENRE_TOP_SQL = f"""
WITH {sql.GENRE_MEMBERS}, counted AS (FROM ratings WHERE {sql.VALID_SCORE}), scored AS (
    SELECT mid, count(*) AS votes, (sum(score) + 25 * (SELECT avg(score) FROM counted)) / (count(*) + 25) AS weighted
    FROM counted GROUP BY mid)
SELECT genre, {sql.place("genre", "round(weighted, 9) DESC, mid")} AS pos, mid, votes, weighted
FROM members JOIN scored USING (mid) QUALIFY pos <= 10
"""


def weighted_genre_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by Bayesian average, so a single high rating cannot dominate."""
    site = Site.at(spark, data_dir)
    return genres.weighted_genre_top(
        genre_members(site.movies, site.terms), site.ratings
    )


GENRE_TOP_CHANGES_SQL = f"""
WITH {sql.GENRE_MEMBERS}, {sql.ALL_RATINGS}, o AS ({sql.genre_top("ratings")}), n AS ({sql.genre_top("all_ratings")})
SELECT genre, mid, o.pos AS old_pos, n.pos AS new_pos,
       CASE WHEN o.pos IS NULL THEN 'entered' WHEN n.pos IS NULL THEN 'left'
            WHEN o.pos = n.pos THEN 'same' ELSE 'moved' END AS status
FROM o FULL JOIN n USING (genre, mid)
"""


def genre_top_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the genre lists before and after applying the rating feed, for review before republishing."""
    site = Site.at(spark, data_dir)
    return genres.genre_top_changes(
        genre_members(site.movies, site.terms), site.ratings, site.rating_feed
    )


GENRE_PERIOD_ROLLUP_SQL = f"""
WITH {sql.GENRE_MEMBERS}, periods AS (SELECT *, {sql.PERIODS} AS period FROM ratings WHERE ts IS NOT NULL)
SELECT genre, period, count(*) AS ratings, count(DISTINCT uid) AS raters, {sql.MEAN} AS avg
FROM (FROM periods JOIN members USING (mid) UNION ALL BY NAME FROM periods) GROUP BY genre, period
"""


def genre_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rating count, distinct raters and average rating per genre and site-wide, by month, year and all time."""
    site = Site.at(spark, data_dir)
    return genres.genre_period_rollup(site.movies, site.ratings, site.terms)


GENRE_VOCABULARY_GAPS_SQL = f"""
WITH labelled AS (SELECT DISTINCT * FROM (SELECT mid, unnest({sql.entries("lower(genres)")}) AS label FROM movies)
), matched AS (
    SELECT label, coalesce(list(genre ORDER BY genre) FILTER (WHERE genre IS NOT NULL), []) AS terms,
           CASE WHEN bool_or(lower(genre) = label) THEN 'exact' WHEN count(genre) > 0 THEN 'partial'
                ELSE 'missed' END AS status
    FROM (SELECT DISTINCT label FROM labelled) LEFT JOIN genre_terms ON contains(label, lower(genre)) GROUP BY label
), reach AS (
    SELECT *, bool_and(status = 'missed') OVER (PARTITION BY mid) AS is_lost FROM labelled JOIN matched USING (label))
SELECT label, count(*) AS movies, terms, status, count(*) FILTER (WHERE is_lost) AS unreachable FROM reach GROUP BY ALL
"""


def genre_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each catalogue genre label's vocabulary matches and how many of its movies match no genre at all."""
    site = Site.at(spark, data_dir)
    return genres.vocabulary_gaps(site.movies, site.terms)
