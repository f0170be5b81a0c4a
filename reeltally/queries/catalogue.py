"""Catalogue analytics and data quality queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import catalogue
from reeltally.analytics.audit import HALF_STARS, audit_integrity
from reeltally.functions.periods import epoch_seconds
from reeltally.queries import sql_parts as sql
from reeltally.sources.site import Site
from reeltally.sources.store import Store

AUDIT_DAY = date(2024, 1, 1)

MOVIES_WITH_AVERAGE_SQL = (
    f"WITH {sql.TOTALS} SELECT movies.*, avg FROM movies JOIN totals USING (mid)"
)


def movies_with_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue rows of rated movies with their average rating."""
    site = Site.at(spark, data_dir)
    return catalogue.with_average_rating(site.movies, site.ratings)


_LIST_COLUMNS = ("languages", "genres", "actors", "directors")

CATALOGUE_TYPED_SQL = rf"""
WITH {sql.CATALOGUE}, tidy AS (
    SELECT mid, {", ".join(f"{sql.trimmed(name)} AS {name}" for name in ("name", "timelong", "issue", "shoot"))},
           {", ".join(f"{sql.entries(name)} AS {name}" for name in _LIST_COLUMNS)}
    FROM catalogue)
SELECT mid, regexp_replace(name, ' \([0-9]{{4}}\)$', '') AS title,
       try_cast(regexp_extract(timelong, '^([0-9]{{1,4}}) minutes$', 1) AS INT) AS minutes,
       CASE WHEN regexp_full_match(issue, '({"|".join(catalogue.MONTHS)}) [0-9]{{1,2}}, [0-9]{{4}}')
                 AND right(issue, 4) >= '1800' THEN try_strptime(issue, '%B %d, %Y')::DATE END AS issued,
       try_cast(regexp_extract(shoot, '^[0-9]{{4}}$') AS INT) AS shot_year,
       {", ".join(f"list_filter({name}, lambda e, i: list_position({name}, e) = i) AS {name}" for name in _LIST_COLUMNS)}
FROM tidy
"""


def catalogue_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue with running times, dates, years and lists parsed into typed columns."""
    return Store.scratch(spark).publish(
        "typed_movies", catalogue.parse_catalogue(Site.at(spark, data_dir).movies)
    )


_BAD_TIME = (
    f"count(*) FILTER (WHERE ts IS NULL OR ts < 1 OR ts >= {epoch_seconds(AUDIT_DAY)})"
)
_UNKNOWN_MOVIE = "count(*) FILTER (WHERE mid NOT IN (SELECT mid FROM movies))"
_FINDINGS = [
    ("ratings", "unknown_movie", _UNKNOWN_MOVIE),
    (
        "ratings",
        "repeated_row",
        "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))",
    ),
    ("ratings", "bad_time", _BAD_TIME),
    ("ratings", "repeated_vote", "count(*) - count(DISTINCT (uid, mid))"),
    (
        "ratings",
        "bad_score",
        f"count(*) FILTER (WHERE score IS NULL OR score NOT IN {tuple(HALF_STARS)})",
    ),
    ("movie_tags", "unknown_movie", _UNKNOWN_MOVIE),
    (
        "movie_tags",
        "repeated_row",
        "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_tags))",
    ),
    ("movie_tags", "bad_time", _BAD_TIME),
    (
        "movie_tags",
        "empty_tag",
        f"count(*) FILTER (WHERE tag IS NULL OR {sql.trimmed('tag')} = '')",
    ),
    ("movies", "repeated_id", "count(*) - count(DISTINCT mid)"),
    (
        "movies",
        "unrated",
        "count(DISTINCT mid) FILTER (WHERE mid NOT IN (SELECT mid FROM ratings))",
    ),
    (
        "movies",
        "untagged",
        "count(DISTINCT mid) FILTER (WHERE mid NOT IN (SELECT mid FROM movie_tags))",
    ),
]

STORE_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{finding}' AS finding, {count_expr} AS found, count(*) AS table_rows FROM {table}"
    for table, finding, count_expr in _FINDINGS
)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, duplicates, invalid values and unrated or untagged movies as of ``AUDIT_DAY``."""
    site = Site.at(spark, data_dir)
    return audit_integrity(site.movies, site.ratings, site.tags, AUDIT_DAY)


DUPLICATE_TITLES_SQL = rf"""
WITH {sql.TOTALS}, titles AS (
    SELECT DISTINCT regexp_replace(lower(name), '[^\p{{L}}\p{{N}}]', '', 'g') AS title_key, mid, coalesce(cnt, 0) AS cnt
    FROM movies LEFT JOIN totals USING (mid))
SELECT *, (sum(cnt) OVER (PARTITION BY title_key))::BIGINT AS total_cnt,
       first(mid) OVER (PARTITION BY title_key ORDER BY cnt DESC, mid) AS keep_mid
FROM titles WHERE title_key <> '' QUALIFY count(*) OVER (PARTITION BY title_key) > 1
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles listed under multiple ids, which splits their ratings, and select a canonical id for each."""
    site = Site.at(spark, data_dir)
    return catalogue.duplicate_titles(site.movies, site.ratings)


MERGED_TITLE_STATISTICS_SQL = rf"""
WITH {sql.CATALOGUE}, {sql.TOTALS}, keepers AS (
    SELECT mid, first(mid) OVER (PARTITION BY title_key ORDER BY cnt DESC, mid) AS keep_mid
    FROM (SELECT mid, regexp_replace(lower(name), '[^\p{{L}}\p{{N}}]', '', 'g') AS title_key FROM catalogue)
    JOIN totals USING (mid) WHERE title_key <> '')
SELECT coalesce(keep_mid, r.mid) AS mid, count(DISTINCT r.mid) AS ids, count(*) AS cnt, {sql.MEAN} AS avg
FROM ratings r LEFT JOIN keepers k ON r.mid = k.mid GROUP BY 1
"""


def merged_title_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts and averages with duplicate titles merged under their canonical id."""
    site = Site.at(spark, data_dir)
    return catalogue.merged_title_statistics(site.movies, site.ratings)


MOVIE_PAGES_SQL = f"""
WITH {sql.CATALOGUE}, {sql.TOTALS}, {sql.TAG_LISTS}
SELECT mid, name, coalesce(cnt, 0) AS cnt, avg,
       rank() OVER (ORDER BY totals.cnt DESC NULLS LAST) AS popularity_rank, tags
FROM catalogue LEFT JOIN totals USING (mid) LEFT JOIN tag_lists USING (mid)
"""


def movie_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a serving table keyed by movie id with rating count, popularity rank, average rating and tags."""
    site = Site.at(spark, data_dir)
    pages = catalogue.movie_pages(site.movies, site.ratings, site.tags)
    return Store.scratch(spark).publish("movie_pages", pages, lookup_by=["mid"])


LANGUAGE_DECADE_TOP_SQL = f"""
WITH {sql.TOTALS}, shelves AS (
    SELECT DISTINCT * FROM (
        SELECT unnest({sql.entries("languages")}) AS lang, shoot::INT // 10 * 10 AS decade, mid
        FROM movies WHERE regexp_full_match(shoot, '[0-9]{{4}}')))
SELECT lang, decade, {sql.place("lang, decade", "avg DESC, mid")} AS pos, mid, avg
FROM shelves JOIN totals USING (mid) WHERE avg IS NOT NULL QUALIFY pos <= 10
"""


def language_decade_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per language and production decade."""
    site = Site.at(spark, data_dir)
    return catalogue.top_movies_by_language_decade(site.movies, site.ratings)


CREDIT_SCORES_SQL = f"""
WITH {sql.TOTALS}, credits AS (
    SELECT 'actor' AS credit, unnest({sql.entries("actors")}) AS person, mid FROM movies
    UNION SELECT 'director', unnest({sql.entries("directors")}), mid FROM movies)
SELECT credit, person, count(*) AS movies, coalesce(sum(cnt), 0)::BIGINT AS ratings, avg(t.avg) AS avg,
       first(mid ORDER BY t.avg DESC, mid) FILTER (WHERE t.avg IS NOT NULL) AS best_mid
FROM credits LEFT JOIN totals t USING (mid) GROUP BY credit, person
"""


def credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, rating count, average rating and top movie for each actor and director."""
    site = Site.at(spark, data_dir)
    return catalogue.credit_scores(site.movies, site.ratings)
