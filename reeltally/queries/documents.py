"""Queries for tags, search documents and keyword search."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.analytics.catalogue import deduplicate_movies, with_tags
from reeltally.analytics.search import search, suggest_titles
from reeltally.analytics.search_quality import replay_tags_as_searches, search_hit_rate
from reeltally.analytics.spellings import tag_spellings, with_preferred_spelling
from reeltally.analytics.tags import distinct_tags, tag_lists, top_tags
from reeltally.functions.periods import epoch_seconds
from reeltally.plans.documents import (
    DOCUMENTS,
    rebuild_documents,
    refresh_documents,
    write_documents,
)
from reeltally.queries import sql_parts as sql
from reeltally.sources.site import Site
from reeltally.sources.store import Store

LAST_REBUILD = date(2023, 10, 1)
SEARCHES_SINCE = date(2023, 1, 1)
SEARCHES = ["haunted river night", "robot orbit", "funny heist"]

MOVIE_TAG_SETS_SQL = f"WITH {sql.TAG_LISTS} FROM tag_lists"


def movie_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged movie's distinct tags as a pipe-delimited string, including movies not in the catalogue."""
    return tag_lists(distinct_tags(Site.at(spark, data_dir).tags))


MOVIES_WITH_TAGS_SQL = f"WITH {sql.CATALOGUE}, {sql.TAG_LISTS} FROM catalogue LEFT JOIN tag_lists USING (mid)"


def movies_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each movie's catalogue record to its tags to build the search documents, without publishing them."""
    site = Site.at(spark, data_dir)
    return with_tags(deduplicate_movies(site.movies), distinct_tags(site.tags))


SEARCH_DOCUMENTS_JOB_SQL = MOVIES_WITH_TAGS_SQL


def search_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the search documents: one per movie, with its catalogue fields and all its tags."""
    target = Store.scratch(spark)
    rebuild_documents(Store(spark, data_dir), target)
    return target.read(DOCUMENTS)


SEARCH_DOCUMENTS_REFRESH_SQL = f"""
WITH dated AS (SELECT *, ts IS NULL OR ts < {epoch_seconds(LAST_REBUILD)} AS is_old FROM movie_tags)
SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) FILTER (WHERE is_old) AS old_tags,
       string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags,
       count(DISTINCT tag) - count(DISTINCT tag) FILTER (WHERE is_old) AS added
FROM dated SEMI JOIN movies USING (mid) GROUP BY mid HAVING added > 0
"""


def search_documents_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tags added since ``LAST_REBUILD`` into the existing search documents and return those that changed."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    is_new = col("ts") >= epoch_seconds(LAST_REBUILD)
    with store.commit() as commit:
        write_documents(
            commit, site.movies, site.tags.where(col("ts").isNull() | ~is_new)
        )
    return refresh_documents(store, site.tags.where(is_new))


SEARCH_MOVIES_SQL = rf"""
WITH {sql.CATALOGUE}, texts AS (
    SELECT mid, unnest([name, descr]) AS text FROM catalogue
    UNION ALL SELECT DISTINCT mid, tag FROM movie_tags SEMI JOIN movies USING (mid)
), tokens AS (SELECT mid, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}]+')) AS word FROM texts
), postings AS (
    SELECT mid, word, count(*)::DOUBLE AS f, sum(count(*)) OVER (PARTITION BY mid) AS l,
           (count(*) OVER (PARTITION BY word))::DOUBLE AS d,
           (SELECT count(*) FROM catalogue) AS n, (SELECT count(*) FROM tokens) AS all_tokens
    FROM tokens GROUP BY mid, word
), scored AS (
    SELECT search, mid, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f
                            / (f + 1.2 * (0.25 + 0.75 * l / (all_tokens / n)))) AS relevance
    FROM (SELECT search, unnest(string_split(search, ' ')) AS word FROM (SELECT unnest({SEARCHES}) AS search))
    JOIN postings USING (word) GROUP BY search, mid)
SELECT search, {sql.place("search", "round(relevance, 9) DESC, mid")} AS pos, mid, relevance
FROM scored QUALIFY pos <= 10
"""


def search_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies for each query in ``SEARCHES``, ranked by BM25 over titles, plots and tags."""
    site = Site.at(spark, data_dir)
    return search(site.movies, site.tags, SEARCHES)


MOVIE_TOP_TAGS_SQL = f"""
WITH {sql.NORMALIZED_TAGS}
SELECT mid, {sql.place("mid", "users DESC, tag")} AS pos, tag, users, users / taggers AS share
FROM (SELECT mid, tag, count(DISTINCT uid) AS users FROM folded GROUP BY ALL)
JOIN (SELECT mid, count(DISTINCT uid) AS taggers FROM folded GROUP BY ALL) USING (mid) QUALIFY pos <= 10
"""


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten tags by distinct user count, for tag clouds."""
    return top_tags(Site.at(spark, data_dir).tags)


def search_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay tags since ``SEARCHES_SINCE`` as searches, publish the hit rate and return each tagged movie's rank."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    with store.commit() as commit:
        commit.replace(
            "tag_searches",
            replay_tags_as_searches(
                site.movies, site.tags, epoch_seconds(SEARCHES_SINCE)
            ),
        )
        commit.replace(
            "search_quality", search_hit_rate(commit.preview("tag_searches"))
        )
    return store.read("tag_searches")


def merge_tag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tag to its preferred spelling, publish the mapping and the normalized tags, and return the mapping."""
    tags = Site.at(spark, data_dir).tags
    store = Store.scratch(spark)
    with store.commit() as commit:
        commit.replace("tag_spellings", tag_spellings(tags))
        commit.replace(
            "preferred_tags",
            with_preferred_spelling(tags, commit.preview("tag_spellings")),
        )
    return store.read("tag_spellings")


def title_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish autocomplete suggestions for each prefix of a title word, keyed by prefix."""
    site = Site.at(spark, data_dir)
    return Store.scratch(spark).publish(
        "title_suggestions", suggest_titles(site.movies, site.ratings), ["typed"]
    )
