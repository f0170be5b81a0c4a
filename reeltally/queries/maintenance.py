"""Queries for incremental updates, table maintenance and key lookups."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from reeltally.analytics.catalogue import deduplicate_movies
from reeltally.operators.frames import run_concurrently, union_by_name
from reeltally.plans import external, history, incremental
from reeltally.plans.documents import DOCUMENTS, write_documents
from reeltally.plans.erasure import USER_COLUMNS, erase_accounts
from reeltally.plans.statistics import (
    AVERAGES,
    COUNTS,
    MONTHLY_COUNTS,
    write_statistics,
)
from reeltally.plans.upserts import (
    lookup_activity,
    deliveries,
    store_activity,
    upsert_documents,
    with_change_status,
)
from reeltally.queries import sql_parts as sql
from reeltally.schemas import DOUBLE, LONG, TEXT, record
from reeltally.sources.external import ExternalTable
from reeltally.sources.files import remaining_files
from reeltally.sources.site import GENRE_TERMS, MOVIES, PEOPLE, RATINGS, TAGS, Site
from reeltally.sources.store import Store
from reeltally.workspace import scratch_folder

LATEST_CHANGES = 5

UPSERT_PEOPLE_JOB_SQL = (
    f"WITH {sql.UPDATED_PEOPLE} SELECT id, name, address FROM updated"
)


def upsert_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of user updates by id and return the resulting user documents."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    upsert_documents(store, PEOPLE, site.people, "id", batch_id="start")
    for batch_id, batch in deliveries(site.people_updates):
        upsert_documents(store, PEOPLE, batch, "id", ["batch_no", "seq"], batch_id)
    return store.read(PEOPLE)


CATALOGUE_UPSERT_SQL = f"""
WITH {sql.UPDATED_CATALOGUE}
SELECT u.*, CASE WHEN c.mid IS NULL THEN 'inserted' WHEN u IS NOT DISTINCT FROM c THEN 'unchanged'
                 ELSE 'updated' END AS status
FROM updated u LEFT JOIN catalogue c ON u.mid = c.mid
"""


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches of movie updates and return the catalogue with each movie's change status."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    initial_movies = store.publish(MOVIES, deduplicate_movies(site.movies))
    for batch_id, batch in deliveries(site.movie_updates):
        upsert_documents(store, MOVIES, batch, "mid", ["batch_no", "seq"], batch_id)
    return with_change_status(store.read(MOVIES), initial_movies, "mid")


STATISTICS_INCREMENTAL_MERGE_SQL = f"""
WITH {sql.ALL_RATINGS}
SELECT mid, count(*) AS cnt, count(*) FILTER (WHERE is_new) AS added, {sql.MEAN} AS avg FROM all_ratings GROUP BY mid
"""


def statistics_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each feed batch into the rating counts and averages, replaying the last batch to exercise idempotency."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    with store.commit() as commit:
        incremental.start_totals(commit, site.ratings)
    batches = list(deliveries(site.rating_feed))
    for batch_id, batch in batches + batches[-1:]:
        incremental.merge_into_totals(store, batch, batch_id)
    return store.read(incremental.MOVIE_TOTALS).select("mid", "cnt", "added", "avg")


MONTHLY_COUNTS_BACKFILL_SQL = f"""
WITH {sql.ALL_RATINGS}, months AS (SELECT *, {sql.month()} AS yearmonth FROM all_ratings)
SELECT mid, count(*) AS count, yearmonth, bool_or(bool_or(is_new)) OVER (PARTITION BY yearmonth) AS rewritten
FROM months GROUP BY mid, yearmonth
"""


def monthly_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly counts from the rating feed and return them with rewritten months flagged."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    with store.commit() as commit:
        incremental.start_monthly_counts(commit, site.ratings)
    incremental.backfill_monthly_counts(store, site.rating_feed, "rating_feed")
    return store.read(incremental.COUNTS_BY_MONTH)


CURRENT_RATINGS_MERGE_SQL = f"""
WITH {sql.ALL_RATINGS}
SELECT uid, mid, score, ts, count(*) OVER (PARTITION BY uid, mid) AS votes FROM all_ratings WHERE isfinite(score)
QUALIFY {sql.place("uid, mid", "ts DESC NULLS LAST, score DESC")} = 1
"""


def current_ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating feed batch by batch and return the latest rating per user and movie."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    with store.commit() as commit:
        incremental.start_current_votes(commit, site.ratings)
    for batch_id, batch in deliveries(site.rating_feed):
        incremental.merge_into_current_votes(store, batch, batch_id)
    return store.read(incremental.CURRENT_VOTES)


LOOKUP_BY_KEY_SQL = f"""
WITH activity AS (
    SELECT 'rating' AS table_name, uid, mid, score, NULL AS tag, ts FROM ratings
    UNION ALL SELECT 'tag', uid, mid, NULL, tag, ts FROM movie_tags)
SELECT 'mid' AS looked_up, * FROM activity
WHERE mid IN (SELECT mid FROM movie_updates WHERE mid IS NOT NULL ORDER BY seq DESC LIMIT {LATEST_CHANGES})
UNION ALL SELECT 'uid', * FROM activity
WHERE uid IN (SELECT id FROM people_updates WHERE id IS NOT NULL ORDER BY seq DESC LIMIT {LATEST_CHANGES})
"""


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all ratings and tags for key lookups, then fetch those of the most recently updated movies and users."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    store_activity(store, site.ratings, site.tags)
    lookups = {
        "mid": _recently_changed_ids(site.movie_updates, "mid"),
        "uid": _recently_changed_ids(site.people_updates, "id"),
    }
    return union_by_name(
        lookup_activity(store, column, keys).select(lit(column).alias("looked_up"), "*")
        for column, keys in lookups.items()
    )


def _recently_changed_ids(updates: DataFrame, id_column: str) -> list[int]:
    latest = (
        updates.dropna(subset=id_column)
        .orderBy(desc("seq"))
        .select(id_column)
        .take(LATEST_CHANGES)
    )
    return [row[id_column] for row in latest]


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's version history from the update batches, replaying the last batch to exercise idempotency."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    with store.commit() as commit:
        history.init_history(commit, site.movies)
    batches = list(deliveries(site.movie_updates))
    for batch_id, batch in batches + batches[-1:]:
        history.merge_into_history(store, batch, batch_id)
    return store.read(history.HISTORY)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all closed accounts and return the store's resulting row counts, statistics and tag lists."""
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    store_activity(store, site.ratings, site.tags)
    with store.commit() as commit:
        for name in (MOVIES, PEOPLE, GENRE_TERMS):
            if name in site.store:
                commit.replace(name, site.store.read(name))
        write_statistics(commit, site)
        write_documents(commit, site.movies, site.tags)
    for batch_id, batch in deliveries(site.closures):
        erase_accounts(store, batch, batch_id)
    results = {
        name: store.read(name).agg(count("*").alias("cnt")) for name in USER_COLUMNS
    } | {
        "totals": store.read(COUNTS).join(store.read(AVERAGES), "mid"),
        "monthly": store.read(MONTHLY_COUNTS).withColumnRenamed("count", "cnt"),
        "documents": store.read(DOCUMENTS),
    }
    combined = union_by_name(
        df.withColumn("table_name", lit(name)) for name, df in results.items()
    )
    return combined.select("table_name", "mid", "yearmonth", "cnt", "avg", "tags")


def expire_replaced_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-disk row counts for two versions of three tables, before and after expiring superseded data.

    Ratings are replaced before the expiry cutoff and movies after it. The new tags are staged but not yet committed.
    """
    site = Site.at(spark, data_dir)
    store = Store.scratch(spark)
    store_activity(store, site.ratings, site.tags)
    store.publish(MOVIES, site.movies)
    versions = {(name, 1): store.read(name) for name in (MOVIES, RATINGS, TAGS)}
    ratings = site.ratings.union(site.rating_feed.select(site.ratings.columns))
    versions[RATINGS, 2] = store.publish(RATINGS, ratings, ["mid", "uid"])
    cutoff = time.time()
    movies = site.movies.union(
        site.movie_updates.dropna(subset="mid").select(site.movies.columns)
    )
    versions[MOVIES, 2] = store.publish(MOVIES, movies)

    def count_rows_on_disk() -> list[int]:
        remaining = [
            spark.read.schema(df.schema).parquet(*remaining_files(df))
            for df in versions.values()
        ]
        return run_concurrently(spark, [df.count for df in remaining])

    def get_status(name: str, version: int) -> str:
        if version < current_versions[name]:
            return "retained" if store.superseded(tables=[name]) else "expired"
        return "current" if version == current_versions[name] else "unpublished"

    with store.commit() as commit:
        commit.replace(TAGS, site.tags, ["mid", "uid"])
        versions[TAGS, 2] = commit.preview(TAGS)
        current_versions = {
            name: 1 + len(store.superseded(tables=[name])) for name, _ in versions
        }
        rows_before = count_rows_on_disk()
        store.expire(before=cutoff)
        report = [
            (*key, get_status(*key), *counts)
            for key, *counts in zip(versions, rows_before, count_rows_on_disk())
        ]
    schema = "table_name string, version int, status string, rows_before long, rows_after long"
    return spark.createDataFrame(report, schema)


def external_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish from external JSON sources to JSON targets and return each movie's rating count, average and tags."""
    site = Site.at(spark, data_dir)
    folder = scratch_folder(spark, "outside").path
    table_names = external.SOURCES + external.TARGETS
    tables = {
        name: ExternalTable("json", {"path": f"{folder}/{name}"})
        for name in table_names
    }
    exports = [
        partial(tables[name].write, df)
        for name, df in ((MOVIES, site.movies), (TAGS, site.tags))
    ]
    run_concurrently(
        spark, [*exports, partial(site.rating_docs.write.text, f"{folder}/{RATINGS}")]
    )
    external.publish_externally(spark, tables, site.terms)

    documents = (
        tables[DOCUMENTS]
        .read(spark, record(mid=LONG, tags=TEXT))
        .withColumn("has_document", lit(True))
    )
    counts = tables[COUNTS].read(spark, record(mid=LONG, cnt=LONG))
    statistics = counts.join(
        tables[AVERAGES].read(spark, record(mid=LONG, avg=DOUBLE)), "mid"
    )
    published = statistics.join(documents, "mid", "full").fillna(
        {"cnt": 0, "has_document": False}
    )
    return published.select("mid", "cnt", "avg", "has_document", "tags")
