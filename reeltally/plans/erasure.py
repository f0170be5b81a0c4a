"""Erase closed accounts from a store and from all tables derived from their data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reeltally.analytics.genres import genre_members
from reeltally.operators.joins import Lookup, build_key_exclusion_filter
from reeltally.plans.documents import DOCUMENT_TAGS, DOCUMENTS, write_documents
from reeltally.plans.incremental import BatchId, batch_log
from reeltally.plans.load import quarantine_table_name
from reeltally.plans.statistics import (
    AVERAGES,
    COUNTS,
    GENRE_LISTS,
    MONTHLY_COUNTS,
    statistics_tables,
)
from reeltally.plans.upserts import get_missing_id_rows
from reeltally.sources.site import CLOSURES, PEOPLE, RATINGS, TAGS, Site
from reeltally.sources.store import Commit, Store

USER_COLUMNS = {RATINGS: "uid", TAGS: "uid", PEOPLE: "id"}
DERIVED_TABLES = (
    COUNTS,
    MONTHLY_COUNTS,
    AVERAGES,
    GENRE_LISTS,
    DOCUMENTS,
    DOCUMENT_TAGS,
)


def erase_accounts(
    store: Store,
    closures: DataFrame,
    batch_id: BatchId,
    time_zone: str = "UTC",
    k: int = 10,
) -> list[str]:
    """Hard-delete the ratings, tags and user document of each ``uid`` in ``closures``, and recompute derived tables.

    A soft delete would leave the rows on disk, so each affected table is rewritten along with its lookup copies, and
    its downstream tables are recomputed from the new files in the same commit. The replaced directories are then
    expired. Returns those written by an earlier run: they may contain erased rows until their owner deletes them.

    Closures without a ``uid`` are quarantined. Replaying a batch only completes its expiry step.
    """

    def write(commit: Commit) -> None:
        site = Site(store)
        closed_uids = Lookup.of(closures.select("uid").dropna().distinct())
        affected_tables = []
        commit.append(
            quarantine_table_name(CLOSURES),
            get_missing_id_rows(closures, "uid", lit(batch_id)),
        )
        for name, column in USER_COLUMNS.items():
            accounts = closed_uids.select(col("uid").alias(column))
            if (
                name in store
                and not store.read_matching(name, accounts.rows, [column]).isEmpty()
            ):
                commit.retain(name, build_key_exclusion_filter(accounts))
                affected_tables.append(name)
        if RATINGS in affected_tables and COUNTS in store:
            members = genre_members(site.movies, site.terms)
            for name, df in statistics_tables(
                commit.preview(RATINGS), members, time_zone, k
            ).items():
                commit.replace(name, df)
        if TAGS in affected_tables and DOCUMENTS in store:
            write_documents(
                commit, store.read(DOCUMENTS).drop("tags"), commit.preview(TAGS)
            )

    store.commit_once(batch_log(CLOSURES), batch_id, write)
    return store.expire(tables=[*USER_COLUMNS, *DERIVED_TABLES])
