"""Incrementally merge new ratings into published tables, without rescanning historical ratings.

Merging a batch twice would double-count it, so each merge records the batch id in the same commit and skips
ids that were already processed. The merge functions return whether the batch was applied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from reeltally.analytics.statistics import merge_totals, monthly_counts, movie_totals
from reeltally.functions.scores import is_finite
from reeltally.sources.store import Commit, Store
from reeltally.workspace import materialize

MOVIE_TOTALS = "movie_totals"
COUNTS_BY_MONTH = "counts_by_month"
CURRENT_VOTES = "current_votes"

BatchId = int | str


def batch_log(table: str) -> str:
    """Return the name of the log of batches merged into ``table`` since it was initialized."""
    return f"batches/{table}"


def merge_with_stored(
    store: Store,
    table: str,
    delta: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge_fn`` to the union of ``delta`` and the stored rows with matching keys, and return the result."""
    return merge_fn(store.read_matching(table, delta, key).unionByName(delta))


def start_totals(commit: Commit, ratings: DataFrame, table: str = MOVIE_TOTALS) -> None:
    """Initialize each movie's totals from historical ratings. ``added`` counts the rows merged in later."""
    commit.replace(
        table,
        movie_totals(ratings).withColumn("added", lit(0).cast("long")),
        lookup_by=["mid"],
    )
    commit.mark(batch_log(table), None)


def changed_totals(
    store: Store, batch: DataFrame, table: str = MOVIE_TOTALS
) -> DataFrame:
    """Return the updated totals for the movies rated in ``batch``."""
    delta = movie_totals(batch).withColumn("added", col("cnt"))
    return merge_with_stored(store, table, delta, ["mid"], merge_totals)


def merge_into_totals(store: Store, batch: DataFrame, batch_id: BatchId) -> bool:
    """Merge a batch of ratings into the published counts and averages."""

    def write(commit: Commit) -> None:
        commit.upsert(
            MOVIE_TOTALS, changed_totals(store, batch), ["mid"], lookup_by=["mid"]
        )

    return store.commit_once(batch_log(MOVIE_TOTALS), batch_id, write)


def start_monthly_counts(commit: Commit, ratings: DataFrame) -> None:
    """Initialize the historical monthly counts, partitioned by month. ``rewritten`` flags months backfilled later."""
    counts = monthly_counts(ratings).withColumn("rewritten", lit(False))
    commit.replace_sections(COUNTS_BY_MONTH, counts, "yearmonth", keep_others=False)
    commit.mark(batch_log(COUNTS_BY_MONTH), None)


def backfill_monthly_counts(store: Store, batch: DataFrame, batch_id: BatchId) -> bool:
    """Merge new and late-arriving ratings into the monthly counts. Only affected partitions are read or written."""

    def write(commit: Commit) -> None:
        delta = materialize(monthly_counts(batch))
        months = [
            row.yearmonth for row in delta.select("yearmonth").distinct().collect()
        ]
        counts = (
            store.read_sections(COUNTS_BY_MONTH, months)
            .select(delta.columns)
            .unionByName(delta)
            .groupBy("mid", "yearmonth")
            .agg(F.sum("count").alias("count"), lit(True).alias("rewritten"))
        )
        commit.replace_sections(COUNTS_BY_MONTH, counts, "yearmonth")

    return store.commit_once(batch_log(COUNTS_BY_MONTH), batch_id, write)


def start_current_votes(commit: Commit, ratings: DataFrame) -> None:
    """Publish each user's current vote for each movie, and the number of ``votes`` they cast for it."""
    commit.replace(CURRENT_VOTES, _latest_votes(_votes(ratings)), lookup_by=["uid"])
    commit.mark(batch_log(CURRENT_VOTES), None)


def merge_into_current_votes(store: Store, batch: DataFrame, batch_id: BatchId) -> bool:
    """Merge a batch of votes. A late-arriving vote never replaces a newer one, so batches may arrive out of order."""
    key = ["uid", "mid"]

    def write(commit: Commit) -> None:
        merged = merge_with_stored(
            store, CURRENT_VOTES, _latest_votes(_votes(batch)), key, _latest_votes
        )
        commit.upsert(CURRENT_VOTES, merged, key, lookup_by=["uid"])

    return store.commit_once(batch_log(CURRENT_VOTES), batch_id, write)


def _votes(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_finite()).select(
        "uid", "mid", "score", "ts", lit(1).alias("votes")
    )


def _latest_votes(votes: DataFrame) -> DataFrame:
    """Return the latest vote per user and movie. Null timestamps sort oldest, and ties go to the higher score."""
    return (
        votes.groupBy("uid", "mid")
        .agg(
            F.max(struct("ts", "score")).alias("latest"), F.sum("votes").alias("votes")
        )
        .select("uid", "mid", "latest.score", "latest.ts", "votes")
    )
