"""Streaming jobs that maintain per-movie statistics and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnan,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally.analytics.genres import genre_top_lists
from reeltally.analytics.statistics import filter_dated_ratings
from reeltally.functions.periods import SECONDS_PER_DAY, year_month
from reeltally.functions.scores import finite_score
from reeltally.operators.ranking import list_rows, collect_ordered_list, top_k
from reeltally.plans.incremental import changed_totals, merge_with_stored, start_totals
from reeltally.plans.statistics import GENRE_LISTS
from reeltally.sources.store import Commit, Store
from reeltally.streaming.runner import publish_stream
from reeltally.workspace import materialize

LIVE_STATISTICS = "live_movie_statistics"
LIVE_MONTHLY_COUNTS = "live_monthly_counts"
LATE_RATINGS = "late_ratings"
GENRE_MEMBERS = "genre_members"
# Streaming totals are stored separately from batch merge totals so that neither overwrites the other.
GENRE_TOTALS = "genre_list_totals"
TRENDING_LISTS = "trending_lists"


def movie_statistics_stream(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each movie's ``cnt``, ``avg`` and ``last_ts`` from deduplicated ratings.

    Duplicates can arrive arbitrarily late, so there is no watermark and every rating is kept in state. The state
    is partitioned by all rating columns rather than by movie, and is stored on disk in RocksDB.
    """
    # State keys are compared as bytes, so normalize NaN and signed zero to canonical bit patterns.
    score = (
        when(isnan("score"), float("nan"))
        .when(col("score") == 0, 0.0)
        .otherwise(col("score"))
    )
    statistics_df = (
        feed.select("uid", "mid", score.alias("score"), "ts")
        .dropDuplicates()
        .groupBy("mid")
        .agg(
            count("*").alias("cnt"),
            avg(finite_score()).alias("avg"),
            F.max("ts").alias("last_ts"),
        )
    )

    def write_batch(commit: Commit, updates_df: DataFrame) -> None:
        commit.upsert(LIVE_STATISTICS, updates_df, ["mid"])

    return publish_stream(
        statistics_df, store, LIVE_STATISTICS, write_batch, every, "update"
    )


def monthly_counts_stream(
    store: Store,
    feed: DataFrame,
    grace_seconds: int = SECONDS_PER_DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Count ratings per movie and month, tracking late-arriving ratings separately.

    A rating is late if an earlier source batch has an event time at least ``grace_seconds`` past the end of its
    month. The watermark is tracked manually because Spark's would drop late rows, which must be written to
    ``late_ratings`` and counted in ``late``. Source batches must arrive in ``batch_no`` order.
    """
    key_cols = ["mid", "yearmonth"]
    event_time_key = f"newest_ts/{LIVE_MONTHLY_COUNTS}"

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(key_cols).agg(
            F.sum("count").alias("count"), F.sum("late").alias("late")
        )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        max_ts_by_batch = dict(store.mark(event_time_key, []))
        for batch_no, ts in batch_df.groupBy("batch_no").agg(F.max("ts")).collect():
            max_ts_by_batch[batch_no] = max(ts, max_ts_by_batch.get(batch_no, ts))
        running_max = _running_maximum(max_ts_by_batch)
        is_late = coalesce(
            col("yearmonth")
            < year_month(_previous_max_event_time(running_max) - grace_seconds),
            lit(False),
        )
        partial_df = batch_df.groupBy(key_cols).agg(
            count_if(~is_late).alias("count"), count_if(is_late).alias("late")
        )
        counts_df = merge_with_stored(
            store, LIVE_MONTHLY_COUNTS, partial_df, key_cols, aggregate_counts
        )
        commit.upsert(LIVE_MONTHLY_COUNTS, counts_df, key_cols, lookup_by=["yearmonth"])
        commit.append(LATE_RATINGS, batch_df.where(is_late))
        # The last source batch may continue in the next micro-batch, so also keep the preceding max event time.
        commit.mark(event_time_key, running_max[-2:])

    return publish_stream(
        filter_dated_ratings(feed), store, LIVE_MONTHLY_COUNTS, write_batch, every
    )


def start_genre_lists(
    store: Store, members_df: DataFrame, ratings_df: DataFrame, k: int = 10
) -> None:
    """Initialize the genre lists, totals and genre members for ``genre_lists_stream`` from historical data."""
    with store.commit() as commit:
        start_totals(commit, ratings_df, GENRE_TOTALS)
        commit.replace(GENRE_MEMBERS, members_df)
    store.publish(
        GENRE_LISTS,
        genre_top_lists(store.read(GENRE_MEMBERS), store.read(GENRE_TOTALS), k),
    )


def genre_lists_stream(
    store: Store, feed: DataFrame, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Merge new ratings into the stored totals and republish the genre lists.

    A drop in one average can promote any other movie, so each micro-batch recomputes the lists from all totals.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        updates_df = materialize(changed_totals(store, batch_df, GENRE_TOTALS))
        totals_df = (
            store.read(GENRE_TOTALS)
            .join(updates_df, "mid", "left_anti")
            .unionByName(updates_df)
        )
        commit.upsert(GENRE_TOTALS, updates_df, ["mid"])
        commit.replace(
            GENRE_LISTS, genre_top_lists(store.read(GENRE_MEMBERS), totals_df, k)
        )

    return publish_stream(
        feed.select("mid", "score"), store, GENRE_LISTS, write_batch, every
    )


def trending_stream(
    store: Store,
    feed: DataFrame,
    length: int = SECONDS_PER_DAY,
    slide: int = SECONDS_PER_DAY // 4,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` ``movies`` by rating count per sliding window (``length`` and ``slide`` in seconds).

    Counts never decrease, so a window's top ``k`` can be computed from its previous list and the updated counts.
    """
    window = F.window(timestamp_seconds("ts"), f"{length} seconds", f"{slide} seconds")
    counts_df = (
        filter_dated_ratings(feed)
        .select(window, "mid")
        .groupBy(unix_seconds("window.start").alias("window_start"), "mid")
        .agg(count("*").alias("cnt"))
    )

    def write_batch(commit: Commit, updates_df: DataFrame) -> None:
        if TRENDING_LISTS in store:
            stored_df = list_rows(
                store.read_matching(TRENDING_LISTS, updates_df, ["window_start"]),
                "movies",
            ).drop("pos")
            updates_df = (
                stored_df.unionByName(updates_df)
                .groupBy("window_start", "mid")
                .agg(F.max("cnt").alias("cnt"))
            )
        top_movies_df = top_k(updates_df, ["window_start"], [desc("cnt"), "mid"], k)
        lists_df = top_movies_df.groupBy("window_start").agg(
            collect_ordered_list("mid", "cnt").alias("movies")
        )
        commit.upsert(TRENDING_LISTS, lists_df, ["window_start"])

    return publish_stream(
        counts_df, store, TRENDING_LISTS, write_batch, every, "update"
    )


def _running_maximum(max_ts_by_batch: dict[int, int]) -> list[tuple[int, int]]:
    """Return ``(batch_no, cumulative max event time)`` pairs in batch order."""
    running_max = []
    for batch_no, ts in sorted(max_ts_by_batch.items()):
        running_max.append(
            (batch_no, max(ts, running_max[-1][1]) if running_max else ts)
        )
    return running_max


def _previous_max_event_time(running_max: list[tuple[int, int]]) -> Column:
    """Return the max event time of the source batches before each row's batch, or null for the first batch."""
    candidates = [
        when(col("batch_no") > batch_no, ts) for batch_no, ts in reversed(running_max)
    ]
    return coalesce(*candidates, lit(None)).cast("long")
