"""Streaming jobs that track per-user activity.

State is kept in store tables and merged using joins and aggregations. A per-user stateful function would send
all of a bot account's ratings through one task; map-side aggregation reduces them first to limit that skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lag,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.periods import SECONDS_PER_DAY
from reeltally.operators.joins import Lookup
from reeltally.operators.ranking import list_rows, collect_ordered_list, top_k
from reeltally.sources.store import Commit, Store
from reeltally.streaming.runner import publish_stream
from reeltally.workspace import materialize

RECENT_RATINGS = "recent_ratings"
SESSIONS = "rating_sessions"
SESSION_ACTIVITY = "rating_session_activity"


def recent_ratings_stream(
    store: Store, feed: DataFrame, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's ``k`` most recently rated ``movies``, ordered by descending ``ts``, then ``seq``.

    An evicted movie can only re-enter a list with a newer rating, so the lists are the only state required.
    """
    fields = ["mid", "score", "ts", "seq"]
    newest_first = [desc("ts"), desc("seq")]

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        if RECENT_RATINGS in store:
            recent_df = store.read_matching(RECENT_RATINGS, batch_df, ["uid"])
            batch_df = batch_df.unionByName(list_rows(recent_df, "movies").drop("pos"))
        deduped_df = top_k(batch_df, ["uid", "mid"], newest_first, 1).drop("pos")
        recent_df = (
            top_k(deduped_df, ["uid"], newest_first, k)
            .groupBy("uid")
            .agg(collect_ordered_list(*fields).alias("movies"))
        )
        commit.upsert(RECENT_RATINGS, recent_df, ["uid"], lookup_by=["uid"])

    timestamped_df = feed.where(col("ts").isNotNull()).select("uid", *fields)
    return publish_stream(timestamped_df, store, RECENT_RATINGS, write_batch, every)


def sessions_stream(
    store: Store, feed: DataFrame, gap: int = 1800, every: str | None = None
) -> StreamingQuery:
    """Sessionize each user's ratings, ending a session after more than ``gap`` seconds of inactivity.

    Late ratings are never dropped and may merge two sessions. Spark's session windows support this only by
    emitting every session on every trigger; this job recomputes only the sessions adjacent to new ratings,
    using the stored activity for the days they cover.
    """
    day = floor(col("slot") * gap / SECONDS_PER_DAY)

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        new_activity = batch_df.groupBy(
            "uid", floor(col("ts") / gap).alias("slot"), "mid"
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("ratings"),
        )
        new_activity = materialize(new_activity.withColumn("day", day))
        commit.append(SESSION_ACTIVITY, new_activity, lookup_by=["day"])
        if SESSIONS not in store:
            commit.upsert(
                SESSIONS,
                _sessions(new_activity, gap),
                ["uid", "start_ts"],
                lookup_by=["uid"],
            )
            return
        affected = materialize(
            _adjacent_sessions(
                store.read_matching(SESSIONS, new_activity, ["uid"]), new_activity, gap
            )
        )
        affected_slots = _explode_time_slots(affected, gap, margin=0).withColumn(
            "day", day
        )
        stored_activity = store.read_matching(
            SESSION_ACTIVITY, affected_slots, ["day", "uid", "slot"]
        )
        sessions = materialize(
            _sessions(stored_activity.unionByName(new_activity), gap)
        )
        obsolete_sessions = affected.join(sessions, ["uid", "start_ts"], "left_anti")
        commit.upsert(
            SESSIONS, sessions, ["uid", "start_ts"], removed=obsolete_sessions
        )

    return publish_stream(
        feed.where(col("ts").isNotNull()).select("uid", "mid", "ts"),
        store,
        SESSIONS,
        write_batch,
        every,
    )


def _explode_time_slots(intervals: DataFrame, gap: int, margin: int) -> DataFrame:
    """Explode each interval, padded by ``margin`` seconds on both sides, into one row per time ``slot``."""
    start_ts = col("start_ts").cast("long") - margin
    end_ts = col("end_ts").cast("long") + margin
    return intervals.withColumn(
        "slot", explode(sequence(floor(start_ts / gap), floor(end_ts / gap)))
    )


def _adjacent_sessions(sessions: DataFrame, activity: DataFrame, gap: int) -> DataFrame:
    """Return the sessions whose user has new activity in an overlapping or adjacent time slot."""
    return (
        _explode_time_slots(sessions, gap, margin=gap)
        .join(activity, ["uid", "slot"], "left_semi")
        .drop("slot")
        .distinct()
    )


def _sessions(activity: DataFrame, gap: int) -> DataFrame:
    """Build sessions from ratings pre-aggregated by user, movie and ``gap``-second time slot.

    Ratings in the same slot always share a session, so the per-user window runs over slots instead of ratings.
    The slot count is bounded by the time range, no matter how active the account is.
    """
    user_window = Window.partitionBy("uid").orderBy("slot")
    idle_seconds = col("start_ts").cast("long") - lag("end_ts").over(user_window)
    session_lookup = Lookup.of(
        activity.groupBy("uid", "slot")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
        .select(
            "uid",
            "slot",
            count_if(idle_seconds > gap).over(user_window).alias("session"),
        )
    )
    return (
        session_lookup.join(activity, ["uid", "slot"])
        .groupBy("uid", "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("ratings").alias("ratings"),
            count_distinct("mid").alias("movies"),
        )
        .drop("session")
    )
