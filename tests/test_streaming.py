"""Test streaming jobs against restarts, crashes, and late or out-of-order data."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reeltally import schemas
from reeltally.operators.ranking import list_rows
from reeltally.plans import incremental
from reeltally.plans.documents import DOCUMENTS, write_documents
from reeltally.plans.statistics import GENRE_LISTS
from reeltally.sources.files import Files
from reeltally.streaming import activity, ingest, statistics
from reeltally.streaming.runner import read_feed, replay
from tests.support import collect_sorted_rows, table

CHANGE_FEED_SCHEMA = schemas.change_schema(schemas.RATING)
DAY = 86_400
FEBRUARY_START = 31 * DAY


def waves(spark, schema, *batches):
    return [table(spark, schema, rows) for rows in batches]


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, monkeypatch):
    """Return a helper that runs a streaming job and fails its micro-batch just before or after the store commit."""
    original_create_text = Files.create_text

    def failing_create_text(*args):
        if request.param == "after publishing":
            original_create_text(*args)
        raise OSError("lost the machine")

    def run_with_crash(start_query):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="lost the machine"
        ):
            patched.setattr(Files, "create_text", failing_create_text)
            start_query().awaitTermination()

    return run_with_crash


def test_lines_are_ingested_exactly_once_after_crash(store, tmp_path, crash):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    start_query = partial(ingest.load_stream, store, str(input_dir))
    # The last line is deliberately corrupt.
    (input_dir / "a.csv").write_text("1,2,3,4\n1,2,3,4\n1;2\n")
    crash(start_query)
    (input_dir / "b.csv").write_text("5,6,.5,8\n")
    start_query().awaitTermination()
    assert collect_sorted_rows(store.read("ratings")) == [
        ("a.csv", 1, 2, 3.0, 4)
    ] * 2 + [("b.csv", 5, 6, 0.5, 8)]
    assert collect_sorted_rows(store.read("ratings_rejected")) == [
        ("a.csv", "1;2", "short")
    ]
    assert store.lookup("ratings", "uid", [1, 5]).count() == 3


def test_ratings_redelivered_after_crash_are_deduplicated(
    spark, store, tmp_path, crash
):
    input_dir = str(tmp_path / "inbox")
    ratings = [(1, 7, 4.0, 10), (2, 7, float("nan"), None), (3, 7, 0.0, 5)]

    def start_query():
        return statistics.movie_statistics_stream(
            store, read_feed(spark, input_dir, schemas.RATING)
        )

    table(spark, schemas.RATING, ratings).write.parquet(input_dir)
    crash(start_query)
    table(
        spark, schemas.RATING, [*ratings, (3, 7, -0.0, 5), (4, 7, 5.0, 1)]
    ).write.parquet(input_dir, mode="append")
    original_conf = spark.conf.getAll
    (query := start_query()).awaitTermination()
    assert collect_sorted_rows(store.read(statistics.LIVE_STATISTICS)) == [
        (7, 4, 3.0, 10)
    ]
    assert all(
        "rocksdbGetCount" in operator.customMetrics
        for operator in query.lastProgress.stateOperators
    )
    assert (
        any(Path(store.location).rglob("*.changelog"))
        and spark.conf.getAll == original_conf
    )


def test_monthly_window_closes_only_for_subsequent_batches(spark, store):
    before_cutoff_ts = FEBRUARY_START + DAY - 1
    cutoff_ts = FEBRUARY_START + DAY
    batches = [
        [(1, 7, before_cutoff_ts), (2, 7, 1), (2, 7, cutoff_ts)],
        [(2, 7, 2), (3, 7, 3)],
        [(4, 7, 4), (4, 7, None)],
    ]
    replay(
        partial(statistics.monthly_counts_stream, store),
        waves(spark, "batch_no int, mid long, ts int", *batches),
    )
    assert collect_sorted_rows(store.read(statistics.LIVE_MONTHLY_COUNTS)) == [
        (7, 197001, 2, 2),
        (7, 197002, 2, 0),
    ]
    assert collect_sorted_rows(store.read(statistics.LATE_RATINGS).select("ts")) == [
        (3,),
        (4,),
    ]


def test_movie_can_leave_and_reenter_genre_list(spark, store):
    members_df = table(spark, "genre string, mid long", [("Drama", 1), ("Drama", 2)])
    history_df, *batches = waves(
        spark, "mid long, score double", [(1, 5.0), (2, 4.0)], [(1, 1.0)], [(2, 1.0)]
    )
    top_lists = []

    def start_query(stream_df):
        top_lists.append(store.read(GENRE_LISTS).first().recs)
        return statistics.genre_lists_stream(store, stream_df, k=1)

    statistics.start_genre_lists(store, members_df, history_df, k=1)
    replay(start_query, batches)
    assert [*top_lists, store.read(GENRE_LISTS).first().recs] == [
        [(1, 5.0)],
        [(2, 4.0)],
        [(1, 3.0)],
    ]


def test_init_genre_lists_preserves_incrementally_merged_totals(spark, store):
    history_df = table(spark, "mid long, score double", [(1, 5.0)])
    with store.commit() as commit:
        incremental.start_totals(commit, history_df)
    incremental.merge_into_totals(store, history_df.union(history_df), "week 1")
    statistics.start_genre_lists(
        store, table(spark, "genre string, mid long", [("Drama", 1)]), history_df
    )
    assert not incremental.merge_into_totals(
        store, history_df.union(history_df), "week 1"
    )
    assert store.read(incremental.MOVIE_TOTALS).first().cnt == 3


def test_late_ratings_merge_and_extend_sessions(spark, store):
    batches = [
        [(1, 7, 0), (1, 8, 3600), (1, 7, 5401), (2, 7, 1800)],
        [(1, 7, 1800)],
        [(1, 9, -1800), (1, 9, None)],
    ]
    replay(
        partial(activity.sessions_stream, store),
        waves(spark, "uid long, mid long, ts int", *batches),
    )
    expected = [(1, -1800, 3600, 4, 3), (1, 5401, 5401, 1, 1), (2, 1800, 1800, 1, 1)]
    assert collect_sorted_rows(store.read(activity.SESSIONS)) == expected


def test_late_rating_is_ranked_by_event_time(spark, store):
    first_batch = [(1, 1, 1, 7, 1.0, 10), (2, 1, 1, 8, 2.0, 30), (3, 1, 1, 9, 3.0, 50)]
    second_batch = [(4, 2, 1, 7, None, 40), (5, 2, 1, 9, 5.0, 20)]
    replay(
        partial(activity.recent_ratings_stream, store, k=2),
        waves(spark, CHANGE_FEED_SCHEMA, first_batch, second_batch),
    )
    recent_ratings_df = list_rows(store.read(activity.RECENT_RATINGS), "movies")
    assert collect_sorted_rows(recent_ratings_df) == [
        (1, 1, 9, 3.0, 50, 3),
        (1, 2, 7, None, 40, 4),
    ]


def test_tag_is_retained_until_movie_arrives_and_stale_update_is_ignored(spark, store):
    def make_movie_update(batch_no, mid, name):
        return (1, batch_no, mid, name, *[None] * 8)

    with store.commit() as commit:
        write_documents(
            commit, table(spark, schemas.MOVIE, []), table(spark, schemas.TAG, [])
        )
    tag_batches = waves(
        spark, "mid long, tag string", [(7, "early"), (8, "orphan")], [], [(7, "after")]
    )
    update_batches = waves(
        spark,
        schemas.change_schema(schemas.MOVIE),
        [make_movie_update(1, None, "no id")],
        [make_movie_update(3, 7, "new")],
        [make_movie_update(2, 7, "old")],
    )
    replay(partial(ingest.search_documents_stream, store), tag_batches, update_batches)
    assert collect_sorted_rows(store.read(DOCUMENTS).select("mid", "name", "tags")) == [
        (7, "new", "after|early")
    ]
    assert store.read("search_documents_rejected").count() == 1
