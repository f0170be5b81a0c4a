"""Test the batch jobs from raw files to published tables, including failure recovery and idempotency."""

from pathlib import Path

import pytest

from reeltally import schemas
from reeltally.plans import incremental, load, refresh
from reeltally.plans.documents import DOCUMENTS, rebuild_documents, refresh_documents
from reeltally.plans.statistics import (
    AVERAGES,
    COUNTS,
    GENRE_LISTS,
    MONTHLY_COUNTS,
    publish_statistics,
)
from reeltally.plans.upserts import lookup_activity, upsert_documents
from reeltally.sources.store import Store
from tests.small_site import write_deliveries
from tests.support import collect_sorted_rows, table

JANUARY = 0
FEBRUARY = 31 * 86_400
MARCH = 59 * 86_400


@pytest.fixture
def paths(tmp_path):
    return write_deliveries(tmp_path)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("refreshed")
    store = Store(spark, str(directory / "store"), lookup_buckets=2)
    refresh.full_refresh(store, write_deliveries(directory), "first")
    return store


def test_statistics_include_repeat_ratings_and_unknown_movies(refreshed):
    assert collect_sorted_rows(refreshed.read(COUNTS)) == [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 1),
        (9, 1),
    ]
    assert collect_sorted_rows(refreshed.read(AVERAGES)) == [
        (1, 4.5),
        (2, 4.5),
        (3, 5.0),
        (4, 2.0),
        (9, 3.0),
    ]
    assert collect_sorted_rows(refreshed.read(MONTHLY_COUNTS).where("mid < 3")) == [
        (1, 1, 200912),
        (1, 1, 201001),
        (2, 2, 201001),
    ]
    table_names = (COUNTS, MONTHLY_COUNTS, AVERAGES, GENRE_LISTS)
    assert [refreshed.table(name).schema.simpleString() for name in table_names] == [
        "struct<mid:bigint,cnt:bigint>",
        "struct<mid:bigint,count:bigint,yearmonth:int>",
        "struct<mid:bigint,avg:double>",
        "struct<genres:string,recs:array<struct<rid:bigint,score:double>>>",
    ]


def test_genre_lists_match_by_substring_and_break_ties_by_lowest_id(refreshed):
    assert dict(refreshed.read(GENRE_LISTS).collect()) == {
        "Action": [(3, 5.0), (1, 4.5), (2, 4.5)],
        "Crime": [(1, 4.5)],
        "Music": [(2, 4.5)],
        "Science": [(3, 5.0)],
        "Tv": [(3, 5.0)],
    }


def test_time_zone_top_k_and_genre_terms_are_configurable(spark, store, paths):
    load.load_files(store, paths)
    store.publish(
        "genre_terms",
        table(spark, schemas.GENRE_TERM, [("action",), ("Crimes",), ("%",)]),
    )
    publish_statistics(store, time_zone="Asia/Shanghai", k=2)
    assert dict(store.read(GENRE_LISTS).collect()) == {"action": [(3, 5.0), (1, 4.5)]}
    assert collect_sorted_rows(store.read(MONTHLY_COUNTS).where("mid = 1")) == [
        (1, 2, 201001)
    ]


def test_documents_contain_sorted_distinct_tags(refreshed):
    tags = dict(refreshed.read(DOCUMENTS).select("mid", "tags").collect())
    assert tags == {1: "Classic|heist", 2: "so 'long'", 3: None, 4: None, 5: None}


def test_loaded_tables_support_lookups_by_movie_and_user(refreshed):
    assert refreshed.lookup("movies", "mid", [1]).first().descr == "a heist"
    assert collect_sorted_rows(
        lookup_activity(refreshed, "mid", [9]).select("table_name", "uid")
    ) == [("rating", 3), ("tag", 3)]
    assert lookup_activity(refreshed, "uid", [2]).count() == 3


def test_load_applies_bad_line_policy(store, paths):
    rating_paths = {"rating": paths["rating"]}
    # The second line is deliberately corrupt.
    Path(paths["rating"], "second.csv").write_text("8,8,1,1\n8,8,four,1\n")

    load.load_files(store, rating_paths, load.OnBadLine.SKIP_FILE)
    assert store.read("ratings").count() == 7
    assert collect_sorted_rows(store.read("ratings_files")) == [
        ("first.csv", 7, 0, None),
        ("second.csv", 2, 1, "8,8,four,1"),
    ]

    with pytest.raises(load.BadLineError, match="second.csv: score: '8,8,four,1'"):
        load.load_files(store, paths, load.OnBadLine.FAIL)
    assert (store.read("ratings").count(), "movies" in store) == (7, False)

    load.load_files(store, rating_paths)
    assert store.read("ratings").count() == 8
    assert collect_sorted_rows(store.read("ratings_rejected")) == [
        ("second.csv", "8,8,four,1", "score")
    ]


def test_missing_column_fails_statistics_and_preserves_previous_output(
    refreshed, store
):
    publish_statistics(refreshed, store)
    store.publish("movies", refreshed.read("movies"))
    store.publish("ratings", refreshed.read("ratings").drop("score"))
    with pytest.raises(schemas.SchemaError):
        publish_statistics(store)
    assert collect_sorted_rows(store.read(AVERAGES)) == collect_sorted_rows(
        refreshed.read(AVERAGES)
    )


def test_refresh_resumes_after_crash_and_skips_completed_stages(
    store, paths, monkeypatch
):
    def crash(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "write_statistics", crash)
        refresh.full_refresh(store, paths, "monday")
    loaded_files = store.read("ratings").inputFiles()
    assert refresh.full_refresh(store, paths, "monday") == ["statistics", "documents"]
    assert refresh.full_refresh(store, paths, "monday") == []
    assert store.read("ratings").inputFiles() == loaded_files
    assert refresh.full_refresh(store, paths, "tuesday", until="load") == ["load"]


def test_refresh_writes_only_documents_with_new_tags(spark, refreshed, store):
    rebuild_documents(refreshed, store)
    initial_files = set(store.read(DOCUMENTS).inputFiles())
    new_tags = table(
        spark,
        "mid long, tag string",
        [(1, "Classic|heist"), (2, "so 'long'"), (3, ""), (4, None), (9, "x")],
    )
    expected_changes = [
        (1, "Classic|heist", "Classic|Classic|heist|heist", 1),
        (3, None, "", 1),
    ]
    assert collect_sorted_rows(refresh_documents(store, new_tags)) == expected_changes
    assert refresh_documents(store, new_tags).isEmpty()
    documents = store.read(DOCUMENTS)
    assert [tags for _, tags in collect_sorted_rows(documents.select("mid", "tags"))][
        1:
    ] == ["so 'long'", "", None, None]
    assert initial_files < set(documents.inputFiles())

    rebuild_documents(refreshed, store)
    assert collect_sorted_rows(store.read(DOCUMENTS)) == collect_sorted_rows(
        refreshed.read(DOCUMENTS)
    )


def test_upsert_replaces_whole_documents_and_is_idempotent(spark, store):
    upsert_documents(
        store,
        "people",
        table(spark, schemas.PERSON, [(1, "a", "x"), (2, "b", "y")]),
        "id",
    )
    updates = [
        (9, 2, None, "z"),
        (3, 2, "stale", "y"),
        (4, 3, "c", None),
        (5, None, "nobody", None),
    ]
    batch = table(spark, "seq long, id long, name string, address string", updates)
    for _ in range(2):
        upsert_documents(store, "people", batch, "id", ["seq"])
        assert collect_sorted_rows(store.read("people")) == [
            (1, "a", "x"),
            (2, None, "z"),
            (3, "c", None),
        ]
        assert collect_sorted_rows(store.read("people_rejected").select("doc")) == [
            ('{"seq":5,"name":"nobody"}',)
        ]


def test_identical_rejected_rows_are_quarantined_once_per_batch(spark, store):
    invalid_row = (None, "nobody", None)
    for valid_id in (1, 2):
        upsert_documents(
            store,
            "people",
            table(spark, schemas.PERSON, [invalid_row, (valid_id, "a", "x")]),
            "id",
        )
    for batch_id in ("monday", "tuesday", "monday"):
        upsert_documents(
            store,
            "people",
            table(spark, schemas.PERSON, [invalid_row]),
            "id",
            batch_id=batch_id,
        )
    assert (
        store.read("people_rejected").count()
        == store.read("people_rejected").distinct().count()
        == 4
    )


def test_backfill_rewrites_only_affected_months_and_is_idempotent(spark, store):
    history = table(
        spark,
        "mid long, ts long",
        [(1, JANUARY), (1, FEBRUARY), (2, FEBRUARY), (1, None)],
    )
    batch = table(spark, "mid long, ts long", [(1, FEBRUARY), (1, MARCH), (3, None)])
    with store.commit() as commit:
        incremental.start_monthly_counts(commit, history)
    initial_files = set(store.read(incremental.COUNTS_BY_MONTH).inputFiles())
    assert [
        incremental.backfill_monthly_counts(store, batch, "week 1") for _ in range(2)
    ] == [True, False]
    counts = store.read(incremental.COUNTS_BY_MONTH)
    assert set(collect_sorted_rows(counts.drop("rewritten"))) == {
        (1, 1, 197001),
        (1, 2, 197002),
        (2, 1, 197002),
        (1, 1, 197003),
        (1, 1, None),
        (3, 1, None),
    }
    assert [
        Path(file).parent.name for file in initial_files & set(counts.inputFiles())
    ] == ["section=197001"]


@pytest.mark.parametrize("order", ["abab", "bba"])
def test_current_votes_merge_is_order_independent_and_idempotent(spark, store, order):
    batches = {
        "a": [(1, 1, 2.0, 20), (1, 1, None, 99), (2, 1, 1.0, None)],
        "b": [(1, 1, 5.0, 10), (1, 1, 3.0, 20)],
    }
    for batch_id in order:
        incremental.merge_into_current_votes(
            store, table(spark, schemas.RATING, batches[batch_id]), batch_id
        )
    assert collect_sorted_rows(store.read(incremental.CURRENT_VOTES)) == [
        (1, 1, 3.0, 20, 3),
        (2, 1, 1.0, None, 1),
    ]
