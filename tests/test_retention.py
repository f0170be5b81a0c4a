"""Test on-disk state after expiry, erasure, history merges and external publishing, including crashes and reruns."""

import json
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reeltally import schemas
from reeltally.cli import main
from reeltally.plans import external, history
from reeltally.plans.documents import DOCUMENTS
from reeltally.plans.erasure import erase_accounts
from reeltally.plans.refresh import full_refresh
from reeltally.plans.statistics import AVERAGES, COUNTS, GENRE_LISTS
from reeltally.sources.external import ExternalTable
from reeltally.sources.files import remaining_files
from reeltally.sources.store import Store
from tests.small_site import write_deliveries
from tests.support import collect_sorted_rows, table


def test_expire_preserves_current_recent_uncommitted_and_unmanaged_files(spark, store):
    previous_run_df = Store(spark, store.location).publish("numbers", spark.range(1))
    spark.range(9).write.parquet(f"{store.location}/plain.parquet")
    unmanaged_file = Path(store.location, "numbers", "rows-by-hand")
    unmanaged_file.write_text("not written by the store")
    old_df, recent_df = (
        store.publish("numbers", spark.range(size), ["id"]) for size in (2, 3)
    )
    store.publish("plain", spark.range(1))
    cutoff = time.time()
    store.publish("numbers", spark.range(4))
    with store.commit() as commit:
        commit.append("numbers", spark.range(5))
        commit.write_out()
        (retained_dir,) = store.expire(before=cutoff)
    assert (
        store.expire(before=cutoff) == [retained_dir]
        and retained_dir in previous_run_df.inputFiles()[0]
    )
    assert not remaining_files(old_df)
    assert [
        df.count() for df in (previous_run_df, recent_df, store.read("numbers"))
    ] == [1, 3, 9]
    assert (
        unmanaged_file.exists()
        and spark.read.parquet(f"{store.location}/plain.parquet").count() == 9
    )


def test_erasure_retry_removes_account_from_all_files_after_crash_before_expiry(
    spark, store, tmp_path, monkeypatch
):
    def failing_expire(*_, **__):
        raise OSError("lost the cluster")

    full_refresh(store, write_deliveries(tmp_path), "first")
    closures_df = table(spark, schemas.CLOSURE, [(2,), (2,), (None,), (77,)])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Store, "expire", failing_expire)
        erase_accounts(store, closures_df, 1)
    assert erase_accounts(store, closures_df, 1) == []

    arrow_tables = [
        pq.ParquetFile(file).read() for file in Path(store.location).rglob("*.parquet")
    ]
    assert {
        uid
        for tbl in arrow_tables
        if "uid" in tbl.column_names
        for uid in tbl["uid"].to_pylist()
    } == {1, 3}
    assert not any("Classic" in str(tbl.to_pylist()) for tbl in arrow_tables)
    assert [dict(store.read(name).collect())[1] for name in (COUNTS, AVERAGES)] == [
        1,
        4.0,
    ]
    assert dict(store.read(GENRE_LISTS).collect())["Action"] == [
        (3, 5.0),
        (2, 4.5),
        (1, 4.0),
    ]
    assert store.lookup(DOCUMENTS, "mid", [1]).first().tags == "heist"
    assert (
        store.lookup("ratings", "uid", [1]).count(),
        store.read("account_closures_rejected").count(),
    ) == (3, 1)


def test_catalogue_can_be_read_as_of_any_batch(spark, store):
    def make_movie_row(mid, name):
        return (mid, name, *[None] * 8)

    with store.commit() as commit:
        history.init_history(
            commit, table(spark, schemas.MOVIE, [make_movie_row(1, "a")])
        )
    for batch_no, updates in {
        2: [(1, "x"), (1, None), (None, "y")],
        5: [(1, "a"), (2, "b")],
    }.items():
        rows = [
            (seq, batch_no, *make_movie_row(*update))
            for seq, update in enumerate(updates)
        ]
        assert history.merge_into_history(
            store, table(spark, schemas.change_schema(schemas.MOVIE), rows), batch_no
        )
    names = [
        dict(history.catalogue_as_of(store, batch_no).select("mid", "name").collect())
        for batch_no in (1, 4, 5)
    ]
    assert names == [{1: "a"}, {1: None}, {1: "a", 2: "b"}]
    assert store.read("catalogue_history_rejected").count() == 1


def test_external_publish_overwrites_targets_directly_and_reports_failed_table(
    spark, store, tmp_path
):
    # The last rating is deliberately truncated.
    (tmp_path / "ratings").write_text('{"uid":1,"mid":7,"score":4}\n{"uid":1,"mid":\n')
    (tmp_path / "movies").write_text('{"_id":"x","mid":7,"describe":"plot"}\n')
    (tmp_path / "movie_tags").write_text("")
    names = external.SOURCES + external.TARGETS
    tables = {
        name: ExternalTable("json", {"path": str(tmp_path / name)}) for name in names
    }
    (tmp_path / "tables.json").write_text(
        json.dumps({name: vars(ext_table) for name, ext_table in tables.items()})
    )
    main(["publish-externally", store.location, str(tmp_path / "tables.json")])
    with pytest.raises(Exception, match=f"while writing {AVERAGES}"):
        external.publish_externally(
            spark, tables | {AVERAGES: ExternalTable("no-such-format", {})}
        )

    assert not Path(store.location).exists()
    assert collect_sorted_rows(tables[COUNTS].read_documents(spark)) == [
        ('{"mid":7,"cnt":1}',)
    ]
    assert collect_sorted_rows(tables[DOCUMENTS].read_documents(spark)) == [
        ('{"mid":7,"describe":"plot"}',)
    ]
    assert tables["ratings_rejected"].read_documents(spark).count() == 1
