import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from reeltally.sources import store as store_module
from reeltally.sources.manifests import ConflictError
from reeltally.sources.store import Store
from tests.support import assert_same_rows, collect_sorted_rows, clone_session, table


def people(spark, *rows):
    return table(spark, "id long, name string", rows)


@pytest.mark.parametrize("format", ["parquet", "json", "orc"])
def test_round_trip_preserves_edge_case_values_and_array_order(spark, tmp_path, format):
    rows = [
        (2**63 - 1, "", float("nan"), [(3, 1.5), (1, 4.0)]),
        (-1, None, None, []),
        (0, ' "é"\n', 0.1, None),
    ]
    input_df = table(
        spark,
        "id long, text string, score double, recs array<struct<rid:long,score:double>>",
        rows,
    )
    Store(spark, str(tmp_path), format).publish("things", input_df, lookup_by=["id"])
    reopened_store = Store(spark, str(tmp_path))
    assert reopened_store.read("things").schema == input_df.schema
    assert_same_rows(reopened_store.read("things"), rows)
    assert_same_rows(reopened_store.lookup("things", "id", [-1, 5]), rows[1:2])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    old_df = store.publish("people", people(spark, (1, "old")))
    new_df = store.publish("people", old_df.withColumn("name", lit("new")))
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(1, "old")],
        [(1, "new")],
    )
    assert [Path(path).as_uri() for path in store.superseded()] == [
        old_df.inputFiles()[0].rpartition("/")[0]
    ]


def test_failed_commit_rolls_back_without_orphan_files(spark, store):
    store.publish("people", people(spark, (1, "old")))
    with pytest.raises(PySparkException), store.commit() as commit:
        commit.replace("people", people(spark, (2, "new")))
        commit.replace(
            "broken",
            spark.range(3).select(raise_error("disk full").cast("int").alias("x")),
        )
        commit.mark("done", True)
    assert collect_sorted_rows(store.read("people")) == [(1, "old")]
    assert ("broken" in store, store.mark("done"), store.superseded()) == (
        False,
        None,
        [],
    )


def test_concurrent_writers_conflict_only_on_same_table(spark, store):
    other_store = Store(spark, store.location)
    with store.commit() as commit:
        commit.replace("a", people(spark, (1, "mine")))
        other_store.publish("b", people(spark, (2, "theirs")))
    with pytest.raises(ConflictError), store.commit() as commit:
        commit.append("a", people(spark, (3, "mine")))
        other_store.publish("a", people(spark, (4, "theirs")))
    assert collect_sorted_rows(store.read("a").union(store.read("b"))) == [
        (2, "theirs"),
        (4, "theirs"),
    ]


def test_commit_once_is_idempotent_across_store_instances(spark, store):
    def append_row(commit):
        commit.append("people", people(spark, (1, "a")))

    committed = [
        Store(spark, store.location).commit_once("log", step, append_row)
        for step in (2, 1, 2, 1)
    ]
    assert committed == [True, True, False, False]
    assert store.read("people").count() == 2
    assert store.mark("log").keys() == {"series", "last"}


@pytest.mark.parametrize(
    "base_rows", [3, 30_000], ids=["changes outgrow the table", "changes stay small"]
)
def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, store, monkeypatch, base_rows
):
    monkeypatch.setattr(store_module, "MOST_CHANGE_SETS", 2)
    rng = random.Random(3)
    expected = {key: str(rng.random()) for key in range(base_rows)}
    base_files = set(
        store.publish(
            "people", people(spark, *expected.items()), lookup_by=["id"]
        ).inputFiles()
    )
    for step in range(6):
        *upserted_keys, deleted_key = rng.sample([None, *range(6)], 4)
        expected.update(dict.fromkeys(upserted_keys, f"step {step}"))
        expected.pop(deleted_key, None)
        with store.commit() as commit:
            updates_df = people(spark, *[(key, expected[key]) for key in upserted_keys])
            commit.upsert(
                "people", updates_df, ["id"], removed=people(spark, (deleted_key, None))
            )
    files = store.read("people").inputFiles()
    assert dict(store.read("people").collect()) == expected
    assert_same_rows(
        store.lookup("people", "id", range(9)),
        [row for row in expected.items() if row[0] in range(9)],
    )
    assert (
        len(
            {
                file.split("/changes-")[1].split("/")[0]
                for file in files
                if "/changes-" in file
            }
        )
        <= 2
    )
    assert (base_files <= set(files)) == (base_rows > 3)


def test_small_appends_are_compacted_without_rewriting_large_base(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_APPENDS", 3)
    base_files = set(store.publish("numbers", spark.range(50_000)).inputFiles())
    for _ in range(6):
        with store.commit() as commit:
            commit.append("numbers", spark.range(2))
    files = store.read("numbers").inputFiles()
    assert store.read("numbers").count() == 50_012
    assert len({file.rpartition("/")[0] for file in files}) <= 3
    assert base_files <= set(files)


def test_incompatible_writes_are_rejected(spark, store):
    with store.commit() as commit:
        commit.upsert("people", people(spark, (1, "a")), ["id"])
    with store.commit() as commit:
        with pytest.raises(ValueError, match="upsert into it"):
            commit.append("people", people(spark, (1, "b")))
        with pytest.raises(ValueError, match="addressed by"):
            commit.upsert("people", people(spark, (1, "b")), ["name"])
        with pytest.raises(ValueError, match="has the columns"):
            commit.upsert("people", spark.range(1), ["id"])
    with pytest.raises(LookupError, match="no table movies"):
        store.read("movies")


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    store = Store(spark, str(tmp_path), lookup_buckets=16)
    input_df = spark.range(4000).selectExpr(
        "id % 400 - 200 AS mid", "concat('é', id % 250) AS name", "id"
    )
    published_df = store.publish("rows", input_df, lookup_by=["mid", "name"])
    assert (published_df.count(), len(published_df.inputFiles())) == (4000, 16)
    for column, key, expected_file_count in (
        ("mid", -7, 1),
        ("name", "é9", 1),
        ("id", 3, 16),
    ):
        result_df = store.lookup("rows", column, [key, key])
        assert_same_rows(result_df, input_df.where(col(column) == key))
        assert len(result_df.inputFiles()) == expected_file_count


def test_small_batch_read_prunes_buckets_of_base_and_compacted_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_CHANGE_SETS", 1)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 50_000)
    store = Store(spark, str(tmp_path))
    source_df = store.publish(
        "source", spark.range(40_000).selectExpr("id", "md5(string(id)) AS name")
    )
    assert (
        len(store.publish("people", source_df, lookup_by=["id"]).inputFiles())
        == store.table("people").buckets
        > 20
    )
    for name in "ab":
        with store.commit() as commit:
            commit.upsert(
                "people", people(spark, *[(key, name) for key in range(99)]), ["id"]
            )
    result_df = store.read_matching("people", people(spark, (7, None)), ["id"])
    assert (
        collect_sorted_rows(result_df),
        sum("/people/" in file for file in result_df.inputFiles()),
    ) == ([(7, "b")], 2)


def test_read_matching_prefilters_scan_when_broadcast_is_disabled(
    large_spark, tmp_path
):
    store = Store(large_spark, str(tmp_path))
    published_df = store.publish(
        "numbers", large_spark.range(200_000), lookup_by=["id"]
    )
    result_df = store.read_matching(
        "numbers", large_spark.range(0, 200_000, 1000), ["id"]
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (n,) for n in range(0, 200_000, 1000)
    )
    assert not set(result_df.inputFiles()) & set(published_df.inputFiles())
    assert (
        large_spark.read.schema(published_df.schema)
        .parquet(*result_df.inputFiles())
        .count()
        < 5000
    )


def test_lookup_by_non_key_column_reflects_upserts(spark, store):
    store.publish("people", people(spark, (1, "a"), (2, "a")), lookup_by=["name"])
    with store.commit() as commit:
        commit.upsert("people", people(spark, (1, "b")), ["id"])
    assert [
        collect_sorted_rows(store.lookup("people", "name", [name])) for name in "ab"
    ] == [[(2, "a")], [(1, "b")]]


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    spark = clone_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    )
    store = Store(spark, str(tmp_path), lookup_buckets=4)
    store.publish(
        "rows",
        spark.range(0, 60_000, 1, 6).selectExpr("7 AS mid", "id"),
        lookup_by=["mid"],
    )
    assert len(store.lookup("rows", "mid", [7]).inputFiles()) == 6


def test_reads_externally_written_partitioned_parquet_table(spark, tmp_path):
    people(spark, (1, "a"), (2, "b")).write.partitionBy("name").parquet(
        str(tmp_path / "people.parquet")
    )
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read("people")) == [
        (1, "a"),
        (2, "b"),
    ]
