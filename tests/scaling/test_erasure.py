from pyspark.sql import DataFrameWriter

from reeltally.operators.joins import Lookup, build_key_exclusion_filter
from reeltally.sources.store import Store
from tests.support import assert_same_rows, get_query_plan


def test_deletes_rows_from_each_lookup_copy_without_rebalancing(
    any_spark, tmp_path, monkeypatch
):
    store = Store(any_spark, str(tmp_path), lookup_buckets=4)
    written_dfs = []
    original_save = DataFrameWriter.save
    votes = any_spark.range(300).selectExpr(
        "id % 7 AS mid", "nullif(id % 50, 9) AS uid"
    )
    store.publish("votes", votes, lookup_by=["mid", "uid"])

    def spy_on_save(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_on_save)
    with store.commit() as commit:
        commit.retain(
            "votes",
            build_key_exclusion_filter(Lookup.of(any_spark.range(5).toDF("uid"))),
        )
    assert ["REBALANCE" in get_query_plan(df) for df in written_dfs] == [False, False]
    remaining = votes.where("uid IS NULL OR uid >= 5")
    assert_same_rows(store.read("votes"), remaining)
    assert_same_rows(store.lookup("votes", "uid", [4, 5]), remaining.where("uid = 5"))
    assert_same_rows(store.lookup("votes", "mid", [3]), remaining.where("mid = 3"))
