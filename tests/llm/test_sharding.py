import random
import re
import zlib
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql.functions import array, count_distinct, lit

from reeltally.llm.sharding import assign_shards, with_curve_index, write_shards
from tests.llm.corpora import with_clashing_columns
from tests.support import get_query_plan, collect_sorted_rows, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = table(
        spark,
        ", ".join(f"{axis} int" for axis in axes),
        product(range(2**bits), repeat=len(axes)),
    )
    indexed_df = with_curve_index(cells.withColumn("cell", array(*axes)), axes, bits)
    path = sorted(indexed_df.select("curve_index", "cell").collect())
    assert [index for index, _ in path] == list(range(2 ** (bits * len(axes))))
    assert {
        sum(abs(a - b) for a, b in zip(previous.cell, current.cell))
        for previous, current in pairwise(path)
    } == {1}


def test_shards_are_contiguous_curve_ranges_balanced_by_bytes_despite_skew(large_spark):
    rng = random.Random(1)
    sizes = rng.choices(range(40), k=400)
    rows = [
        (n, "é" * size, rng.choice(["de", "en", None]), f"s{n % 7}", size)
        for n, size in enumerate(sizes)
    ]
    rows += [(500, "the same row", "en", "hot", 12)] * 300 + [
        (501, None, None, None, None),
        (502, "", "", "", 0),
    ]
    sharded_df = assign_shards(
        with_clashing_columns(
            table(large_spark, SCHEMA, [*rows, (None, "x", "en", "s1", 1)])
        ),
        8,
    )
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_query_plan(sharded_df)
    )
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert sorted(row[:3] for row in actual) == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    ]
    assert [row.curve_index for row in actual] == sorted(
        row.curve_index for row in actual
    )
    shards = {
        shard: list(shard_rows)
        for shard, shard_rows in groupby(actual, lambda row: row.shard)
    }
    assert list(shards) == list(range(8))
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            abs(
                sum(row.size for row in shard_rows)
                - sum(row.size for row in actual) / 8
            )
            <= 79
        )


def test_filter_on_any_dimension_skips_most_shards(spark, tmp_path):
    grid_exprs = "id % 32 AS x", "date_from_unix_date(int(id / 32)) AS y"
    docs = spark.range(1024).selectExpr("id AS doc_id", "'text' AS text", *grid_exprs)
    write_shards(
        docs.withColumn("shard", lit("old")),
        str(tmp_path / "out"),
        16,
        ["x", "y"],
        bits=5,
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(docs)
    for axis in "xy":
        assert {
            row[1]
            for row in written_df.groupBy(axis).agg(count_distinct("shard")).collect()
        } == {4}


def test_handles_oversized_document_and_empty_input_and_rejects_zero_shards(spark):
    oversized_df = table(
        spark,
        SCHEMA,
        [(1, "x" * 2_000_000, "en", "a", 2_000_000), (2, "y", "en", "a", 1)],
    )
    assert collect_sorted_rows(
        assign_shards(oversized_df, 4, ["n_chars"]).select("doc_id", "shard", "slot")
    ) == [(1, 2, 0), (2, 0, 0)]
    assert assign_shards(table(spark, SCHEMA, []), 4, ["lang"]).isEmpty()
    with pytest.raises(ValueError, match="need a shard"):
        assign_shards(oversized_df, 0)
