"""Exact deduplication with separate handling of heavy hitters, using only built-in Spark functions.

Texts are duplicates if their SHA-256 digests match after removing ASCII whitespace, so null, empty and blank texts
are all equal. Each group keeps exactly one row, even if rows are identical: the one with the most code points, with
ties broken by the smallest ``doc_id``. Texts are hashed in full regardless of length.

Misra-Gries sketches identify the frequent digests. The row to keep for each is computed exactly and broadcast, so
the largest duplicate groups are resolved map-side. Only the remaining digests are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from reeltally.llm.corpus import wrap_rows_in_struct, text_or_empty, texts
from reeltally.llm.heavy_hitters import heavy_groups
from reeltally.operators.ranking import top_k
from reeltally.workspace import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of ``text`` with whitespace removed. ``replace`` works on bytes, unlike a regex."""
    stripped = reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)
    return unhex(sha2(stripped, 256))


def exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for each input row.

    ``counters`` sets the sketch size and bounds the broadcast; it does not affect the result.
    """
    digests_df = materialize(
        _digests(docs).withColumn("row", monotonically_increasing_id())
    )
    aggs = {
        "winner": F.min(struct("shortness", "doc_id", "row")),
        "group_size": count("*"),
    }
    heavy_hitters_df = heavy_groups(digests_df, "digest", aggs, counters)
    window = Window.partitionBy("digest")
    window_aggs = {name: agg.over(window) for name, agg in aggs.items()}
    infrequent_df = digests_df.join(
        heavy_hitters_df, "digest", "left_anti"
    ).withColumns(window_aggs)
    return infrequent_df.unionByName(
        digests_df.join(heavy_hitters_df, "digest")
    ).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("winner.row") == col("row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return deduplicated rows with all their columns. Heavy-hitter duplicates are dropped before the one shuffle."""
    aggs = {"keep_id": min_by("doc_id", struct("shortness", "doc_id"))}
    heavy_hitters_df = heavy_groups(
        materialize(_digests(docs)), "digest", aggs, counters
    )
    text = text_or_empty("row.text")
    hashed_df = wrap_rows_in_struct(docs).withColumns(
        {"digest": text_digest(text), "shortness": -length(text)}
    )
    candidates_df = hashed_df.join(heavy_hitters_df, "digest", "left").where(
        coalesce("keep_id", "doc_id") == col("doc_id")
    )
    return top_k(candidates_df, ["digest"], ["shortness", "doc_id"], 1).select("row.*")


def _digests(docs: DataFrame) -> DataFrame:
    text = col("text")
    return texts(docs).select(
        "doc_id", text_digest(text).alias("digest"), (-length(text)).alias("shortness")
    )
