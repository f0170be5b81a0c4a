"""Skew-resistant aggregation that spreads the largest groups across tasks, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reeltally.operators.joins import shuffle_partitions
from reeltally.workspace import materialize

# With this many counters per shuffle partition, any key the sketch misses has fewer rows than an average partition.
COUNTERS_PER_PARTITION = 16
FEWEST_COUNTERS, MOST_COUNTERS = 1 << 10, 1 << 17


def frequent_hashes(df: DataFrame, key: str, counters: int | None = None) -> list[int]:
    """Return up to ``counters`` values of ``xxhash64(key)``, including all found in over ``8 / counters`` of the rows.

    Each task builds a Misra-Gries sketch: a fixed number of counters, all decremented when a new key arrives and
    none is free. Spark's ``approx_top_k`` implements the variant by Anderson et al. (2017), which decrements by
    the median count. Only sketches are shuffled, and they are merged in two stages so that no single task
    receives all of them.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    counters = counters or min(
        max(COUNTERS_PER_PARTITION * num_partitions, FEWEST_COUNTERS), MOST_COUNTERS
    )
    hashed_df = df.select(
        xxhash64(key).alias("hash"),
        (spark_partition_id() % int(num_partitions**0.5)).alias("lane"),
    )
    sketch = call_function("approx_top_k", col("hash"), lit(counters), lit(counters))
    candidates_df = (
        hashed_df.groupBy("lane").agg(sketch.alias("summary")).select(inline("summary"))
    )
    merged_df = candidates_df.groupBy(col("item").alias("hash")).agg(
        F.sum("count").alias("count")
    )
    return [
        row.hash
        for row in merged_df.where(col("count") > 1)
        .orderBy(desc("count"), "hash")
        .take(counters)
    ]


def heavy_groups(
    df: DataFrame, key: str, aggs: Mapping[str, Column], counters: int | None = None
) -> DataFrame:
    """Compute ``aggs`` exactly for the frequent keys and return a broadcast DataFrame of at most ``counters`` rows.

    A second pass verifies the candidates by their full key, with map-side aggregation before the shuffle.
    """
    hash_literals = ", ".join(
        f"{value}L" for value in frequent_hashes(df, key, counters)
    )
    candidates_df = df.where(
        f"xxhash64({key}) IN ({hash_literals})" if hash_literals else "false"
    )
    agg_df = candidates_df.groupBy(key).agg(
        count("*").alias("_rows"), *[agg.alias(name) for name, agg in aggs.items()]
    )
    return broadcast(
        materialize(agg_df.where(col("_rows") > 1).drop("_rows").repartition(1))
    )


def with_group_summary(
    df: DataFrame, key: str, aggs: Mapping[str, Column], counters: int | None = None
) -> DataFrame:
    """Add ``aggs`` to each row, computed over all rows with the same ``key``. The key must not be null.

    Rows with frequent keys get their aggregates from a broadcast join and are salted to avoid skew in the one shuffle.
    ``df`` is scanned three times, so it should be materialized.
    """
    heavy_hitters_df = heavy_groups(df, key, aggs, counters).select(
        key, struct(*aggs).alias("_heavy")
    )
    salt = when(col("_heavy").isNotNull(), F.hash(*df.columns, spark_partition_id()))
    window = Window.partitionBy(key, "_salt")
    agg_cols = {
        name: coalesce(col("_heavy")[name], agg.over(window))
        for name, agg in aggs.items()
    }
    return (
        df.join(heavy_hitters_df, key, "left")
        .withColumn("_salt", salt)
        .withColumns(agg_cols)
        .drop("_heavy", "_salt")
    )
