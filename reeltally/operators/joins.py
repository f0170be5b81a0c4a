"""Joins between skewed fact tables and lookup tables with a few rows per key.

Adaptive query execution (AQE) splits a skewed join only in some plans: not when one side comes directly from an
aggregate, nor when the next step reuses the join's partitioning. These operators do not rely on it. They measure
the lookup side and broadcast it if it fits the session's threshold; otherwise they salt the hot keys.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from reeltally.workspace import materialize, materialize_with_size

SALT_COLUMN = "_salt"

# Maximum number of keys to salt. The rest need no salting, as each holds less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000

# Caps the Bloom filter at 16 MiB. More keys raise the false positive rate but never cause false negatives.
MAX_BITMAP_WORDS = 1 << 21

# Minimum sizes worth a task: rows per shuffle partition, and block size as a fraction of ``max_rows_per_task``.
FEWEST_PARTITION_ROWS = 1000
SMALLEST_BLOCK = 1 / 32

# Block sizing assumes at least this many cores, which also bounds the overlap between two blocks.
MIN_CORES = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasts are switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key or group is split across several tasks."""
    return int(spark.conf.get("spark.reeltally.rowsPerTask", "1000000"))


def get_tile_size(spark: SparkSession) -> int:
    """Return the maximum number of rows per side that one task may cross join."""
    return math.isqrt(max_rows_per_task(spark))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, num_rows: float) -> int:
    """Return the session's shuffle partition count, raised if needed to keep partitions near ``max_rows_per_task``."""
    return max(
        shuffle_partitions(spark),
        math.ceil(num_rows / max(max_rows_per_task(spark), FEWEST_PARTITION_ROWS)),
    )


def block_count(spark: SparkSession, num_rows: float, size_factor: float) -> int:
    """Return the fewest blocks of at most ``size_factor * max_rows_per_task`` rows that keep all cores busy."""
    num_tasks = num_rows / max_rows_per_task(spark)
    min_blocks = min(
        max(spark.sparkContext.defaultParallelism, MIN_CORES),
        math.ceil(num_tasks / SMALLEST_BLOCK),
    )
    return max(min_blocks, math.ceil(num_tasks / size_factor), 1)


class HotKeys:
    """The hot keys of a table (those with too many rows for one task) and the number of salt buckets for each.

    If a fact row represents several rows, ``weight`` specifies how many.
    """

    def __init__(self, facts: DataFrame, key: Sequence[str], weight: Column | int = 1):
        self._key = list(key)
        max_rows = max_rows_per_task(facts.sparkSession)
        salt_counts = facts.groupBy(*key).agg(
            ceil(F.sum(lit(weight)) / max_rows).cast("int").alias("_shares")
        )
        hot_keys = (
            salt_counts.where(col("_shares") > 1)
            .orderBy(desc("_shares"), *key)
            .limit(MAX_HOT_KEYS)
        )
        self._shares = broadcast(materialize(hot_keys))

    def __bool__(self) -> bool:
        return not self._shares.isEmpty()

    def marked(self, facts: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that indicates whether each row's key is hot."""
        return facts.join(self._shares, self._key, "left").select(
            *facts.columns, (self._share_count() > 1).alias(flag_col)
        )

    def split(self, facts: DataFrame) -> DataFrame:
        """Assign each row of a materialized fact table to one of its key's salt buckets.

        The salt depends on the row's values and on the file split it is read from. This spreads even exact
        duplicates across buckets and is deterministic across task retries.
        """
        salt = pmod(xxhash64(*facts.columns, spark_partition_id()), self._share_count())
        return self._salted(facts, salt.cast("int"))

    def split_by(self, facts: DataFrame, column: str) -> DataFrame:
        """Like ``split``, but rows with the same key and ``column`` value get the same salt."""
        return self._salted(
            facts, pmod(xxhash64(column), self._share_count()).cast("int")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row to every salt bucket of its key."""
        return self._salted(lookup, explode(sequence(lit(0), self._share_count() - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.join(self._shares, self._key, "left").select(
            *df.columns, salt.alias(SALT_COLUMN)
        )

    @staticmethod
    def _share_count() -> Column:
        return coalesce("_shares", lit(1))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a few rows per key, and its measured size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize ``df`` to a scratch table and measure its size."""
        return cls(*materialize_with_size(df))

    def select(self, *columns: Column | str) -> Lookup:
        """Select or alias columns without materializing the table again."""
        return Lookup(self.rows.select(*columns), self.size)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    def join(
        self,
        facts: DataFrame,
        key: str | Sequence[str],
        how: str = "inner",
        stored: bool = False,
    ) -> DataFrame:
        """Run ``facts.join(self.rows, key, how)`` as a broadcast or salted join (inner, left, semi or anti).

        Detecting hot keys takes an extra pass, so ``facts`` is materialized first, unless ``stored`` indicates that
        it is read directly from a materialized table.
        """
        key = [key] if isinstance(key, str) else list(key)
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), key, how)
        facts = facts if stored else materialize(facts)
        hot_keys = HotKeys(facts, key)
        return (
            hot_keys.split(facts)
            .join(hot_keys.replicate(self.rows), [*key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join facts that may be skewed on ``key`` to a single-use lookup table."""
    return Lookup.of(lookup).join(facts, key, how, stored)


def build_bloom_filter(
    keys: DataFrame, keys_per_word: int = 1
) -> Callable[..., DataFrame]:
    """Return a map-side filter that drops nearly all rows whose key is not in the materialized table ``keys``.

    Each key sets one bit in a broadcast bitmap, whose size is capped regardless of the key count. A higher
    ``keys_per_word`` (keys per 64-bit word) shrinks the bitmap but raises the false positive rate. Pass
    ``"left_anti"`` as the filter's second argument to get the rows that it would otherwise drop.
    """
    key_hash = xxhash64(*[col(name).cast("string") for name in keys.columns])
    word_index = pmod(
        shiftright(key_hash, 6),
        lit(min(keys.count() // keys_per_word + 1, MAX_BITMAP_WORDS)),
    )
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = broadcast(
        materialize(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
        )
    )
    is_set = (col("_word") == word_index) & (col("_bits").bitwiseAND(bitmask) != 0)
    return lambda df, how="left_semi": df.join(bitmap, is_set, how)


def build_key_filter(keys: Lookup) -> Callable[[DataFrame], DataFrame]:
    """Return an exact semi-join filter on ``keys`` that avoids shuffling unmatched rows."""
    prefilter = (
        (lambda df: df) if keys.fits_broadcast else build_bloom_filter(keys.rows)
    )
    return lambda df: keys.join(prefilter(df), keys.rows.columns, "left_semi")


def build_key_exclusion_filter(keys: Lookup) -> Callable[[DataFrame], DataFrame]:
    """Return an exact anti-join filter on ``keys`` that shuffles very few of the unmatched rows."""

    def anti_join(df: DataFrame) -> DataFrame:
        return keys.join(df, keys.rows.columns, "left_anti").select(df.columns)

    if keys.fits_broadcast:
        return anti_join
    bloom_filter = build_bloom_filter(keys.rows)
    return lambda df: bloom_filter(df, "left_anti").union(anti_join(bloom_filter(df)))


@contextmanager
def repeated_join(
    facts: DataFrame, key: str, lookup_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare materialized ``facts`` for repeated inner joins with lookups of at most ``lookup_bytes`` each.

    Small lookups are broadcast. For large ones the facts are salted, partitioned, sorted and cached once, so
    that each join shuffles only the lookup.
    """
    if lookup_bytes <= get_broadcast_threshold(facts.sparkSession):
        yield lambda lookup: facts.join(broadcast(lookup), key)
        return
    hot_keys = HotKeys(facts, [key])
    salted_facts = hot_keys.split(facts).repartition(
        partitions_for(facts.sparkSession, facts.count()), key, SALT_COLUMN
    )
    salted_facts = salted_facts.sortWithinPartitions(key, SALT_COLUMN).persist()
    try:
        yield lambda lookup: salted_facts.join(
            hot_keys.replicate(lookup), [key, SALT_COLUMN]
        ).drop(SALT_COLUMN)
    finally:
        salted_facts.unpersist()


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join in which both sides may be skewed.

    Each key's cross product is split into tiles of about ``max_rows_per_task`` rows, which are distributed across
    the cluster. Both sides are read twice, so they should be materialized.
    """
    spark, key = left.sparkSession, list(key)
    tile_size = get_tile_size(spark)
    left_bucket_counts = left.groupBy(key).agg(
        ceil(count("*") / tile_size).alias("_row")
    )
    right_bucket_counts = right.groupBy(key).agg(
        ceil(count("*") / tile_size).alias("_column")
    )
    hot_keys = Lookup.of(
        left_bucket_counts.join(right_bucket_counts, key).where(
            col("_row") * col("_column") > 1
        )
    )
    tile_key = [*key, "_row", "_column"]

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Hash each row to one bucket on its own side and replicate it to every bucket of the other side."""
        return (
            hot_keys.join(df, key, "left", stored=True)
            .fillna({salt_col: 1, replica_col: 1})
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            # A fixed partition count stops AQE from coalescing tiles whose input looks small.
            .repartition(shuffle_partitions(spark), *tile_key)
        )

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), tile_key)
        .drop("_row", "_column")
    )
