"""Hilbert curve sharding over multiple metadata columns, using only built-in Spark functions.

Rows that are close on the curve are close in every dimension, so each shard, file and row group covers a narrow
range of each column. This enables data skipping for filters on any of the dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    getbit,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    when,
)

from reeltally.llm.corpus import wrap_rows_in_struct, text_or_empty
from reeltally.operators.frames import run_concurrently
from reeltally.operators.ranking import running_total, running_totals
from reeltally.workspace import materialize, scratch_scope

DIMENSIONS = ("lang", "source", "n_chars")
MAX_BITS = 8


def assign_shards(
    docs: DataFrame, shards: int, dimensions: Sequence[str] = DIMENSIONS, bits: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``curve_index``, ``shard`` and ``slot`` for each input row.

    ``size`` is the text's UTF-8 byte length plus one, so null and empty texts have size 1. Each dimension is split
    into ``2 ** bits`` quantile buckets, nulls first. Rows are sorted by curve index, with ties broken by checksum
    and id, and each is assigned to the shard containing its middle byte. Shard sizes are therefore within one
    document of the mean regardless of skew; a document larger than a shard may leave a shard empty. ``slot`` is
    the zero-based row number within a shard, and duplicate rows get distinct slots.
    """
    return _assign_shard_slots(
        materialize(_with_size_and_axes(docs, dimensions).drop("row")),
        shards,
        len(dimensions),
        bits,
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 6,
) -> None:
    """Write full rows in curve order as Parquet under ``folder/shard=N``, sharded as in ``assign_shards``.

    A large shard is written by multiple tasks, each handling a contiguous range of the curve. An input column named
    ``shard`` is replaced.
    """
    sharded = _assign_shard_slots(
        materialize(_with_size_and_axes(docs, dimensions)),
        shards,
        len(dimensions),
        bits,
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    rows = ordered.withColumn("row", col("row").dropFields("shard")).select(
        "shard", "row.*"
    )
    rows.write.partitionBy("shard").parquet(folder)


def with_curve_index(rows: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the integer columns ``axes``, each below ``2 ** bits``, with their Hilbert ``curve_index``.

    Uses Skilling's transform (2004). Each step is a separate projection, which keeps the plan size linear in
    the number of bits, and whole-stage codegen fuses the steps into one function.
    """
    rows = rows.withColumns({axis: col(axis).cast("long") for axis in axes})
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = getbit(axis, lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_mask)
            # If the bit is set, invert the low bits of the first axis; otherwise swap them with this axis's low bits.
            updates = {axis: col(axis).bitwiseXOR(when(is_set, 0).otherwise(swap_mask))}
            rows = rows.withColumns(
                updates
                | {
                    axes[0]: first_axis.bitwiseXOR(
                        when(is_set, low_mask).otherwise(swap_mask)
                    )
                }
            )
    bit_cols = [
        getbit(axis, lit(level)).cast("long")
        for level in range(bits)
        for axis in reversed(axes)
    ]
    gray_code = reduce(
        Column.bitwiseOR,
        [shiftleft(bit, position) for position, bit in enumerate(bit_cols)],
    )
    rows = rows.withColumn("curve_index", gray_code).drop(*axes)
    for power in range((len(bit_cols) - 1).bit_length()):
        rows = rows.withColumn(
            "curve_index",
            shiftright("curve_index", 1 << power).bitwiseXOR(col("curve_index")),
        )
    return rows


def _with_size_and_axes(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    text = text_or_empty("row.text")
    text_stats = {
        "size": octet_length(text).cast("long") + 1,
        "text_crc32": crc32(text),
    }
    return wrap_rows_in_struct(docs).withColumns(
        text_stats
        | {f"axis_{i}": col("row")[name] for i, name in enumerate(dimensions)}
    )


def _assign_shard_slots(
    sized_docs: DataFrame, shards: int, num_dimensions: int, bits: int
) -> DataFrame:
    if shards < 1 or not 0 < bits <= MAX_BITS or not 0 < num_dimensions * bits < 64:
        raise ValueError(
            f"need a shard, a dimension, at most {MAX_BITS} bits for each dimension and 63 in all"
        )
    axes = [f"axis_{i}" for i in range(num_dimensions)]
    bucket_cols = run_concurrently(
        sized_docs.sparkSession,
        [partial(_quantile_bucket, sized_docs, axis, bits) for axis in axes],
    )
    indexed = with_curve_index(
        sized_docs.withColumns(dict(zip(axes, bucket_cols))), axes, bits
    )
    weights = {"bytes": col("size"), "number": lit(1)}
    cumulative = running_totals(
        indexed, [], ["curve_index", "text_crc32", "doc_id", "size"], weights
    )
    shard = expr(
        f"int(cast(2 * bytes - size AS decimal(22)) * {shards} div (2 * bytes_total))"
    )
    numbered = materialize(
        cumulative.select(*indexed.columns, "number", shard.alias("shard"))
    )
    shard_starts = broadcast(
        numbered.groupBy("shard").agg(F.min("number").alias("first"))
    )
    slot = col("number") - col("first")
    return numbered.join(shard_starts, "shard").select(
        *indexed.columns, "shard", slot.alias("slot")
    )


def _quantile_bucket(rows: DataFrame, axis: str, bits: int) -> Column:
    """Map ``axis`` to one of ``2 ** bits`` quantile buckets. Only one value per bucket is collected to the driver."""
    with scratch_scope():
        ranked = running_total(
            rows.groupBy(axis).count(), [], [axis], col("count"), "up_to", "total"
        )
        bucket = expr(f"(2 * up_to - count) * {1 << bits} div (2 * total)").alias(
            "cell"
        )
        boundaries = sorted(
            ranked.where(col(axis).isNotNull())
            .groupBy(bucket)
            .agg(F.min(axis).alias("lowest"))
            .collect()
        )

    def build_binary_search(bounds: list) -> Column:
        if len(bounds) < 2:
            return lit(bounds[0].cell if bounds else 0)
        mid = len(bounds) // 2
        return when(
            col(axis) < lit(bounds[mid].lowest), build_binary_search(bounds[:mid])
        ).otherwise(build_binary_search(bounds[mid:]))

    return when(col(axis).isNull(), 0).otherwise(build_binary_search(boundaries))
