"""Top-k, row numbering and running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reeltally.workspace import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "pos",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``), so each task shuffles at most ``k``
    rows per group. If ``k`` exceeds the threshold for that optimization, all rows are numbered and then filtered.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked.where(col(rank_col) <= k)
    ranked = number_rows(df, group_cols, order_by, rank_col).where(col(rank_col) <= k)
    return ranked.withColumn(rank_col, col(rank_col).cast("int"))


def greatest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``key``, keeping the greatest row by ``order_by``, then by the other columns (nulls lowest)."""
    tiebreak_cols = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    return top_k(
        df, key, [desc(name) for name in (*order_by, *tiebreak_cols)], 1, "_place"
    ).drop("_place")


def collect_ordered_list(*fields: Column | str, position: str = "pos") -> Column:
    """Aggregate ``top_k`` output into an array of structs, ordered by ``position``."""
    entries = collect_list(struct(position, struct(*fields).alias("entry")))
    return sort_array(entries)["entry"]


def list_rows(df: DataFrame, column: str, position: str = "pos") -> DataFrame:
    """Explode an array of structs into one row per entry, numbered from 1; the inverse of ``collect_ordered_list``."""
    other_cols = [name for name in df.columns if name != column]
    entries = df.select(*other_cols, posexplode(column).alias("_index", "_entry"))
    return entries.select(*other_cols, (col("_index") + 1).alias(position), "_entry.*")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weights: Mapping[str, Column],
) -> DataFrame:
    """For each named weight, add its inclusive running sum per group and the group total as ``<name>_total``.

    Range partitioning splits the ordered rows evenly, however skewed the groups are. Each partition is summed
    independently and offset by the sums of the preceding partitions. The partitioned rows are materialized first, so
    a retried task sees the same boundaries. The order of rows that tie on ``order_by`` is unspecified.
    """
    partition_cols = {
        "_group": struct(*group_cols) if group_cols else lit(0),
        "_slice": spark_partition_id(),
    }
    weights_struct = struct(*[weight.alias(name) for name, weight in weights.items()])
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            partition_cols | {"_weights": weights_struct}
        )
    )

    def sum_over_window(column: str, window: WindowSpec) -> Column:
        return struct(
            *[
                zeroifnull(F.sum(col(column)[name]).over(window)).alias(name)
                for name in weights
            ]
        )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(
            struct(
                *[F.sum(col("_weights")[name]).alias(name) for name in weights]
            ).alias("_sums")
        )
        .select(
            *partition_cols,
            sum_over_window("_sums", preceding_window).alias("_offsets"),
            sum_over_window("_sums", group_window).alias("_totals"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, list(partition_cols)).select(
        *df.columns,
        *[
            (
                col("_offsets")[name]
                + F.sum(col("_weights")[name]).over(running_window)
            ).alias(name)
            for name in weights
        ],
        *[col("_totals")[name].alias(f"{name}_total") for name in weights],
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight: Column,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add the running sum of ``weight`` as ``output_col``, and the group total as ``total`` if that name is given."""
    total_cols = [col(f"{output_col}_total").alias(total)] if total else []
    return running_totals(df, group_cols, order_by, {output_col: weight}).select(
        *df.columns, output_col, *total_cols
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    rank_col: str = "pos",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group, and the group size as ``size`` if that name is given."""
    return running_total(df, group_cols, order_by, lit(1), rank_col, size)
