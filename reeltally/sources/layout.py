"""Physical layout of a store's tables, and the Spark reads and writes for it.

::

    <table>/rows-<id>/                        base data
    <table>/rows-<id>/by_mid/section=3/       hash-bucketed data, one copy per lookup column
    <table>/rows-<id>/section=202401/         data partitioned by column value; partitions are replaced independently
    <table>/changes-<id>/                     upserts, sequenced by ``_change``; ``_removed`` marks a tombstone
    <table>/changes-<id>/by_mid/section=3/    upserts compacted into one change set, bucketed by key
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, desc, lit
from pyspark.sql.types import BooleanType, IntegerType, StructType

from reeltally.operators.frames import empty
from reeltally.operators.ranking import top_k
from reeltally.sources.files import Files
from reeltally.sources.manifests import Table

_SECTION = "section"


class Buckets(NamedTuple):
    """A subset of the hash buckets for ``column``, used for bucket pruning."""

    column: str
    numbers: set[int]

    @classmethod
    def of_values(
        cls, table: Table, column: str, values: Iterable[int | str]
    ) -> Buckets:
        return cls(
            column,
            {zlib.crc32(str(value).encode()) % table.buckets for value in values},
        )

    @classmethod
    def of_rows(cls, table: Table, column: str, df: DataFrame) -> Buckets:
        return cls(
            column,
            {
                bucket_id
                for (bucket_id,) in df.select(_bucket(table, column))
                .distinct()
                .collect()
            },
        )


class Layout:
    """Reads and writes folders under ``location``, passing ``options`` through to Spark."""

    def __init__(self, spark: SparkSession, location: str, options: Mapping[str, str]):
        self.files = Files(spark, location)
        self._spark = spark
        self._location = location
        self._options = options

    def path(self, folder: str) -> str:
        return f"{self._location}/{folder}"

    def exists(self, folder: str) -> bool:
        return self.files.exists(self.path(folder))

    def children(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in sorted(self.files.names(self.path(folder)))
        ]

    def size(self, *folders: str) -> int:
        return sum(self.files.size(self.path(folder)) for folder in folders)

    def read(
        self,
        table: Table,
        buckets: Buckets | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table, or only the given ``buckets``, applying ``key_filter`` before merging in upserts."""
        copy_dir = f"/by_{table.lookup_by[0]}" if table.lookup_by else ""
        folders = (
            self._within(table.folders, buckets)
            if buckets
            else [folder + copy_dir for folder in table.folders]
        )
        df = key_filter(self._load(table, folders, table.schema))
        return (
            apply_upserts(df, key_filter(self.read_changes(table, buckets)), table.key)
            if table.changes
            else df
        )

    def read_copy(self, table: Table, column: str) -> DataFrame:
        """Read the copy bucketed by ``column`` without applying upserts."""
        return self._load(
            table, [f"{folder}/by_{column}" for folder in table.folders], table.schema
        )

    def read_changes(self, table: Table, buckets: Buckets | None = None) -> DataFrame:
        """Read the table's change records, including superseded ones, pruning to ``buckets`` where possible."""
        schema = table.schema.add("_removed", BooleanType()).add(
            "_change", IntegerType()
        )
        return self._load(
            table,
            self._within(table.changes, buckets) if buckets else table.changes,
            schema,
        )

    def write(self, table: Table, df: DataFrame, folder: str) -> None:
        df.write.save(self.path(folder), table.format, **self._options)

    def write_for_lookup(
        self, table: Table, df: DataFrame, folder: str, column: str, gather: bool = True
    ) -> None:
        """Write a copy hash-bucketed by ``column``, with each file sorted by that column.

        Pass ``gather=False`` to skip the rebalance when the input was read from the same buckets.
        """
        self._write_in_sections(
            table,
            df,
            f"{folder}/by_{column}",
            _bucket(table, column),
            column,
            gather=gather,
        )

    def write_by_value(
        self, table: Table, df: DataFrame, folder: str, column: str
    ) -> None:
        """Write one partition per value of ``column``."""
        self._write_in_sections(
            table, df, folder, coalesce(col(column).cast("string"), lit(str(None)))
        )

    def _write_in_sections(
        self,
        table: Table,
        df: DataFrame,
        folder: str,
        partition_expr: Column,
        *sort_cols: str,
        gather: bool = True,
    ) -> None:
        df = df.withColumn(_SECTION, partition_expr)
        # Rebalancing keeps the file count per partition low and splits skewed partitions across tasks.
        sorted_df = (
            df.hint("rebalance", _SECTION) if gather else df
        ).sortWithinPartitions(_SECTION, *sort_cols)
        sorted_df.write.save(
            self.path(folder), table.format, partitionBy=_SECTION, **self._options
        )

    def _within(self, folders: Sequence[str], buckets: Buckets) -> list[str]:
        """Prune each folder to the given buckets, keeping it whole if it is not bucketed by their column."""
        bucket_ids = set(map(str, buckets.numbers))
        pruned_folders = []
        for folder in folders:
            copy_dir = f"{folder}/by_{buckets.column}"
            matches = [
                child
                for child in self.children(copy_dir)
                if section_of(child) in bucket_ids
            ]
            pruned_folders += matches if matches or self.exists(copy_dir) else [folder]
        return pruned_folders

    def _load(
        self, table: Table, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return empty(self._spark, schema)
        # Read lookup buckets as plain subfolders so Spark does not infer a partition column.
        reader = self._spark.read.options(
            **self._options, recursiveFileLookup=bool(table.lookup_by)
        )
        return reader.load(
            [self.path(folder) for folder in folders], table.format, schema
        )


def _bucket(table: Table, column: str) -> Column:
    return coalesce(
        crc32(col(column).cast("string").cast("binary")) % table.buckets, lit(0)
    )


def section_of(folder: str) -> str | None:
    """Return the folder's partition value as a string, or ``None`` if it is not a partition folder."""
    _, separator, value = folder.rpartition(f"/{_SECTION}=")
    return value if separator else None


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change record for each key."""
    return top_k(changes, key, [desc("_change")], 1, "_place").drop("_place")


def apply_upserts(
    base_df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes in ``changes`` to ``base_df``, using null-safe key equality."""
    changed_keys = changes.select([col(name).alias(f"_changed_{name}") for name in key])
    join_condition = [col(name).eqNullSafe(col(f"_changed_{name}")) for name in key]
    upserts_df = (
        get_latest_changes(changes, key).where(~col("_removed")).select(base_df.columns)
    )
    return base_df.join(changed_keys, join_condition, "left_anti").unionByName(
        upserts_df
    )
