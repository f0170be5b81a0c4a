"""A file-based table store with atomic multi-table commits.

Spark's ``overwrite`` mode deletes a table before writing its replacement, so a failed job leaves readers with
no data. Here every write goes to a new folder, and a small manifest tracks which folders are current. A job
commits by adding the next manifest as its final step::

    with store.commit() as commit:
        commit.replace("ratings", ratings, lookup_by=["mid", "uid"])
        commit.append("ratings_rejected", bad_lines)

Replaced folders are retained until expired. ``Store.superseded`` lists them, and ``Store.expire`` deletes those
written by the same run.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reeltally.operators.frames import run_concurrently, empty, union_by_name
from reeltally.operators.joins import Lookup, build_key_filter
from reeltally.sources.files import UniqueFolder, estimate_input_bytes
from reeltally.sources.layout import (
    Buckets,
    Layout,
    get_latest_changes,
    apply_upserts,
    section_of,
)
from reeltally.sources.manifests import Manifests, Table
from reeltally.workspace import scratch_folder, scratch_scope

# Every upsert or append adds a folder to its table. Reaching these limits triggers compaction.
MOST_CHANGE_SETS = 8
MOST_APPENDS = 32

BUCKET_BYTES = 64 << 20
FEWEST_BUCKETS, MOST_BUCKETS = 8, 1 << 16


class NoSuchTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


class Store:
    """A collection of tables under ``location``, on any file system that Spark can write to.

    ``format`` and ``options`` are passed to Spark's reader and writer. Tables with lookup columns are hashed by
    key into ``lookup_buckets`` buckets; by default the count is derived from the data size on every full
    rewrite. External tables that other tools wrote to the folder as ``<name>.parquet`` can also be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
        lookup_buckets: int | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.format = format
        self.lookup_buckets = lookup_buckets
        self._layout = Layout(spark, self.location, options or {})
        self._manifests = Manifests(self._layout.files, self._layout.path("_manifests"))
        self._made: dict[str, UniqueFolder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, format: str = "parquet") -> Store:
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "store").path, format)

    def __contains__(self, name: str) -> bool:
        return name in self._manifests.latest().tables or self._layout.exists(
            f"{name}.parquet"
        )

    def table(self, name: str) -> Table:
        """Return a table's metadata, including its schema, format and current folders."""
        if table := self._manifests.latest().tables.get(name):
            return table
        external = f"{name}.parquet"
        if not self._layout.exists(external):
            raise NoSuchTableError(f"there is no table {name} in {self.location}")
        return Table(
            self.spark.read.parquet(self._layout.path(external)).schema.jsonValue(),
            "parquet",
            [external],
        )

    def read(self, name: str, fallback_schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the returned DataFrame.

        If the table is missing, return an empty DataFrame with ``fallback_schema``, or raise if none is given.
        """
        if fallback_schema is not None and name not in self:
            return empty(self.spark, fallback_schema)
        return self._layout.read(self.table(name))

    def read_matching(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read the rows whose ``key`` occurs in ``df``. A missing table yields no rows, with the schema of ``df``.

        If the table is bucketed by a column of ``key``, only the matching buckets are scanned. Unmatched rows are
        filtered out before any shuffle. For an upserted table, ``key`` must be a subset of the upsert key.
        """
        if name not in self:
            return empty(self.spark, df.schema)
        table = self.table(name)
        keys = Lookup.of(df.select(*key).distinct())
        column = table.lookup_column(key)
        return self._layout.read(
            table,
            column and Buckets.of_rows(table, column, keys.rows),
            build_key_filter(keys),
        )

    def read_sections(self, name: str, values: Iterable[int | None]) -> DataFrame:
        """Read the given partitions of a table written by ``Commit.replace_sections``, pruning the rest."""
        table = self.table(name)
        selected = set(map(str, values))
        return self._layout.read(
            replace(
                table, folders=[p for p in table.folders if section_of(p) in selected]
            )
        )

    def lookup(self, name: str, column: str, values: Iterable[int | str]) -> DataFrame:
        """Return the rows whose ``column`` is in a small set of ``values``.

        If the table is bucketed by that column, only the matching buckets are scanned. Their files are
        sorted by it, so Parquet and ORC can also skip most pages.
        """
        table = self.table(name)
        values = sorted(set(values))
        buckets = (
            Buckets.of_values(table, column, values)
            if column in table.lookup_by
            else None
        )
        return self._layout.read(table, buckets).where(col(column).isin(values))

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest marker value committed by ``Commit.mark``."""
        return self._manifests.latest().marks.get(name, default)

    def model_path(self, name: str) -> str:
        """Return the path of the latest model committed by ``Commit.save_model``."""
        return self._layout.path(self.table(name).folders[0])

    def superseded(
        self, before: float = math.inf, tables: Collection[str] | None = None
    ) -> list[str]:
        """List committed folders that were replaced ``before`` an epoch time, optionally limited to ``tables``.

        Never includes current table data, in-progress writes or external files.
        """
        history = map(
            self._manifests.read, range(1, self._manifests.latest().number + 1)
        )
        retired = [
            folder
            for manifest in history
            if manifest.time < before
            for folder in manifest.retired
        ]
        selected = [
            folder
            for folder in retired
            if tables is None or folder.split("/")[0] in tables
        ]
        return sorted(map(self._layout.path, filter(self._layout.exists, selected)))

    def expire(
        self, before: float = math.inf, tables: Collection[str] | None = None
    ) -> list[str]:
        """Delete the ``superseded`` folders written by this instance and return those remaining from earlier runs.

        Paths known only from a manifest are never deleted; that cleanup is left to the file system's owner.
        """
        for folder in self._made.keys() & self.superseded(before, tables):
            self._made.pop(folder).discard()
        return self.superseded(before, tables)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes, then execute and commit them atomically if the block exits without an error."""
        with scratch_scope():
            commit = Commit(self, self._layout, self._manifests)
            yield commit
            self._made |= {folder.path: folder for folder in commit.finish()}

    def publish(
        self, name: str, df: DataFrame, lookup_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a single table in its own commit and read it back."""
        with self.commit() as commit:
            commit.replace(name, df, lookup_by)
        return self.read(name)

    def commit_once(
        self, log_name: str, step_id: int | str, write_fn: Callable[[Commit], Any]
    ) -> bool:
        """Run ``write_fn`` in a commit unless ``step_id`` is already logged in ``log_name``. Return whether it ran.

        The log entry is part of the same commit, so a crash at any point can neither lose nor duplicate the step.
        """
        with self.commit() as commit:
            if is_new := commit.log_step(log_name, step_id):
                write_fn(commit)
        return is_new


class Commit:
    """Staged writes that become visible atomically; see ``Store.commit``. Each table can be written only once."""

    def __init__(self, store: Store, layout: Layout, manifests: Manifests):
        self.store = store
        self._layout = layout
        self._manifests = manifests
        self._started_from = manifests.latest()
        self._tables: dict[str, Table] = {}
        self._marks: dict[str, Any] = {}
        self._writes: list[Callable[[], None]] = []
        self._folders: list[UniqueFolder] = []

    def replace(self, name: str, df: DataFrame, lookup_by: Sequence[str] = ()) -> None:
        """Overwrite the whole table, storing one bucketed copy per integer or string column in ``lookup_by``."""
        self._add_rows(name, self._new_table(df, lookup_by), df)

    def retain(self, name: str, row_filter: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table, keeping only the rows returned by ``row_filter``.

        Each lookup copy is rebuilt from its current version, which preserves the bucketing and avoids a shuffle.
        """
        existing = self.store.table(name)
        if existing.changes or not existing.lookup_by:
            self.replace(
                name, row_filter(self._layout.read(existing)), existing.lookup_by
            )
            return
        folder = self._new_folder(name, "rows")
        table = replace(existing, format=self.store.format, folders=[folder], key=[])
        copies = {
            column: row_filter(self._layout.read_copy(existing, column))
            for column in existing.lookup_by
        }
        write_fn = partial(self._layout.write_for_lookup, table, gather=False)
        self._set(
            name,
            table,
            *[partial(write_fn, df, folder, column) for column, df in copies.items()],
        )

    def append(self, name: str, df: DataFrame, lookup_by: Sequence[str] = ()) -> None:
        """Append rows to the table. If it does not exist, create it bucketed by ``lookup_by``."""
        table = (
            self.store.table(name)
            if name in self.store
            else self._new_table(df, lookup_by)
        )
        if table.key:
            raise ValueError(f"{name} holds one row per {table.key}; upsert into it")
        df = _cast_to_table_schema(df, table)
        if len(table.folders) >= MOST_APPENDS:
            # Only compact a folder into one at least twice its size, which bounds write amplification.
            sizes = [self._layout.size(folder) for folder in table.folders]
            compact_from = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(sizes),
            )
            df = self._layout.read(
                replace(table, folders=table.folders[compact_from:])
            ).union(df)
            table = replace(table, folders=table.folders[:compact_from])
        self._add_rows(name, table, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        lookup_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``df`` by ``key`` and delete the keys in ``removed``.

        Keys must be unique across ``df`` and ``removed``. Only the changes are written, so cost scales with their
        size rather than the table's. If the table does not exist, it is created and bucketed by ``lookup_by``.
        """
        key = list(key)
        if name not in self.store:
            self._add_rows(name, replace(self._new_table(df, lookup_by), key=key), df)
            return
        table = self.store.table(name)
        if table.key not in ([], key):
            raise ValueError(f"{name} is addressed by {table.key}, not by {key}")
        changes = _cast_to_table_schema(df, table).withColumn("_removed", lit(False))
        if removed is not None:
            changes = union_by_name(
                [changes, removed.select(*key, lit(True).alias("_removed"))]
            )
        changes = changes.withColumn("_change", lit(len(table.changes)))
        if len(table.changes) < MOST_CHANGE_SETS:
            self._add_changes(name, replace(table, key=key), changes)
        else:
            self._fold_changes(name, replace(table, key=key), changes)

    def replace_sections(
        self, name: str, df: DataFrame, column: str, keep_others: bool = True
    ) -> None:
        """Partition by an integer ``column``, by default overwriting only the partitions present in ``df``."""
        table = (
            self.store.table(name)
            if keep_others and name in self.store
            else self._new_table(df)
        )
        if not all(map(section_of, table.folders + table.changes)):
            raise ValueError(f"{name} is not stored in sections")
        folder = self._new_folder(name, "rows")

        def write_partitions() -> None:
            self._layout.write_by_value(
                table, _cast_to_table_schema(df, table), folder, column
            )
            new_partitions = filter(section_of, self._layout.children(folder))
            partitions = {
                section_of(path): path for path in (*table.folders, *new_partitions)
            }
            self._tables[name] = replace(table, folders=list(partitions.values()))

        self._set(name, table, write_partitions)

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends or upserts. Value-partitioned tables never need this."""
        table = self.store.table(name)
        if not any(map(section_of, table.folders)):
            self._add_rows(
                name,
                replace(table, folders=[], changes=[]),
                self._layout.read(table).hint("rebalance"),
            )

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted MLlib model in this commit. Use ``Store.model_path`` to locate it."""
        folder = self._new_folder(name, "model")
        write_fn = partial(model.save, self._layout.path(folder))
        self._set(name, Table(StructType().jsonValue(), "model", [folder]), write_fn)

    def mark(self, name: str, value: Any) -> None:
        """Set a marker: a small JSON value committed with the tables, such as the last processed batch."""
        self._marks[name] = value

    def log_step(self, log_name: str, step_id: int | str) -> bool:
        """Record ``step_id`` in the ``log_name`` marker and return whether it is new.

        The marker holds only the latest step. Each earlier step has its own small file, so manifests do not grow.
        Setting the marker to ``None`` resets the log.
        """
        state = self.store.mark(log_name) or {"series": uuid.uuid4().hex, "last": None}

        def get_step_path(step: int | str) -> str:
            return f"_steps/{state['series']}/{hashlib.sha256(repr(step).encode()).hexdigest()}"

        if step_id == state["last"] or self._layout.exists(get_step_path(step_id)):
            return False
        if state["last"] is not None:
            with suppress(FileExistsError):
                self._layout.files.create_text(
                    self._layout.path(get_step_path(state["last"])), str(state["last"])
                )
        self.mark(log_name, state | {"last": step_id})
        return True

    def write_out(self) -> None:
        """Run pending writes concurrently without committing. If any fails, delete all of this commit's folders."""
        pending_writes, self._writes = self._writes, []
        try:
            run_concurrently(self.store.spark, pending_writes)
        except BaseException:
            for folder in self._folders:
                folder.discard()
            raise

    def preview(self, name: str) -> DataFrame:
        """Flush pending writes and read a staged table for validation or further processing before the commit."""
        self.write_out()
        return self._layout.read(self._tables[name])

    def finish(self) -> list[UniqueFolder]:
        """Flush pending writes, commit the manifest and return the folders created."""
        self.write_out()
        if self._tables or self._marks:
            self._manifests.add(self._started_from, self._tables, self._marks)
        return self._folders

    def _set(self, name: str, table: Table, *writes: Callable[[], None]) -> None:
        if name in self._tables:
            raise ValueError(f"{name} is written twice in one commit")
        self._tables[name] = table
        self._writes += writes

    def _new_table(self, df: DataFrame, lookup_by: Sequence[str] = ()) -> Table:
        return Table(
            df.schema.toNullable().jsonValue(),
            self.store.format,
            lookup_by=list(lookup_by),
        )

    def _new_folder(self, name: str, prefix: str) -> str:
        folder = UniqueFolder(self._layout.files, self._layout.path(name), prefix)
        self._folders.append(folder)
        return f"{name}/{folder.name}"

    def _add_rows(self, name: str, table: Table, df: DataFrame) -> None:
        if table.lookup_by and not table.folders:
            table = replace(
                table,
                buckets=self.store.lookup_buckets
                or _buckets_for(estimate_input_bytes(df)),
            )
        folder = self._new_folder(name, "rows")
        copy_writes = [
            partial(self._layout.write_for_lookup, table, df, folder, column)
            for column in table.lookup_by
        ]
        writes = copy_writes or [partial(self._layout.write, table, df, folder)]
        self._set(name, replace(table, folders=[*table.folders, folder]), *writes)

    def _add_changes(
        self, name: str, table: Table, changes: DataFrame, by: str | None = None
    ) -> None:
        folder = self._new_folder(name, "changes")
        write_fn = (
            partial(self._layout.write_for_lookup, column=by)
            if by
            else self._layout.write
        )
        self._set(
            name,
            replace(table, changes=[*table.changes, folder]),
            partial(write_fn, table, changes, folder),
        )

    def _fold_changes(self, name: str, table: Table, new_changes: DataFrame) -> None:
        """Compact all change sets into one, or merge them into the base data once they reach a quarter of its size."""
        changes = self._layout.read_changes(table).unionByName(new_changes)
        base_table = replace(table, changes=[])
        if 4 * self._layout.size(*table.changes) < self._layout.size(*table.folders):
            compacted_changes = get_latest_changes(changes, table.key).withColumn(
                "_change", lit(0)
            )
            self._add_changes(
                name, base_table, compacted_changes, by=table.lookup_column(table.key)
            )
        else:
            merged_df = apply_upserts(self._layout.read(base_table), changes, table.key)
            self._add_rows(name, replace(base_table, folders=[]), merged_df)


def _buckets_for(size: int) -> int:
    return min(max(math.ceil(size / BUCKET_BYTES), FEWEST_BUCKETS), MOST_BUCKETS)


def _cast_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    """Reorder and cast ``df`` to the table's schema. Values that cannot be cast fail the write."""
    if set(df.columns) != set(table.schema.names):
        raise ValueError(
            f"the table has the columns {table.schema.names}, not {df.columns}"
        )
    return df.to(table.schema)
