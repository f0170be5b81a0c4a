"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor, and tells the optimizer its true size, so
the jobs use one wherever a result is read more than once or an iteration ends.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.files import Files, UniqueFolder


class ScratchScope:
    """Tracks the scratch folders created inside a ``scratch_scope`` block."""

    def __init__(self, enclosing: ScratchScope | None):
        self._enclosing = enclosing
        self.folders: list[UniqueFolder] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the enclosing scope so the result survives this scope's cleanup."""
        token = _scope.set(self._enclosing)
        try:
            return materialize(rows)
        finally:
            _scope.reset(token)


_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Track the scratch folders created inside the block and delete them on exit."""
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for folder in scope.folders:
            folder.discard()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, a local session falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reeltally-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> UniqueFolder:
    """Return a unique subfolder of the shared folder, to be cleaned up by the active ``scratch_scope``, if any."""
    parent = shared_folder(spark)
    folder = UniqueFolder(Files(spark, parent), parent, f"reeltally-{label}")
    if scope := _scope.get():
        scope.folders.append(folder)
    return folder


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back with ``spark`` (default: the DataFrame's session)."""
    return _write(rows, spark or rows.sparkSession, compression)[0]


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table along with its size in bytes."""
    materialized_df, folder = _write(rows, rows.sparkSession)
    return materialized_df, folder.size()


def _write(
    rows: DataFrame, spark: SparkSession, compression: str | None = None
) -> tuple[DataFrame, UniqueFolder]:
    folder = scratch_folder(spark, "table")
    rows.write.parquet(folder.path, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder.path), folder
