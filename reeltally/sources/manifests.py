"""Versioned store manifests. The latest manifest lists the folders that hold the current tables."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql.types import StructType

from reeltally.sources.files import Files

_publish_lock = threading.Lock()


class ConflictError(RuntimeError):
    """Raised when a concurrent job has committed the same table or progress marker."""


@dataclass(frozen=True)
class Table:
    """Table metadata recorded in a manifest.

    ``folders`` hold the base data and ``changes`` hold the upserts that override it by ``key``; both are relative to
    the store root. Each data folder has one copy per ``lookup_by`` column, split into ``buckets`` hash buckets.
    """

    columns: dict
    format: str
    folders: list[str] = field(default_factory=list)
    lookup_by: list[str] = field(default_factory=list)
    buckets: int = 0
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def lookup_column(self, key: Collection[str]) -> str | None:
        """Return the first bucketing column that is part of ``key``, or ``None`` if there is none."""
        return next((column for column in self.lookup_by if column in key), None)


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a store's tables and job progress markers, committed at ``time``.

    ``retired`` lists the folders that the previous snapshot referenced and this one no longer does.
    """

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    time: float = 0.0
    retired: list[str] = field(default_factory=list)


class Manifests:
    """An append-only log of immutable JSON manifests in ``folder``, numbered consecutively from 1."""

    def __init__(self, files: Files, folder: str):
        self._files = files
        self._folder = folder
        self._last_seen = Manifest()

    def latest(self) -> Manifest:
        """Find the latest manifest by exponential search, since a long-running stream writes too many to list."""
        manifest = self._last_seen
        version, stride = manifest.number, 1
        while stride:
            if self._files.exists(self._path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > manifest.number:
            manifest = self._last_seen = self.read(version)
        return manifest

    def read(self, version: int) -> Manifest:
        content = json.loads(self._files.read_text(self._path(version)))
        return Manifest(
            **content
            | {
                "tables": {
                    name: Table(**entry) for name, entry in content["tables"].items()
                }
            }
        )

    def add(
        self,
        base_manifest: Manifest,
        tables: Mapping[str, Table],
        marks: Mapping[str, Any],
    ) -> None:
        """Commit the tables and markers, raising ``ConflictError`` if any has changed since ``base_manifest``."""
        with _publish_lock:
            latest = self.latest()
            conflicts = [
                name
                for name in tables
                if base_manifest.tables.get(name) != latest.tables.get(name)
            ]
            conflicts += [
                name
                for name in marks
                if base_manifest.marks.get(name) != latest.marks.get(name)
            ]
            if conflicts:
                raise ConflictError(
                    f"another job published {conflicts} while this one was running"
                )
            merged_tables = {**latest.tables, **tables}
            retired = sorted(
                _written_folders(latest.tables) - _written_folders(merged_tables)
            )
            new_manifest = Manifest(
                latest.number + 1,
                merged_tables,
                {**latest.marks, **marks},
                time.time(),
                retired,
            )
            self._files.create_text(
                self._path(new_manifest.number), json.dumps(asdict(new_manifest))
            )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"


def _written_folders(tables: Mapping[str, Table]) -> set[str]:
    """Return the ``<table>/<write>`` folders fully or partly in use, excluding external files at the store root."""
    paths = (
        folder.split("/")
        for table in tables.values()
        for folder in table.folders + table.changes
    )
    return {"/".join(path[:2]) for path in paths if len(path) > 1}
