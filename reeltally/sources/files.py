"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Files:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def any_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def size(self, path: str) -> int:
        """Return the total size in bytes of ``path`` and everything under it."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            self._system.delete(self._path(temp_path), False)
            raise FileExistsError(path)


def remaining_files(df: DataFrame) -> list[str]:
    """Return the input files of ``df`` that still exist."""
    return [
        file
        for file in map(unquote, df.inputFiles())
        if Files(df.sparkSession, file).exists(file)
    ]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the input files of ``df`` from a small sample."""
    files = sorted(map(unquote, df.inputFiles()))
    sample = files[:: len(files) // 8 + 1]
    return (
        sum(Files(df.sparkSession, file).size(file) for file in sample)
        * len(files)
        // max(len(sample), 1)
    )


class UniqueFolder:
    """A uniquely named folder. These are the only folders that are ever deleted, and only by their creator."""

    def __init__(self, fs: Files, parent: str, prefix: str):
        self._files = fs
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def size(self) -> int:
        return self._files.size(self.path)

    def discard(self) -> None:
        self._files._system.delete(self._files._path(self.path), True)
