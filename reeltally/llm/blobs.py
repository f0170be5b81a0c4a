"""Direct binary file I/O from Spark tasks, on any file system that PyArrow supports.

Each task attempt writes uniquely named files and emits the names as rows. Spark commits the rows of exactly one
attempt, and readers open only the files listed there, so failed or retried tasks cannot corrupt or duplicate data.
"""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
from pyarrow import fs


def create(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``directory`` and return its name and output stream."""
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    name = uuid.uuid4().hex + suffix
    return name, filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_file(directory: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(directory)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    if "://" in directory and not directory.startswith("file:"):
        return fs.FileSystem.from_uri(directory)
    return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", directory))
