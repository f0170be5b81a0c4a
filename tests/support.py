"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Force small inputs onto the large-data code paths: disable broadcast joins and treat many keys as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.reeltally.rowsPerTask": "50",
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a new session with isolated temp views and the same config, with ``overrides`` applied."""
    session = spark.newSession()
    for name, value in dict(
        spark.conf.getAll.items() - session.conf.getAll.items(), **overrides or {}
    ).items():
        session.conf.set(name, value)
    return session


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``directory``."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as nested tuples, sorted in an order that ignores floating-point rounding noise."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(_to_nested_tuples, rows),
        key=lambda row: (_sort_key(row, False), _sort_key(row, True)),
    )


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    differences = [
        (a, b) for a, b in zip(actual, expected) if not _is_close(a, b, tolerance)
    ]
    assert (len(actual), differences[:3]) == (len(expected), [])


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value, include_floats: bool) -> str:
    if isinstance(value, tuple):
        return ",".join(_sort_key(element, include_floats) for element in value)
    if isinstance(value, float):
        return f"{value + 0.0:.6g}" if include_floats else ""
    return repr(value)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
