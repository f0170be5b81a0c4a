"""Schemas for the site's records, and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()

MOVIE_FIELDS = (
    "name",
    "descr",
    "timelong",
    "issue",
    "shoot",
    "languages",
    "genres",
    "actors",
    "directors",
)


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def change_schema(schema: StructType) -> StructType:
    """Prepend the change feed columns to ``schema``: ``batch_no`` identifies the batch and ``seq`` orders its rows."""
    return StructType(record(seq=LONG, batch_no=INT).fields + schema.fields)


MOVIE = record(mid=LONG, **dict.fromkeys(MOVIE_FIELDS, TEXT))
RATING = record(uid=LONG, mid=LONG, score=DOUBLE, ts=LONG)
TAG = record(uid=LONG, mid=LONG, tag=TEXT, ts=LONG)
PERSON = record(id=LONG, name=TEXT, address=TEXT)
CLOSURE = record(uid=LONG)
GENRE_TERM = record(genre=TEXT)
TEXT_LINE = record(source_file=TEXT, raw_line=TEXT)
JSON_DOCUMENT = record(doc=TEXT)


class SchemaError(ValueError):
    """Raised when a required column is missing or its type cannot be widened to the expected type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` by column name and select only those columns, in schema order.

    Spark would fill a missing column with nulls, and every statistic built on it would be silently wrong,
    so it is an error here. Integers keep the width they were stored with.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise SchemaError(
            f"missing columns {missing}; the table has {list(actual_types)}"
        )
    columns = []
    for field in schema:
        actual = actual_types[field.name]
        expected = field.dataType
        if actual == expected or (
            isinstance(actual, IntegralType) and isinstance(expected, IntegralType)
        ):
            columns.append(col(field.name))
        elif isinstance(actual, NumericType) and expected == DOUBLE:
            columns.append(col(field.name).cast(expected))
        else:
            raise SchemaError(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    return df.select(columns)
