"""Headerless delimited text files, validated line by line.

The format has no quoting or escaping, and an empty field is an empty string. Spark's CSV reader would strip
quotes and turn empty fields into nulls, so lines are read whole and split with column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    replace,
    size,
    split,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructType

from reeltally import schemas
from reeltally.functions.text import parse_decimal, parse_integer, trim
from reeltally.sources import site
from reeltally.sources.files import Files


@dataclass(frozen=True)
class LineFormat:
    """The input format and target table of one record type."""

    kind: str
    delimiter: str
    schema: StructType
    table: str
    lookup_by: tuple[str, ...]


MOVIE_LINES = LineFormat("movie", "^", schemas.MOVIE, site.MOVIES, ("mid",))
RATING_LINES = LineFormat("rating", ",", schemas.RATING, site.RATINGS, ("mid", "uid"))
TAG_LINES = LineFormat("tag", ",", schemas.TAG, site.TAGS, ("mid", "uid"))
LINE_FORMATS = {
    line_format.kind: line_format
    for line_format in (MOVIE_LINES, RATING_LINES, TAG_LINES)
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all text files in a folder, as ``source_file`` and ``raw_line``.

    A file too large to write in one piece may be supplied as part files in a ``source_file=<name>`` folder.
    """
    return _lines(spark, spark.read, path)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the same columns as ``read_lines``, processing each file once when it lands in ``folder``."""
    return _lines(spark, spark.readStream, folder)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``raw_line`` values to text files partitioned by ``source_file``, readable by ``read_lines``."""
    lines.select("source_file", "raw_line").write.mode("append").partitionBy(
        "source_file"
    ).text(folder)


def check_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse every line into ``source_file``, the record's fields, ``reason`` and ``raw_line``.

    For a valid line the last two are null. Otherwise ``reason`` is ``short`` if a field is missing, or the name
    of the first numeric field that fails to parse. Extra trailing fields are ignored.
    """
    num_fields = len(line_format.schema)
    delimiter = "".join(c if c.isalnum() else "\\" + c for c in line_format.delimiter)
    parsed = lines.withColumn(
        "_fields", split("raw_line", delimiter, num_fields + 1)
    ).select(
        "source_file",
        "raw_line",
        (size("_fields") < num_fields).alias("_is_short"),
        *[
            _parse(get("_fields", i), field.dataType).alias(field.name)
            for i, field in enumerate(line_format.schema)
        ],
    )
    reason = when(col("_is_short"), "short")
    for field in line_format.schema:
        if field.dataType != schemas.TEXT:
            reason = reason.when(col(field.name).isNull(), field.name)
    return parsed.withColumn("reason", reason).select(
        "source_file",
        *line_format.schema.names,
        "reason",
        when(col("reason").isNotNull(), col("raw_line")).alias("raw_line"),
    )


def good_rows(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, each with its source file."""
    return validated.where(col("reason").isNull()).drop("reason", "raw_line")


def bad_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines in their raw form, for the supplier to fix."""
    # A filter would be pushed down below the parsing step and re-split each line for every field it references.
    reason = explode(when(col("reason").isNotNull(), array("reason")))
    return validated.select("source_file", "raw_line", reason.alias("reason"))


def _parse(text: Column, data_type: DataType) -> Column:
    return {
        schemas.LONG: parse_integer,
        schemas.DOUBLE: parse_decimal,
        schemas.TEXT: trim,
    }[data_type](text)


def _lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    # Split on line feeds only. Carriage returns are trimmed as whitespace, which also handles CRLF files.
    reader = reader.option("lineSep", "\n")
    if Files(spark, path).any_match(f"{path}/source_file=*"):
        df = reader.schema("value string, source_file string").text(path)
        file_name = coalesce("source_file", lit(""))
    else:
        df = reader.schema("value string").text(path)
        file_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
    return df.select(file_name.alias("source_file"), col("value").alias("raw_line"))
