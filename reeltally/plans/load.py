"""Ingest source files into the store.

Each input is parsed once. Its valid rows and rejected lines are both written from the parsed result and published
in one atomic commit, so a failed load leaves every table unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from reeltally.operators.frames import run_concurrently, union_by_name
from reeltally.operators.joins import lookup_join
from reeltally.sources.delimited import (
    LINE_FORMATS,
    TAG_LINES,
    bad_lines,
    check_lines,
    good_rows,
    read_lines,
)
from reeltally.sources.json_documents import check_rating_documents
from reeltally.sources.store import Commit, Store
from reeltally.workspace import materialize

TAG_DOCUMENTS = "tag_documents"
EXPORTED_RATINGS = "exported_ratings"


class OnBadLine(Enum):
    """How to handle a malformed line: skip the line, skip its file or fail the load."""

    SKIP_LINE = "skip-line"
    SKIP_FILE = "skip-file"
    FAIL = "fail"


class BadLineError(ValueError):
    """Raised when a malformed line is found under ``OnBadLine.FAIL``."""


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for records rejected from ``table``."""
    return f"{table}_rejected"


def file_report_table_name(table: str) -> str:
    """Return the name of the table listing the files of a ``SKIP_FILE`` load, with one bad line per failed file."""
    return f"{table}_files"


def load_files(
    store: Store, paths: Mapping[str, str], on_bad_line: OnBadLine = OnBadLine.SKIP_LINE
) -> None:
    """Overwrite stored tables from the text files at ``paths``, which maps ``movie``, ``rating`` or ``tag`` to a path.

    The store determines the location and the storage format. All tables are optimized for lookups by movie, and
    ratings and tags for lookups by user as well.
    """
    with store.commit() as commit:
        write_load(commit, paths, on_bad_line)


def write_load(
    commit: Commit,
    paths: Mapping[str, str],
    on_bad_line: OnBadLine = OnBadLine.SKIP_LINE,
) -> None:
    """Load the files at ``paths`` as part of an existing commit. See ``load_files``."""
    spark = commit.store.spark
    parse_tasks = [
        partial(
            materialize, check_lines(read_lines(spark, paths[kind]), LINE_FORMATS[kind])
        )
        for kind in paths
    ]
    for kind, validated in zip(paths, run_concurrently(spark, parse_tasks)):
        line_format = LINE_FORMATS[kind]
        valid_rows = good_rows(validated)
        rejected = bad_lines(validated)
        if on_bad_line is OnBadLine.FAIL and (line := rejected.first()):
            raise BadLineError(
                f"bad line in {line.source_file}: {line.reason}: {line.raw_line!r}"
            )
        if on_bad_line is OnBadLine.SKIP_FILE:
            file_report = materialize(_file_report(validated))
            valid_files = file_report.where(col("bad_lines") == 0).select("source_file")
            valid_rows = lookup_join(
                valid_rows, valid_files, "source_file", "left_semi", stored=True
            )
            commit.replace(file_report_table_name(line_format.table), file_report)
        commit.replace(line_format.table, valid_rows, line_format.lookup_by)
        commit.replace(quarantine_table_name(line_format.table), rejected)


def load_summary(store: Store) -> DataFrame:
    """Return per-table counts of loaded rows, rejected lines, and distinct movies and users."""
    rows = union_by_name(
        store.read(table).withColumns(
            {"table_name": lit(kind), "is_loaded": lit(table == line_format.table)}
        )
        for kind, line_format in LINE_FORMATS.items()
        for table in (line_format.table, quarantine_table_name(line_format.table))
    )
    totals = rows.groupBy("table_name").agg(
        count_if("is_loaded").alias("loaded"),
        count_if(~col("is_loaded")).alias("rejected"),
        count_distinct("mid").alias("movies"),
        count_distinct("uid").alias("users"),
    )
    table_names = store.spark.range(1).select(
        explode(lit(list(LINE_FORMATS))).alias("table_name")
    )
    summary = table_names.join(totals, "table_name", "left").fillna(0)
    return summary.withColumn("users", when(col("table_name") != "movie", col("users")))


def refused_lines(lines_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the raw lines of each record type and return those a load would reject, without loading anything."""
    return union_by_name(
        bad_lines(check_lines(lines, LINE_FORMATS[kind])).select(
            lit(kind).alias("table_name"), "*"
        )
        for kind, lines in lines_by_kind.items()
    )


def append_tags(store: Store, path: str) -> None:
    """Append tags from the text files at ``path`` to the tag documents. They have no key, so reruns add duplicates."""
    with store.commit() as commit:
        validated = materialize(check_lines(read_lines(store.spark, path), TAG_LINES))
        commit.append(TAG_DOCUMENTS, good_rows(validated).drop("source_file"))
        commit.append(quarantine_table_name(TAG_DOCUMENTS), bad_lines(validated))


def load_rating_documents(store: Store, docs: DataFrame) -> None:
    """Overwrite the exported ratings with the valid JSON documents, and quarantine the invalid ones."""
    with store.commit() as commit:
        validated = materialize(check_rating_documents(docs))
        is_valid = col("reason").isNull()
        commit.replace(
            EXPORTED_RATINGS, validated.where(is_valid).drop("reason", "doc")
        )
        commit.replace(
            quarantine_table_name(EXPORTED_RATINGS),
            validated.where(~is_valid).select("doc", "reason"),
        )


def _file_report(validated: DataFrame) -> DataFrame:
    counts = validated.groupBy("source_file").agg(
        count("*").alias("n_lines"), count("reason").alias("bad_lines")
    )
    examples = (
        bad_lines(validated)
        .groupBy("source_file")
        .agg(F.max("raw_line").alias("bad_line"))
    )
    return counts.join(examples, "source_file", "left")
