"""Helpers for normalizing document DataFrames, shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from reeltally.operators.ranking import top_k


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.where(col("doc_id").isNotNull())


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full ``row`` as a struct, so temporary columns cannot collide with input columns."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, the one whose text sorts last. Text is shuffled only if duplicate ids exist."""
    if drop_null_ids(docs).groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return drop_null_ids(docs)
    return top_k(wrap_rows_in_struct(docs), ["doc_id"], [desc("row.text")], 1).select(
        "row.*"
    )
