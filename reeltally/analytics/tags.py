"""Aggregations of user-assigned movie tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    desc,
    sort_array,
)

from reeltally.functions.text import LIST_SEPARATOR, trim_and_lower
from reeltally.operators.ranking import top_k


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Return each movie's distinct non-null tags, preserving case, whitespace and empty strings."""
    return tags.select("mid", "tag").where(col("tag").isNotNull()).distinct()


def tag_lists(deduplicated_tags: DataFrame) -> DataFrame:
    """Aggregate ``distinct_tags`` output into one pipe-delimited ``tags`` string per movie, sorted by code point.

    The input was deduplicated in a shuffle on movie and tag, which spreads heavily tagged movies across partitions.
    Each task therefore collects only the text that appears in its output.
    """
    joined = array_join(sort_array(collect_list("tag")), LIST_SEPARATOR)
    return deduplicated_tags.groupBy("mid").agg(joined.alias("tags"))


def folded_tags(tags: DataFrame) -> DataFrame:
    """Trim and lowercase tags so that variants are counted together, dropping rows with a null or empty tag."""
    return tags.withColumn("tag", trim_and_lower("tag")).where(col("tag") != "")


def tag_users(tags: DataFrame) -> DataFrame:
    """Return the number of distinct ``users`` per movie and normalized tag."""
    return (
        folded_tags(tags)
        .groupBy("mid", "tag")
        .agg(count_distinct("uid").alias("users"))
    )


def top_tags(tags: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's top ``k`` tags by user count, with the ``share`` of its taggers who applied each one."""
    tagger_counts = (
        folded_tags(tags).groupBy("mid").agg(count_distinct("uid").alias("taggers"))
    )
    ranked = top_k(tag_users(tags), ["mid"], [desc("users"), "tag"], k).join(
        tagger_counts, "mid"
    )
    return ranked.select(
        "mid", "pos", "tag", "users", (col("users") / col("taggers")).alias("share")
    )
