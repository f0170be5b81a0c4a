"""Publish statistics and search documents directly from external sources to external targets, bypassing the store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from reeltally import schemas
from reeltally.analytics.catalogue import deduplicate_movies, with_tags
from reeltally.analytics.genres import genre_members
from reeltally.analytics.tags import distinct_tags
from reeltally.operators.frames import run_concurrently
from reeltally.plans.documents import DOCUMENTS
from reeltally.plans.load import quarantine_table_name
from reeltally.plans.statistics import (
    AVERAGES,
    COUNTS,
    GENRE_LISTS,
    MONTHLY_COUNTS,
    statistics_tables,
)
from reeltally.sources.external import ExternalTable
from reeltally.sources.json_documents import check_rating_documents
from reeltally.sources.site import DEFAULT_TERMS, MOVIES, RATINGS, TAGS
from reeltally.workspace import materialize, scratch_scope

SOURCES = (RATINGS, MOVIES, TAGS)
TARGETS = (
    COUNTS,
    MONTHLY_COUNTS,
    AVERAGES,
    GENRE_LISTS,
    DOCUMENTS,
    quarantine_table_name(RATINGS),
)


def publish_externally(
    spark: SparkSession,
    tables: Mapping[str, ExternalTable],
    terms: Sequence[str] = DEFAULT_TERMS,
    time_zone: str = "UTC",
    k: int = 10,
) -> None:
    """Read the ``SOURCES`` and overwrite the ``TARGETS``, using the format and options given for each in ``tables``.

    Invalid rating documents go to the quarantine target. Sources are validated before anything is written.
    Every target write is attempted; any failure is then raised with the name of its target.
    """
    if missing := [name for name in (*SOURCES, *TARGETS) if name not in tables]:
        raise ValueError(f"no format and options for {missing}")
    movies = tables[MOVIES].read(spark, schemas.MOVIE)
    tags = tables[TAGS].read(spark, schemas.TAG)

    def write_target(name: str) -> None:
        try:
            tables[name].replace(results[name])
        except Exception as error:
            error.add_note(f"while writing {name}")
            raise

    with scratch_scope():
        validated = materialize(
            check_rating_documents(tables[RATINGS].read_documents(spark))
        )
        is_valid = col("reason").isNull()
        results = statistics_tables(
            validated.where(is_valid), genre_members(movies, terms), time_zone, k
        ) | {
            DOCUMENTS: with_tags(deduplicate_movies(movies), distinct_tags(tags)),
            quarantine_table_name(RATINGS): validated.where(~is_valid).select(
                "doc", "reason"
            ),
        }
        run_concurrently(spark, [partial(write_target, name) for name in TARGETS])
