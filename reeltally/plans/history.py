"""Maintain an SCD Type 2 history of movie records, so that the catalogue can be read as of any batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from reeltally.analytics.catalogue import deduplicate_movies
from reeltally.operators.ranking import greatest_per_key
from reeltally.plans.incremental import batch_log
from reeltally.plans.load import quarantine_table_name
from reeltally.plans.upserts import get_missing_id_rows
from reeltally.schemas import MOVIE, MOVIE_FIELDS
from reeltally.sources.store import Commit, Store
from reeltally.workspace import materialize

HISTORY = "catalogue_history"


def init_history(commit: Commit, movies: DataFrame) -> None:
    """Publish version 1 of every movie, with a null ``from_batch`` and, as the current version, a null ``to_batch``."""
    commit.replace(
        HISTORY,
        _open_versions(deduplicate_movies(movies), lit(1), None, array()),
        lookup_by=["mid"],
    )
    commit.mark(batch_log(HISTORY), None)


def merge_into_history(store: Store, batch: DataFrame, batch_no: int) -> bool:
    """Add a version for each new or changed movie from its latest update in ``batch``, listing the ``changed`` fields.

    Only newly opened and closed versions are written. Updates without a ``mid`` are quarantined. Returns
    ``False`` without writing if the batch has already been merged.
    """

    def write(commit: Commit) -> None:
        updates = greatest_per_key(batch.dropna(subset="mid"), ["mid"], ["seq"]).select(
            MOVIE.names
        )
        current = store.read_matching(HISTORY, batch, ["mid"]).where(
            col("to_batch").isNull()
        )
        joined = updates.join(
            current.select("mid", struct("*").alias("before")), "mid", "left"
        )
        is_new = col("before").isNull()
        field_diffs = [
            when(~is_new & ~col(name).eqNullSafe(col("before")[name]), name)
            for name in MOVIE_FIELDS
        ]
        compared = joined.withColumn("changed", array_compact(array(field_diffs)))
        changes = materialize(compared.where(is_new | (size("changed") > 0)))
        new_versions = _open_versions(
            changes, zeroifnull("before.version") + 1, batch_no, col("changed")
        )
        closed_versions = (
            changes.where(~is_new)
            .select("before.*")
            .withColumn("to_batch", lit(batch_no))
        )
        commit.upsert(
            HISTORY, new_versions.unionByName(closed_versions), ["mid", "version"]
        )
        commit.append(
            quarantine_table_name(HISTORY),
            get_missing_id_rows(batch, "mid", lit(batch_no)),
        )

    return store.commit_once(batch_log(HISTORY), batch_no, write)


def catalogue_as_of(store: Store, batch_no: int) -> DataFrame:
    """Return a snapshot of the catalogue after ``batch_no`` was applied, with one record per movie."""
    has_started = col("from_batch").isNull() | (col("from_batch") <= batch_no)
    not_ended = col("to_batch").isNull() | (col("to_batch") > batch_no)
    return store.read(HISTORY).where(has_started & not_ended).select(MOVIE.names)


def _open_versions(
    records: DataFrame, version: Column, batch_no: int | None, changed_fields: Column
) -> DataFrame:
    validity_range = lit(batch_no).cast("int").alias("from_batch"), lit(None).cast(
        "int"
    ).alias("to_batch")
    changed_fields = changed_fields.cast("array<string>").alias("changed")
    return records.select(
        "mid", version.alias("version"), *validity_range, *MOVIE_FIELDS, changed_fields
    )
