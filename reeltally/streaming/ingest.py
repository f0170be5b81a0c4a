"""Streaming ingestion of rating files, user documents, tags and catalogue updates into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reeltally import schemas
from reeltally.operators.frames import union_by_name
from reeltally.operators.ranking import greatest_per_key
from reeltally.plans.documents import DOCUMENTS, write_document_changes
from reeltally.plans.load import quarantine_table_name
from reeltally.plans.upserts import get_missing_id_rows
from reeltally.sources.delimited import (
    RATING_LINES,
    LineFormat,
    bad_lines,
    check_lines,
    good_rows,
    stream_lines,
)
from reeltally.sources.store import Commit, Store
from reeltally.streaming.runner import publish_stream
from reeltally.workspace import materialize

VERSION_COLUMNS = ("batch_no", "seq")
DOCUMENT_VERSIONS = "search_document_versions"


def load_stream(
    store: Store,
    folder: str,
    layout: LineFormat = RATING_LINES,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest text files as they land in ``folder``, appending valid lines to their table and quarantining the rest."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append(layout.table, good_rows(batch_df), layout.lookup_by)
        commit.append(quarantine_table_name(layout.table), bad_lines(batch_df))

    validated_df = check_lines(stream_lines(store.spark, folder), layout)
    return publish_stream(validated_df, store, layout.table, write_batch, every)


def init_versioned_table(
    commit: Commit, table: str, documents: DataFrame, id_column: str
) -> None:
    """Write the initial documents for ``upsert_stream`` with null versions, so any update supersedes them."""
    null_version = {"batch_no": lit(None).cast("int"), "seq": lit(None).cast("long")}
    commit.replace(table, documents.withColumns(null_version), lookup_by=[id_column])


def upsert_stream(
    store: Store,
    updates: DataFrame,
    table: str,
    id_column: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert documents by ID, storing ``batch_no`` and ``seq`` as the version so stale updates are ignored."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert(
            table,
            drop_stale_updates(store, table, batch_df, id_column),
            [id_column],
            lookup_by=[id_column],
        )
        commit.append(
            quarantine_table_name(table),
            get_missing_id_rows(batch_df, id_column, col("batch_no")),
        )

    return publish_stream(updates, store, table, write_batch, every)


def search_documents_stream(
    store: Store, tags: DataFrame, movie_updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update existing search documents from new tags and versioned catalogue records.

    Both streams feed one query, so there is a single writer and their interleaving does not matter.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        updates = batch_df.where(~col("is_tag")).select(movie_updates.columns)
        fresh_updates = materialize(
            drop_stale_updates(store, DOCUMENT_VERSIONS, updates, "mid")
        )
        write_document_changes(
            commit, batch_df.where("is_tag"), fresh_updates.select(schemas.MOVIE.names)
        )
        commit.upsert(
            DOCUMENT_VERSIONS,
            fresh_updates.select("mid", *VERSION_COLUMNS),
            ["mid"],
            lookup_by=["mid"],
        )
        commit.append(
            quarantine_table_name(DOCUMENTS),
            get_missing_id_rows(updates, "mid", col("batch_no")),
        )

    changes = union_by_name(
        [
            tags.select("mid", "tag", lit(True).alias("is_tag")),
            movie_updates.withColumn("is_tag", lit(False)),
        ]
    )
    return publish_stream(changes, store, DOCUMENTS, write_batch, every)


def drop_stale_updates(
    store: Store, table: str, updates: DataFrame, id_column: str
) -> DataFrame:
    """Return the latest update for each non-null ID, unless the stored version is the same or newer."""
    latest_df = greatest_per_key(
        updates.where(col(id_column).isNotNull()), [id_column], VERSION_COLUMNS
    )
    stored_df = store.read_matching(table, updates, [id_column])
    joined_df = latest_df.join(
        stored_df.select(id_column, struct(*VERSION_COLUMNS).alias("held")),
        id_column,
        "left",
    )
    return joined_df.where(
        col("held").isNull() | (col("held") < struct(*VERSION_COLUMNS))
    ).drop("held")
