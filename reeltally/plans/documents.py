"""Build the search documents: one per movie, with its catalogue fields and all its tags.

A tag may contain the pipe delimiter, so a document's ``tags`` string cannot be split back into tags. The distinct
tags are therefore stored in a separate table, which allows new tags to be merged without a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reeltally.analytics.catalogue import deduplicate_movies, with_tags
from reeltally.analytics.tags import distinct_tags
from reeltally.operators.frames import union_by_name
from reeltally.sources.site import Site
from reeltally.sources.store import Commit, Store
from reeltally.workspace import materialize

DOCUMENTS = "search_documents"
DOCUMENT_TAGS = "search_document_tags"
LAST_REFRESH = "search_documents_last_refresh"


def rebuild_documents(store: Store, target: Store | None = None) -> None:
    """Overwrite all documents in ``target``, which defaults to ``store``. No previous documents remain visible."""
    site = Site(store)
    with (target or store).commit() as commit:
        write_documents(commit, site.movies, site.tags)


def write_documents(commit: Commit, movies: DataFrame, tags: DataFrame) -> None:
    """Overwrite the search documents and their distinct tags as part of ``commit``."""
    unique_tags = materialize(distinct_tags(tags))
    commit.replace(
        DOCUMENTS, with_tags(deduplicate_movies(movies), unique_tags), lookup_by=["mid"]
    )
    commit.replace(DOCUMENT_TAGS, unique_tags, lookup_by=["mid"])


def refresh_documents(store: Store, new_tags: DataFrame) -> DataFrame:
    """Update only the documents with new tags, and return their ``old_tags``, ``tags`` and ``added`` count."""
    with store.commit() as commit:
        changed_docs, added_tags = write_document_changes(commit, new_tags)
        added_counts = added_tags.groupBy("mid").agg(count("*").alias("added"))
        commit.replace(
            LAST_REFRESH,
            changed_docs.select("mid", "old_tags", "tags").join(added_counts, "mid"),
        )
    return store.read(LAST_REFRESH)


def write_document_changes(
    commit: Commit, new_tags: DataFrame, new_records: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Upsert the documents that have new tags or a new catalogue record (at most one record per movie).

    Returns the changed documents, with ``old_tags`` for those whose record was not replaced, and the added tags.
    Only the affected movies' buckets are read. Tags of a movie that has no document yet are stored for when it arrives.
    """
    store = commit.store
    incoming_tags = materialize(distinct_tags(new_tags))
    affected = (
        incoming_tags
        if new_records is None
        else incoming_tags.select("mid").union(new_records.select("mid"))
    )
    existing_tags = materialize(store.read_matching(DOCUMENT_TAGS, affected, ["mid"]))
    added_tags = materialize(
        incoming_tags.join(existing_tags, ["mid", "tag"], "left_anti")
    )

    records = store.read_matching(DOCUMENTS, added_tags, ["mid"]).withColumnRenamed(
        "tags", "old_tags"
    )
    if new_records is not None:
        records = union_by_name(
            [records.join(new_records, "mid", "left_anti"), new_records]
        )
    changed_docs = materialize(
        with_tags(records, existing_tags.unionByName(added_tags))
    )
    commit.upsert(DOCUMENTS, changed_docs.drop("old_tags"), ["mid"])
    commit.append(DOCUMENT_TAGS, added_tags)
    return changed_docs, added_tags
