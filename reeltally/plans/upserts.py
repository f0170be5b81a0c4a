"""Upsert whole documents into a stored table by id, and look up rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64

from reeltally.operators.frames import union_by_name
from reeltally.operators.ranking import greatest_per_key
from reeltally.plans.incremental import BatchId, batch_log
from reeltally.plans.load import quarantine_table_name
from reeltally.sources.delimited import RATING_LINES, TAG_LINES
from reeltally.sources.store import Store


def deliveries(changes: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_no, batch)`` for each batch in ``changes``, in arrival order."""
    for (batch_no,) in sorted(changes.select("batch_no").distinct().collect()):
        yield batch_no, changes.where(col("batch_no") == batch_no)


def upsert_documents(
    store: Store,
    table: str,
    batch: DataFrame,
    id_column: str,
    order_by: Sequence[str] = (),
    batch_id: BatchId | None = None,
) -> None:
    """Upsert ``batch`` into ``table`` by id, replacing matched documents in full, including with null values.

    Rows are deduplicated by id, keeping the greatest by the ``order_by`` columns, which are not stored. Rows without
    an id are quarantined as JSON, once per ``batch_id``, which defaults to a checksum of the batch.
    The table is created if it does not exist, and replaying a batch is idempotent.
    """
    deduplicated = greatest_per_key(
        batch.where(col(id_column).isNotNull()), [id_column], order_by
    ).drop(*order_by)
    batch_id = _checksum(batch) if batch_id is None else batch_id
    with store.commit() as commit:
        commit.upsert(table, deduplicated, [id_column])
        if commit.log_step(batch_log(quarantine_table_name(table)), batch_id):
            commit.append(
                quarantine_table_name(table),
                get_missing_id_rows(batch, id_column, lit(batch_id)),
            )


def get_missing_id_rows(
    batch: DataFrame, id_column: str, batch_id: Column
) -> DataFrame:
    """Return the rows with a null id as quarantine records, each with its ``batch_id`` and a JSON ``doc``."""
    rejected = batch.where(col(id_column).isNull())
    return rejected.select(
        batch_id.cast("string").alias("batch_id"), to_json(struct("*")).alias("doc")
    )


def _checksum(batch: DataFrame) -> str:
    return str(
        batch.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20)"))).first()[0]
    )


def with_change_status(
    after: DataFrame, before: DataFrame, id_column: str
) -> DataFrame:
    """Add a ``status`` to ``after`` by comparing it with ``before``: ``inserted``, ``updated`` or ``unchanged``."""
    document = struct(*after.columns)
    status = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == document, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select(id_column, document.alias("_before")), id_column, "left"
    )
    return joined.select(*after.columns, status.alias("status"))


def store_activity(store: Store, ratings: DataFrame, tags: DataFrame) -> None:
    """Store already typed ratings and tags with the same lookup keys that a file load uses."""
    with store.commit() as commit:
        commit.replace(RATING_LINES.table, ratings, RATING_LINES.lookup_by)
        commit.replace(TAG_LINES.table, tags, TAG_LINES.lookup_by)


def lookup_activity(store: Store, column: str, keys: Iterable[int]) -> DataFrame:
    """Return all stored ratings and tags for a small set of movies (``mid``) or users (``uid``)."""
    keys = list(keys)
    matches = union_by_name(
        store.lookup(line_format.table, column, keys).withColumn(
            "table_name", lit(line_format.kind)
        )
        for line_format in (RATING_LINES, TAG_LINES)
    )
    return matches.select("table_name", "uid", "mid", "score", "tag", "ts")
