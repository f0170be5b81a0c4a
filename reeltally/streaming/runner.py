"""Exactly-once streaming writes to a store, and replay of archived batches through a streaming job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reeltally.sources.store import Commit, Store
from reeltally.workspace import materialize, scratch_folder, scratch_scope

# Without a watermark, state is unbounded. RocksDB stores it on disk instead of the heap and checkpoints only changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files arriving in ``path`` as a stream. The jobs also accept any other streaming source."""
    return spark.readStream.schema(schema).parquet(path)


def publish_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Commit, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch to the store using ``write_batch``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes available data and stops.
    Spark retries the last micro-batch after a crash, so the batch ID is committed with the data to make writes
    idempotent. The checkpoint is kept in the store under ``name`` because the two are only valid together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.commit() as commit:
            # Materializing runs the stateful part of the plan exactly once and moves the rows to the store's session,
            # where adaptive query execution is enabled and size statistics are available.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id > store.mark(f"streams/{name}", -1):
                write_batch(commit, materialized_df)
                commit.mark(f"streams/{name}", batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{store.location}/_streams/{name}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB settings the caller has not already set.

    A query copies the session config when it starts, so the settings are only needed during startup.
    """
    with _start_lock:
        missing_keys = [
            key for key in ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def replay(
    start_query: Callable[..., StreamingQuery], *sources: Sequence[DataFrame]
) -> None:
    """Replay archived data through a streaming job, passing ``start_query`` one stream per source.

    Each source is a sequence of batches. Each round writes one batch per source, then runs the query to completion.
    """
    spark = sources[0][0].sparkSession
    with scratch_scope():
        input_paths = [scratch_folder(spark, "inbox").path for _ in sources]
        for batches in zip(*sources, strict=True):
            for df, path in zip(batches, input_paths):
                df.write.mode("append").parquet(path)
            start_query(
                *[
                    read_feed(spark, path, df.schema)
                    for df, path in zip(batches, input_paths)
                ]
            ).awaitTermination()
