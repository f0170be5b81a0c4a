"""Tokenized corpus storage with one wavelet matrix file per shard, serving as both data and index.

A store is a directory containing ``shards/*.wm`` and a Parquet ``manifest``. The manifest is written last and records
each shard's offset in the global token stream, where documents are concatenated in ascending ``doc_id`` order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reeltally.llm import blobs
from reeltally.llm.batches import (
    Batches,
    Columns,
    RaggedArray,
    CachedBroadcast,
    lengths_to_bounds,
    iter_rows,
    rebatch_by_size,
    map_partitions,
    slices,
)
from reeltally.llm.corpus import texts
from reeltally.llm.tokens import TOKEN_ID_DTYPE, Encoder
from reeltally.llm.wavelet import WaveletMatrix, write_matrix
from reeltally.operators.joins import shuffle_partitions
from reeltally.operators.ranking import running_total
from reeltally.workspace import materialize, scratch_scope

MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_tokens long, start long"
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenStore:
    """Tokenize all texts, append ``end_id`` to each, and write them to a new store.

    A null or empty text is stored as just ``end_id``. Each shard holds about ``shard_tokens`` tokens, and documents
    are never split across shards. Rows with duplicate ids are all stored, ordered by text.
    """
    spark = docs.sparkSession
    encoder = CachedBroadcast(spark, Encoder(tokenizer_path))

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            token_ids = encoder.value.encode(batch["text"], end_id)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids.pack()})

    def write_shards(batches: Batches):
        for shard_index, shard in enumerate(
            rebatch_by_size(
                tokenize_batches(batches),
                "ids",
                shard_tokens * np.dtype(TOKEN_ID_DTYPE).itemsize,
            )
        ):
            doc_ids = shard["doc_id"].to_numpy()
            token_ids = RaggedArray.unpack(shard["ids"], TOKEN_ID_DTYPE)
            file_name, stream = blobs.create(f"{folder}/shards", ".wm")
            with stream:
                write_matrix(
                    stream,
                    token_ids.values,
                    doc_ids=doc_ids,
                    doc_lengths=token_ids.lengths,
                )
            yield [file_name], doc_ids[:1], doc_ids[-1:], [len(token_ids.values)], [
                shard_index
            ]

    ordered = (
        texts(docs)
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with scratch_scope():
        shards = materialize(
            map_partitions(
                ordered, write_shards, MANIFEST_SCHEMA.replace("start", "number")
            )
        )
        shard_offsets = running_total(
            shards, [], ["first_doc_id", "number"], col("n_tokens"), "end"
        )
        manifest = shard_offsets.withColumn("start", col("end") - col("n_tokens")).drop(
            "number", "end"
        )
        manifest.hint("rebalance").write.parquet(f"{folder}/manifest")
    return TokenStore(spark, folder)


class TokenStore:
    """Query interface for an existing store. Each query is a Spark job whose tasks open one shard at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit ints)."""

        def read_documents(matrix: WaveletMatrix, shard_start: int):
            token_ids = RaggedArray(
                matrix.decode(), lengths_to_bounds(matrix.directory["doc_lengths"])
            )
            yield matrix.directory["doc_ids"], shard_start + token_ids.bounds[
                :-1
            ], token_ids.lengths, token_ids.pack()

        return self._map_shards(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``. Shards outside the range are pruned."""

        def read_tokens(matrix: WaveletMatrix, shard_start: int):
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(matrix))
            )
            yield shard_start + positions, matrix.access(positions)

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return self._map_shards(read_tokens, "position long, token long", overlaps)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each ``token``, using two rank queries per bit plane of each shard."""
        tokens = sorted(set(tokens))

        def count_tokens(matrix: WaveletMatrix, _: int):
            yield tokens, list(map(matrix.count, tokens))

        return (
            self._map_shards(count_tokens, "token long, count long")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token in the stream, with its ``doc_id`` and ``offset`` in that document."""

        def find_occurrences(matrix: WaveletMatrix, shard_start: int):
            positions = matrix.select(token, np.arange(matrix.count(token)))
            bounds = lengths_to_bounds(matrix.directory["doc_lengths"])
            doc_indices = np.searchsorted(bounds, positions, side="right") - 1
            yield shard_start + positions, matrix.directory["doc_ids"][
                doc_indices
            ], positions - bounds[doc_indices]

        return self._map_shards(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _map_shards(
        self,
        function: Callable[[WaveletMatrix, int], Iterable[Columns]],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        folder = f"{self._folder}/shards"

        def process_partition(batches: Batches):
            for shard in iter_rows(batches):
                with blobs.open_file(folder, shard["file"]) as file:
                    yield from function(WaveletMatrix(file), shard["start"])

        shards = self.manifest.where(predicate).select("file", "start")
        return map_partitions(
            shards.repartition(shuffle_partitions(self._spark)),
            process_partition,
            schema,
        )
