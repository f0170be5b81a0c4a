"""Pack related documents into training sequences using lexical retrieval.

Each sequence starts with a seed document and is filled with the seed's top unused BM25 neighbours. A document that
overflows is split and its remainder seeds the next sequence, so only the last sequence of each task needs padding.

Terms are token ids, with frequencies computed over the whole corpus. The index is sharded by vocabulary: documents are
sorted by the MinHash signature of their terms and split into shards of equal token count, and each seed searches only
its own shard. Cost is therefore linear in corpus size, and a large group of duplicates simply spans several shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from reeltally.llm.batches import (
    Batches,
    RaggedArray,
    CachedBroadcast,
    rebatch_by_size,
    map_partitions,
    map_slices,
    ranges,
    slices,
    sum_counts,
)
from reeltally.llm.bm25 import BM25Index, inverse_frequencies
from reeltally.llm.corpus import texts
from reeltally.llm.tokens import TOKEN_ID_DTYPE, Encoder
from reeltally.llm.words import mix
from reeltally.operators.joins import shuffle_partitions
from reeltally.workspace import materialize

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PARTS_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, terms binary, times binary, route binary"
ROUTING_HASHES = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill ``window``-token sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers. Sequence ids
    are unique but not consecutive. A long document fills whole sequences by itself, and its last chunk is packed using
    the terms of its full text. Null or empty text yields only ``end_id``, duplicate rows are each packed, and score
    ties go to the document that comes first in its shard.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path)
    vocab_size = max(encoder.vocabulary_size, end_id + 1)
    dtype = "<u2" if vocab_size <= 1 << 16 else TOKEN_ID_DTYPE
    chunks = materialize(
        _parts(
            docs, CachedBroadcast(spark, encoder), end_id, window, vocab_size, dtype
        ),
        compression="zstd",
    )
    last_chunks = chunks.where(col("route").isNotNull())

    def count_doc_frequencies(batches: Batches, counts: np.ndarray) -> None:
        for batch in slices(batches, "terms"):
            counts += np.bincount(
                RaggedArray.unpack(batch["terms"], dtype).values, minlength=vocab_size
            )

    num_docs, total_tokens, full_chunk_tokens = (
        last_chunks.agg(count("*"), F.sum("doc_tokens"), F.sum("start"))
        .fillna(0)
        .first()
    )
    idf_bc = CachedBroadcast(
        spark,
        inverse_frequencies(
            sum_counts(last_chunks.select("terms"), count_doc_frequencies, vocab_size),
            num_docs,
        ),
    )

    def pack_partition(batches: Batches):
        num_packed = 0
        for shard in rebatch_by_size(
            batches, "ids", shard_tokens * np.dtype(dtype).itemsize
        ):
            ids, terms, term_counts = (
                RaggedArray.unpack(shard[name], dtype)
                for name in ("ids", "terms", "times")
            )
            doc_ids, starts, lengths = (
                shard[name].to_numpy() for name in ("doc_id", "start", "doc_tokens")
            )
            index = BM25Index(
                terms,
                term_counts.values,
                lengths * num_docs / total_tokens,
                idf_bc.value,
            )
            order = retrieval_order(index, ids.lengths, num_packed % window, window)
            stream = ids.take(order).astype(TOKEN_ID_DTYPE)
            splits = np.union1d(
                stream.bounds,
                np.arange(-num_packed % window, len(stream.values), window),
            )
            stream_rows = np.searchsorted(stream.bounds, splits[:-1], side="right") - 1
            rows, (sequence, offset) = order[stream_rows], np.divmod(
                num_packed + splits[:-1], window
            )
            doc_columns = (
                doc_ids[rows],
                starts[rows] + splits[:-1] - stream.bounds[stream_rows],
                np.diff(splits),
                lengths[rows],
            )
            # Each task assigns even sequence ids from its own range; odd ids are reserved for full chunks.
            sequence_id = shard["task"][0].as_py() << 34 | 2 * sequence
            yield *doc_columns, sequence_id, offset, RaggedArray(
                stream.values, splits
            ).pack()
            num_packed += len(stream.values)

    def pack_full_chunks(batch: pa.RecordBatch):
        ids = RaggedArray.unpack(batch["ids"], dtype).astype(TOKEN_ID_DTYPE)
        sequence_columns = batch["sequence_id"], np.zeros(len(batch), np.int64)
        return (
            batch["doc_id"],
            batch["start"],
            ids.lengths,
            batch["doc_tokens"],
            *sequence_columns,
            ids.pack(),
        )

    num_partitions = max(
        min(
            shuffle_partitions(spark),
            math.ceil((total_tokens - full_chunk_tokens) / shard_tokens),
        ),
        1,
    )
    partitioned = last_chunks.repartitionByRange(
        num_partitions, "route", "doc_id"
    ).sortWithinPartitions("route", "doc_id", "ids")
    full_chunks = chunks.where(col("route").isNull()).withColumn(
        "sequence_id", 2 * monotonically_increasing_id() + 1
    )
    packed = map_partitions(
        partitioned.withColumn("task", spark_partition_id()),
        pack_partition,
        PIECES_SCHEMA,
    )
    return packed.union(
        map_slices(full_chunks, pack_full_chunks, PIECES_SCHEMA, by="ids")
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into rows of ``sequence_id``, ordered ``doc_ids`` and unpadded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"), ids.alias("ids")
    )


def retrieval_order(
    index: BM25Index, lengths: np.ndarray, filled: int, window: int
) -> np.ndarray:
    """Return the packing order of a shard's documents, given ``filled`` tokens already in the current sequence."""
    order, used = [0], np.arange(len(lengths)) == 0
    filled += lengths[0]
    while len(order) < len(lengths):
        scores = np.where(used, -1, index.scores(order[-1]))
        filled %= window
        while filled < window and len(order) < len(lengths):
            best = int(scores.argmax())
            order.append(best)
            scores[best], used[best] = -1, True
            filled += lengths[best]
    return np.array(order)


def _parts(
    docs: DataFrame,
    encoder_bc: CachedBroadcast[Encoder],
    end_id: int,
    window: int,
    vocab_size: int,
    dtype: str,
) -> DataFrame:
    """Split each document into chunks of at most ``window`` tokens.

    Only the last chunk holds the document's terms, term counts and routing key.
    """

    def chunk_batch(batch: pa.RecordBatch):
        ids = encoder_bc.value.encode(batch["text"], end_id).astype(dtype)
        terms, term_counts = ids.counted(32)
        # Clipping is safe because BM25 term frequency saturates well below the dtype's maximum.
        term_counts = RaggedArray(
            np.minimum(term_counts, np.iinfo(dtype).max).astype(dtype), terms.bounds
        )
        term_hashes = (
            mix(np.arange(ROUTING_HASHES * vocab_size))
            .astype(np.uint16)
            .reshape(ROUTING_HASHES, -1)
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes[terms.values], terms.bounds[:-1])
                for hashes in term_hashes
            ],
            axis=1,
        )
        routing_keys = RaggedArray(
            minhashes.astype(">u2").view(np.uint16).ravel(),
            np.arange(len(ids) + 1) * ROUTING_HASHES,
        )

        chunk_counts = -(-ids.lengths // window)
        rows = np.repeat(np.arange(len(ids)), chunk_counts)
        starts = window * ranges(0, chunk_counts)
        chunk_tokens = RaggedArray(
            ids.values, np.append(ids.bounds[rows] + starts, len(ids.values))
        )
        last_chunk_rows = pa.array(rows, mask=starts + window < ids.lengths[rows])
        summary = (
            column.pack().take(last_chunk_rows)
            for column in (terms, term_counts, routing_keys)
        )
        return (
            batch["doc_id"].take(rows),
            starts,
            ids.lengths[rows],
            chunk_tokens.pack(),
            *summary,
        )

    return map_slices(texts(docs), chunk_batch, _PARTS_SCHEMA)
