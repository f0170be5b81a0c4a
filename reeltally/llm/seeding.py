"""Anchor generation: pair each occurrence of a word k-mer (seed) with an earlier occurrence of the same k-mer."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from reeltally.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    ranges,
    run_bounds,
    slices,
    whole_groups,
)
from reeltally.llm.heavy_hitters import with_group_summary
from reeltally.llm.words import hash_words, shingles
from reeltally.operators.joins import shuffle_partitions
from reeltally.workspace import materialize

# Approximate bytes of text per bucket. Each bucket's seeds are sorted in memory.
BUCKET_BYTES = 4 << 20

# A seed that occurs more often than this in one batch slice is a hot key and is spread across tasks.
CROWD = 16

# Seeds a task buffers per bucket before flushing, and the cap on its total buffered seeds.
PACK_SEEDS, MOST_HELD_SEEDS = 1 << 11, 1 << 22


def first_anchors(seeds: DataFrame) -> DataFrame:
    """Return each repeat of a ``hash`` with the ``source_doc_id`` and relative ``shift`` of its first occurrence."""
    position = struct("doc_id", "start")
    duplicates = with_group_summary(seeds, "hash", {"first": F.min(position)}).where(
        col("first") != position
    )
    source_cols = {
        "source_doc_id": col("first.doc_id"),
        "shift": col("first.start") - col("start"),
    }
    return duplicates.withColumns(source_cols).drop("hash", "first")


def all_anchors(seeds: DataFrame) -> DataFrame:
    """Like ``first_anchors``, but return a row for every occurrence of the ``hash`` in an earlier document."""
    sources = seeds.select(
        "hash", col("doc_id").alias("source_doc_id"), col("start").alias("place")
    )
    pairs = seeds.join(sources, "hash").where(col("source_doc_id") < col("doc_id"))
    return pairs.select(
        "doc_id", "start", "source_doc_id", (col("place") - col("start")).alias("shift")
    )


def corpus_anchors(corpus: DataFrame, width: int) -> DataFrame:
    """Compute ``first_anchors`` for all k-mers of ``width`` words in the corpus.

    There is one seed per word and most are unique, so seeds are shuffled in packed blocks per bucket and only
    duplicates become rows. For a hot key, only its first occurrence in a slice goes to its bucket. The rest pass
    through negative buckets, keep their ``hash``, and are matched to the global first occurrence afterwards.
    """
    num_buckets = (
        corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // BUCKET_BYTES + 1

    def assign_buckets(batch: pa.RecordBatch):
        batch = batch.sort_by("doc_id")
        kmers = shingles(hash_words(batch["text"]), width)
        hashes = (kmers.values % np.uint64(num_buckets << 32)).view(np.int64)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), kmers.lengths)
        starts = ranges(0, kmers.lengths)
        order = np.argsort(hashes)
        runs = run_bounds(hashes[order])
        bucket_ids = hashes >> 32
        is_first_hot = np.zeros(len(hashes), bool)
        for run in np.flatnonzero(np.diff(runs) > CROWD):
            hot_rows = np.sort(order[runs[run] : runs[run + 1]])
            is_first_hot[hot_rows[0]], bucket_ids[hot_rows[1:]] = (
                True,
                -1 - doc_ids[hot_rows[1:]] % num_buckets,
            )
        return bucket_ids.astype(np.min_scalar_type(-num_buckets)), np.stack(
            [hashes, doc_ids, starts, is_first_hot]
        )

    def pack_partition(batches: Batches):
        return in_packs(
            map(assign_buckets, slices(batches, "text")),
            min(PACK_SEEDS * num_buckets, MOST_HELD_SEEDS),
        )

    def find_bucket_anchors(bucket: int, seeds: np.ndarray):
        if bucket >= 0:
            order = np.argsort(seeds[0])
            sizes = np.diff(run_bounds(seeds[0][order]))
            hashes, doc_ids, starts, is_first_hot = seeds.take(
                order[np.repeat(sizes > 1, sizes)], axis=1
            )
            runs = run_bounds(hashes)[:-1]
            sizes = sizes[sizes > 1]
            sources = np.repeat(np.minimum.reduceat(doc_ids, runs), sizes)
            source_starts = np.repeat(
                np.minimum.reduceat(
                    np.where(doc_ids == sources, starts, 1 << 31), runs
                ),
                sizes,
            )
            dup_rows = np.flatnonzero((doc_ids != sources) | (starts != source_starts))
            dup_rows = dup_rows[np.argsort(doc_ids[dup_rows])]
            yield pa.nulls(len(dup_rows)), doc_ids[dup_rows], starts[dup_rows], sources[
                dup_rows
            ], (source_starts - starts)[dup_rows]
            hot_seeds = seeds[:3, seeds[3] > 0]
            first_occurrences = np.unique(
                np.stack([hashes, sources, source_starts])[:, is_first_hot > 0], axis=1
            )
            seeds = np.hstack(
                [
                    first_occurrences,
                    hot_seeds[:, ~np.isin(hot_seeds[0], first_occurrences[0])],
                ]
            )
        yield *np.ascontiguousarray(seeds[:3]), *[pa.nulls(seeds.shape[1])] * 2

    def find_partition_anchors(batches: Batches):
        for batch in whole_groups(batches, "bucket"):
            bucket_ids = batch["bucket"].to_numpy()
            for begin, end in itertools.pairwise(run_bounds(bucket_ids)):
                blocks = batch["seeds"][begin:end].to_pylist()
                yield from find_bucket_anchors(
                    bucket_ids[begin],
                    np.hstack([_unpack(block, 4) for block in blocks]),
                )

    packed_seeds = map_partitions(corpus, pack_partition, "bucket int, seeds binary")
    partitioned = packed_seeds.repartition(
        min(shuffle_partitions(corpus.sparkSession), num_buckets // 8 + 1), "bucket"
    )
    schema = "hash long, doc_id long, start int, source_doc_id long, shift int"
    rows = materialize(
        map_partitions(
            partitioned.sortWithinPartitions("bucket"), find_partition_anchors, schema
        ),
        compression="zstd",
    )
    hot_key_rows = rows.where(col("hash").isNotNull()).select("hash", "doc_id", "start")
    return (
        rows.where(col("hash").isNull())
        .drop("hash")
        .unionByName(first_anchors(hot_key_rows))
    )


def in_packs(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], buffer_size: int
) -> Iterator[Columns]:
    """Buffer ``(bucket_ids, seeds)`` chunks and emit one packed block per bucket on reaching ``buffer_size`` seeds.

    Slice and bucket counts both grow with the corpus, so blocks per (slice, bucket) would shrink at a fixed cost each.
    """

    def flush():
        bucket_ids, seeds = map(np.hstack, zip(*buffer))
        buffer.clear()
        order = np.argsort(bucket_ids, kind="stable")
        runs = [
            order[begin:end]
            for begin, end in itertools.pairwise(run_bounds(bucket_ids[order]))
        ]
        return [int(bucket_ids[run[0]]) for run in runs], [
            _pack(seeds.take(run, axis=1)) for run in runs
        ]

    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(bucket_ids) for bucket_ids, _ in buffer) >= buffer_size:
            yield flush()
    if buffer:
        yield flush()


def _pack(columns: np.ndarray) -> bytes:
    """Compress equal-length int64 columns, using a byte shuffle to group bytes of the same significance."""
    planes = (
        np.ascontiguousarray(columns, "<i8").view("u1").reshape(len(columns), -1, 8)
    )
    return zstandard.compress(planes.transpose(0, 2, 1).tobytes(), 1)


def _unpack(packed: bytes, num_columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), "u1").reshape(
        num_columns, 8, -1
    )
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[..., 0]
