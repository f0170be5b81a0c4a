"""Near-duplicate classes from ProbMinHash sketches, banding and exact verification.

Two documents are linked if the probability Jaccard similarity of their weighted word shingles reaches the threshold,
and a class is a connected group of links. Documents that agree in a whole band of their sketches share a bucket. No
bucket is capped and no pair within one is written out: its members are compared in bounded tiles, first by sketch
and then exactly, and a tile reports only the links that join two classes.

A crowded bucket is thinned first. Its members are compared with one drawn leader, which puts a crowd of copies into
one class at linear cost, and members of that class are never tiled against each other.

Texts are read whole. Texts shorter than a shingle match only if their words are equal, and null, empty and blank texts
form one class. A similarity equal to the threshold links. Of rows that repeat an id, the greatest text counts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sign,
    struct,
    substring,
    when,
    xxhash64,
)

from reeltally.llm.batches import (
    Batches,
    RaggedArray,
    lengths_to_bounds,
    map_partitions,
    map_slices,
    run_bounds,
    whole_groups,
)
from reeltally.llm.corpus import deduplicate_by_id, texts
from reeltally.llm.heavy_hitters import with_group_summary
from reeltally.llm.probminhash import similarities, sketches, weighted_shingles
from reeltally.llm.words import hash_words
from reeltally.operators.frames import union_by_name
from reeltally.operators.graphs import connected_components
from reeltally.operators.joins import (
    Lookup,
    build_bloom_filter,
    lookup_join,
    shuffle_partitions,
)
from reeltally.workspace import materialize, scratch_scope

FOLLOWERS_PER_JOB = 16
WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Likeness:
    """At the defaults, about one pair in 15,000 is missed at the threshold, and one in a million at 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5
    # The side of a tile. It bounds the memory of a task and never changes the result.
    tile: int = 256

    @property
    def registers(self) -> int:
        return self.bands * self.band_width

    @property
    def least_agreement(self) -> float:
        """Sketches that agree in fewer registers lie 4.5 standard deviations below the threshold."""
        return self.registers * self.threshold - 4.5 * math.sqrt(
            self.registers * self.threshold * (1 - self.threshold)
        )


def near_duplicate_classes(
    docs: DataFrame, likeness: Likeness = Likeness()
) -> DataFrame:
    """Each ``doc_id``, its ``class_id``, which is the smallest id of its class, and whether it is that ``kept`` one."""
    corpus = texts(deduplicate_by_id(docs))
    classed = corpus.select("doc_id").join(_classes(corpus, likeness), "doc_id", "left")
    class_id = coalesce("class_id", "doc_id")
    return classed.withColumns(
        {"class_id": class_id, "kept": col("doc_id") == class_id}
    )


def drop_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """The row with the smallest id of each class, with all its columns."""
    docs = deduplicate_by_id(docs)
    copies = _classes(texts(docs), likeness).where(col("doc_id") != col("class_id"))
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")


def _classes(corpus: DataFrame, likeness: Likeness) -> DataFrame:
    """``doc_id`` and ``class_id`` of the documents that have a link."""

    def sketch(batch: pa.RecordBatch):
        rows = sketches(
            weighted_shingles(hash_words(batch["text"]), likeness.shingle_words),
            likeness.registers,
        )
        return (
            batch["doc_id"],
            RaggedArray(
                rows.ravel(), np.arange(len(rows) + 1) * likeness.registers
            ).pack(),
        )

    def to_words(batch: pa.RecordBatch):
        return batch["doc_id"], hash_words(batch["text"]).pack()

    with scratch_scope() as scope:
        sketched = materialize(map_slices(corpus, sketch, "doc_id long, sketch binary"))
        members = materialize(_bucket_members(sketched, likeness))
        suspects = build_bloom_filter(members.select("doc_id").distinct())(corpus)
        words = materialize(map_slices(suspects, to_words, "doc_id long, words binary"))
        crowded = col("size") > likeness.tile
        crowds, links = _prune_by_leaders(members.where(crowded), words, likeness)
        few = members.where(~crowded).withColumns(
            {"class_id": col("doc_id"), "outsiders": col("size")}
        )
        tiles = _tiles(
            crowds.unionByName(few, allowMissingColumns=True).join(sketched, "doc_id"),
            likeness.tile,
        )
        return scope.keep(
            _assign_class_ids(
                [
                    *links,
                    _verify_candidates(
                        _filter_candidates(tiles, likeness), words, likeness
                    ),
                ]
            )
        )


def _bucket_members(sketched: DataFrame, likeness: Likeness) -> DataFrame:
    """``bucket, doc_id, size, band`` for buckets of two or more. Of those with the same members, the first stays."""
    width = 2 * likeness.band_width
    keys = [
        xxhash64(lit(band), substring("sketch", band * width + 1, width))
        for band in range(likeness.bands)
    ]
    banded = sketched.select("doc_id", posexplode(array(*keys)).alias("band", "key"))
    sized = with_group_summary(
        banded, "key", {"size": count("*"), "bucket": bit_xor(xxhash64("doc_id"))}
    )
    return (
        sized.where(col("size") > 1)
        .groupBy("bucket", "doc_id", "size")
        .agg(F.min("band").alias("band"))
    )


def _prune_by_leaders(
    members: DataFrame, words: DataFrame, likeness: Likeness
) -> tuple[DataFrame, list[DataFrame]]:
    """Link members to leaders for as long as that halves the pairs that tiles would have to compare.

    Returns the links, and the members with their ``class_id``, the ``main`` class of their bucket and its number of
    ``outsiders``. Buckets that have become one class are left out.
    """
    classed = members.withColumn("class_id", col("doc_id"))
    links = []
    pairs_before = math.inf
    while True:
        draw = struct(
            xxhash64("doc_id", lit(len(links))).alias("draw"),
            "doc_id",
            "class_id",
            "size",
        )
        classes = classed.groupBy("bucket", "class_id").agg(
            count("*").alias("count"), F.min(draw).alias("leader")
        )
        mixed = classes.groupBy("bucket").agg(
            F.max(struct("count", "class_id"))["class_id"].alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.min("leader").alias("leader"),
        )
        mixed = Lookup.of(mixed.where(col("outsiders") > 0))
        standing = mixed.join(classed, "bucket", stored=True)
        size = col("leader.size").cast("double")
        pairs, rows = mixed.rows.agg(
            F.sum(size * col("outsiders")), F.sum(size)
        ).first()
        if not pairs or pairs <= rows * likeness.tile or pairs > pairs_before / 2:
            return standing.drop("leader"), links
        following = standing.where(col("class_id") != col("leader.class_id"))
        links.append(
            materialize(_verify_candidates(_with_leaders(following), words, likeness))
        )
        # Any member can name a class here; only the final classes are named by their smallest id.
        moved = classed.join(links[-1].toDF("doc_id", "joined"), "doc_id", "left")
        classed = materialize(
            moved.withColumn("class_id", coalesce("joined", "class_id")).drop("joined")
        )
        pairs_before = pairs


def _with_leaders(members: DataFrame) -> DataFrame:
    """Jobs in which each document meets one of its leaders."""
    chosen = members.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    share = pmod(xxhash64("doc_id"), ceil(col("leader.size") / FOLLOWERS_PER_JOB))
    job = xxhash64("leader", share).alias("job")
    # Each follower comes as a class of its own, so that it gets a link of its own to move by.
    followers = chosen.select(
        job,
        "doc_id",
        expr("doc_id AS class_id"),
        array("leader.doc_id").alias("partners"),
    )
    leaders = chosen.select(job, "leader.doc_id", "leader.class_id").distinct()
    return followers.union(leaders.withColumn("partners", array()))


def _tiles(members: DataFrame, tile: int) -> DataFrame:
    """Deal each bucket into blocks, outsiders first, and copy each block to every pair of blocks with an outsider."""
    outer = ceil(col("outsiders") / tile)
    blocks = col("blocks")
    inside = col("class_id").eqNullSafe(col("main"))
    draw = xxhash64("doc_id")
    placed = (
        members.withColumn(
            "blocks", outer + ceil((col("size") - col("outsiders")) / tile)
        )
        .withColumn(
            "block",
            when(inside, outer + pmod(draw, blocks - outer)).otherwise(
                pmod(draw, outer)
            ),
        )
        .withColumn(
            "other",
            explode(sequence(lit(0), when(inside, outer).otherwise(blocks) - 1)),
        )
    )
    job = xxhash64("bucket", least("block", "other"), greatest("block", "other")).alias(
        "job"
    )
    side = sign(col("block") - col("other")).cast("int").alias("side")
    return placed.select(job, side, "band", "doc_id", "class_id", "sketch")


def _filter_candidates(tiles: DataFrame, likeness: Likeness) -> DataFrame:
    """The members of each tile whose sketches are close to another's, with the ``partners`` to verify.

    A pair counts only in the first band that it shares.
    """

    def close_pairs(
        rows: np.ndarray, sides: np.ndarray, classes: np.ndarray, band: int
    ):
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        equal = rows[left, None] == rows[right]
        open_pairs = (classes[left, None] != classes[right]) & (
            (left[:, None] < right) | (sides[right] > 0)
        )
        one, other = np.nonzero(
            open_pairs
            & (equal.sum(axis=2, dtype=np.uint16) >= likeness.least_agreement)
        )
        first = (
            equal[one, other]
            .reshape(-1, likeness.bands, likeness.band_width)
            .all(axis=2)
            .argmax(axis=1)
            == band
        )
        return left[one[first]], right[other[first]]

    def screen(batches: Batches):
        for batch in whole_groups(batches, "job"):
            jobs, sides, bands, ids, classes = (
                column.to_numpy() for column in batch.columns[:5]
            )
            rows = RaggedArray.unpack(batch["sketch"], "<u2").values.reshape(
                len(batch), -1
            )
            found = []
            for start, end in itertools.pairwise(run_bounds(jobs)):
                one, other = close_pairs(
                    rows[start:end], sides[start:end], classes[start:end], bands[start]
                )
                for row in np.union1d(one, other):
                    found.append(
                        (
                            jobs[start],
                            ids[start + row],
                            classes[start + row],
                            ids[start + other[one == row]],
                        )
                    )
            yield list(zip(*found))

    return map_partitions(
        _partition_by_job(tiles),
        screen,
        "job long, doc_id long, class_id long, partners array<long>",
    )


def _verify_candidates(
    jobs: DataFrame, words: DataFrame, likeness: Likeness
) -> DataFrame:
    """Links from a document ``a`` to the class ``b`` of a partner. Each text travels once to a job."""

    def verify(batches: Batches):
        for batch in whole_groups(batches, "job"):
            ids = batch["doc_id"].to_numpy()
            classes = batch["class_id"].to_numpy()
            partners = RaggedArray(
                batch["partners"].flatten().to_numpy(),
                lengths_to_bounds(batch["partners"].value_lengths()),
            )
            hashed = RaggedArray.unpack(batch["words"], "<u4")
            links = []
            for start, end in itertools.pairwise(run_bounds(batch["job"].to_numpy())):
                wanted = partners.rows(start, end)
                pairs = RaggedArray(
                    np.searchsorted(ids[start:end], wanted.values), wanted.bounds
                )
                for row, other in _spanning_links(
                    hashed.rows(start, end), pairs, classes[start:end], likeness
                ):
                    links.append((ids[start + row], classes[start + other]))
            yield list(zip(*links))

    return map_partitions(
        _partition_by_job(jobs.join(words, "doc_id")), verify, "a long, b long"
    )


def _spanning_links(
    words: RaggedArray, partners: RaggedArray, classes: np.ndarray, likeness: Likeness
) -> Iterator[tuple[int, int]]:
    """The similar pairs of a row and a partner that join two classes. Pairs that are already joined are skipped."""
    classes = classes.copy()
    pairs = np.stack([partners.owners(), partners.values])
    # Long texts are shingled a bounded number at a time, for each pair of such parts in turn.
    parts = (words.bounds[:-1] // WORDS_PER_BATCH)[pairs]
    for part in np.unique(turns := parts[0] << 32 | parts[1]):
        rows, local = np.unique(pairs[:, turns == part], return_inverse=True)
        bags = weighted_shingles(words.take(rows), likeness.shingle_words)
        for start, end in itertools.pairwise(run_bounds(local[0])):
            row = rows[local[0, start]]
            others = local[1, start:end]
            if len(others := others[classes[rows[others]] != classes[row]]):
                for other in rows[
                    others[
                        similarities(bags, local[0, start], others)
                        >= likeness.threshold - 1e-9
                    ]
                ]:
                    if classes[other] != classes[row]:
                        classes[classes == classes[other]] = classes[row]
                        yield row, other


def _partition_by_job(rows: DataFrame) -> DataFrame:
    # A fixed partition count stops adaptive execution from merging jobs whose input looks small.
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), "job"
    ).sortWithinPartitions("job", "doc_id")


def _assign_class_ids(links: list[DataFrame]) -> DataFrame:
    components = connected_components(union_by_name(links))
    lowest = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return lookup_join(components, lowest, "component", stored=True).selectExpr(
        "node AS doc_id", "class_id"
    )
