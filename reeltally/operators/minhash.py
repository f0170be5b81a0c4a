"""Near-duplicate set detection with MinHash locality-sensitive hashing (LSH), avoiding an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reeltally.operators.joins import (
    Lookup,
    lookup_join,
    max_rows_per_task,
    get_tile_size,
    tiled_join,
)
from reeltally.operators.ranking import number_rows
from reeltally.operators.similarity import dot_products
from reeltally.operators.sparse_search import ROUNDING_TOLERANCE
from reeltally.workspace import materialize


def near_duplicate_sets(
    members: DataFrame, threshold: float, min_size: int, miss_rate: float = 0.01
) -> DataFrame:
    """Return set pairs ``a`` < ``b`` with at least ``min_size`` elements each and Jaccard ``overlap`` >= ``threshold``.

    ``members`` must be unique by ``id`` and ``feature``, and should be materialized. MinHash LSH generates candidate
    pairs, which are then verified exactly. ``miss_rate`` is the false negative rate at the threshold; more similar
    pairs are missed far less often. Identical sets are deduplicated before the search and are never missed.
    """
    fingerprint = ["size", "hash_0", "hash_1"]
    sets = materialize(
        members.groupBy("id")
        .agg(
            count("*"), *[bit_xor(xxhash64(lit(seed), "feature")) for seed in range(2)]
        )
        .toDF("id", *fingerprint)
        .where(col("size") >= min_size)
    )
    canonical_sets = Lookup.of(
        sets.groupBy(fingerprint).agg(
            F.min("id").alias("original"), count("*").alias("copies")
        )
    )
    sizes = canonical_sets.select(col("original").alias("id"), "size")
    elements = sizes.join(members, "id")

    buckets = materialize(
        _minhash_buckets(
            elements,
            *_choose_lsh_bands(canonical_sets.rows.count(), threshold, miss_rate),
        )
    )
    buckets = _without_crowds(buckets, elements, threshold)
    candidates = tiled_join(
        buckets.toDF("bucket", "a", "size_a"),
        buckets.toDF("bucket", "b", "size_b"),
        ["bucket"],
    )
    passes_size_filter = least("size_a", "size_b") >= greatest("size_a", "size_b") * (
        threshold - ROUNDING_TOLERANCE
    )
    intersections = dot_products(
        candidates.where(passes_size_filter),
        members.withColumn("weight", lit(1)),
        sizes,
    )
    jaccard = col("product") / (col("size_a") + col("size_b") - col("product"))
    scored_pairs = intersections.select(
        "a", "b", col("product").alias("common"), jaccard.alias("overlap")
    )
    exact_duplicates = canonical_sets.rows.where(col("copies") > 1).select(
        "original", "original", "size", lit(1.0)
    )
    matches = Lookup.of(
        scored_pairs.where(col("overlap") >= threshold).union(exact_duplicates)
    )

    # Duplicates share their canonical set's matches, so these joins only expand the matches into result rows.
    id_mapping = canonical_sets.join(sets, fingerprint).select("original", "id")
    pairs = tiled_join(
        matches.join(id_mapping.toDF("a", "one"), "a"),
        id_mapping.toDF("b", "other"),
        ["b"],
    )
    return pairs.where((col("a") != col("b")) | (col("one") < col("other"))).select(
        least("one", "other").alias("a"),
        greatest("one", "other").alias("b"),
        "common",
        "overlap",
    )


def _choose_lsh_bands(
    num_sets: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Each hash reduces random collisions about tenfold, so larger inputs use more hashes per band.
    """
    hashes_per_band = max(4, math.ceil(math.log10(num_sets + 1)))
    band_miss_rate = 1 - threshold**hashes_per_band
    return (
        math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
    ), hashes_per_band


def _minhash_buckets(
    elements: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Compute one LSH ``bucket`` per set and band, after repartitioning by set and salting large sets."""
    salt = pmod(
        xxhash64("feature"),
        ceil(col("size") / max_rows_per_task(elements.sparkSession)),
    )
    min_hashes = [
        F.min(xxhash64("band", lit(seed), "feature")) for seed in range(hashes_per_band)
    ]
    return (
        elements.repartition("id", salt)
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("id", "size", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .select("bucket", "id", "size")
    )


def _without_crowds(
    buckets: DataFrame, elements: DataFrame, threshold: float
) -> DataFrame:
    """Rebucket the sets in oversized buckets by each of their rarest elements (prefix filtering).

    A bucket becomes oversized when many sets share the same popular elements. Two sets that reach the threshold
    must also share one of the rarest ``1 - threshold`` fraction of their elements, so no matching pair is lost.
    """
    oversized_buckets = (
        buckets.groupBy("bucket")
        .count()
        .where(col("count") > get_tile_size(buckets.sparkSession))
    )
    if oversized_buckets.isEmpty():
        return buckets
    oversized_lookup = Lookup.of(oversized_buckets)
    affected_elements = materialize(
        lookup_join(
            elements,
            oversized_lookup.join(buckets, "bucket").select("id").distinct(),
            "id",
        )
    )
    with_frequency = lookup_join(
        affected_elements, affected_elements.groupBy("feature").count(), "feature"
    )
    is_in_prefix = col("pos") <= col("size") * (1 - threshold + ROUNDING_TOLERANCE) + 1
    prefix_elements = number_rows(with_frequency, ["id"], ["count", "feature"]).where(
        is_in_prefix
    )
    prefix_buckets = prefix_elements.select(xxhash64("feature"), "id", "size")
    return materialize(
        oversized_lookup.join(buckets, "bucket", "left_anti").union(prefix_buckets)
    )
