"""Cosine similarity and dot products of sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, when

from reeltally.operators.joins import Lookup, lookup_join
from reeltally.operators.ranking import top_k
from reeltally.operators.sparse_search import best_products
from reeltally.workspace import materialize


def cosine_neighbours(vectors: DataFrame, threshold: float, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours ``b`` of each vector ``a`` with cosine ``similarity`` >= ``threshold``.

    ``vectors`` has a row per integer ``id`` and ``feature`` with a positive ``weight`` and the feature's ``frequency``.
    The result is exact. Ties at nine decimals are broken by the smaller ``b``.
    """
    unit_vectors = _unit_vectors(vectors)
    # Request one extra result because a vector may match itself.
    matches = best_products(
        unit_vectors.withColumn("bar", lit(float(threshold))), unit_vectors, k + 1
    )
    neighbours = matches.toDF("a", "b", "similarity", "place").where(
        col("a") != col("b")
    )
    return top_k(neighbours, ["a"], ["place"], k).drop("place")


def dot_products(candidates: DataFrame, vectors: DataFrame, sizes: Lookup) -> DataFrame:
    """Return the dot ``product`` and vector sizes for each distinct candidate pair ``a`` < ``b``.

    The features of the shorter vector are looked up in the longer one.
    """
    pairs = candidates.where(col("a") != col("b"))
    pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    for side in "ab":
        pairs = sizes.select(
            col("id").alias(side), col("size").alias(f"size_{side}")
        ).join(pairs, side)
    is_a_shorter = col("size_a") <= col("size_b")
    pairs = pairs.withColumn(
        "shorter", when(is_a_shorter, col("a")).otherwise(col("b"))
    )
    pairs = pairs.withColumn("longer", when(is_a_shorter, col("b")).otherwise(col("a")))
    return (
        lookup_join(
            vectors.selectExpr("id AS shorter", "feature", "weight"), pairs, "shorter"
        )
        .join(
            vectors.selectExpr("id AS longer", "feature", "weight AS other"),
            ["longer", "feature"],
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(col("weight") * col("other")).alias("product"))
    )


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize the vectors, then drop features that occur in only one vector."""
    vectors = materialize(vectors)
    norms = vectors.groupBy("id").agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    shared_features = lookup_join(
        vectors.where(col("frequency") > 1), norms, "id", stored=True
    )
    return materialize(
        shared_features.select(
            "id", "feature", (col("weight") / col("length")).alias("weight")
        )
    )
