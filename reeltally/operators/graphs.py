"""Iteration, connected components and label propagation on edge DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from reeltally.operators.joins import Lookup, repeated_join
from reeltally.workspace import materialize, scratch_scope

# Estimated broadcast size of one node's state row: an id and one numeric value.
NODE_BYTES = 24

# Steps between checkpoints. The query plan grows with every step, but materializing the state has a fixed cost.
STEPS_PER_PLAN = 3


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing the state periodically and after the last iteration.

    ``step`` should read its input only once.
    """
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STEPS_PER_PLAN == 0 or iteration == iterations:
            state = materialize(state)
    return state


def both_ways(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return every edge in both directions, in a single pass."""
    endpoints = array(
        struct(src_col, dst_col),
        struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col)),
    )
    return edges.select(
        inline(endpoints),
        *[name for name in edges.columns if name not in (src_col, dst_col)],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its ``component``'s representative, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass rehashes the nodes and merges each
    into the nearby node with the smallest hash, which shrinks every component by a constant factor. A chain of any
    length therefore takes a logarithmic number of passes, each over fewer edges than the last.
    """
    with scratch_scope() as scope:
        edges, contractions = materialize(_simplify_edges(edges)), []
        while not contractions or not edges.isEmpty():
            contraction = _merges(edges, seed=len(contractions))
            for endpoint in "ab":
                mapped_edges = contraction.select(
                    col("node").alias(endpoint), "component"
                ).join(edges, endpoint, stored=endpoint == "a")
                edges = mapped_edges.withColumn(endpoint, col("component")).drop(
                    "component"
                )
            edges = materialize(_simplify_edges(edges))
            contractions.append(contraction)
        components = contractions.pop()
        while contractions:
            components = Lookup.of(
                _compose_mappings(contractions.pop().rows, components)
            )
        return scope.keep(components.rows)


def propagate_labels(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Run label propagation and return the final ``label`` of each ``node``.

    Labels start as the node ids. In each iteration, every node adopts the most frequent label among itself and its
    neighbours, with ties broken by the smaller label. The edges (``a``, ``b``) are undirected.
    """
    with scratch_scope() as scope:
        labels = materialize(nodes.select("node", col("node").alias("label")))
        adjacency = materialize(
            both_ways(edges.select("a", "b"), "a", "b")
            .distinct()
            .union(labels)
            .toDF("node", "voter")
        )
        with repeated_join(
            adjacency, "voter", labels.count() * NODE_BYTES
        ) as join_labels:

            def update_labels(current_labels: DataFrame) -> DataFrame:
                votes = (
                    join_labels(current_labels.withColumnRenamed("node", "voter"))
                    .groupBy("node", "label")
                    .count()
                )
                return votes.groupBy("node").agg(
                    min_by("label", struct(-col("count"), "label")).alias("label")
                )

            return scope.keep(
                update_labels(iterate(labels, update_labels, iterations - 1))
            )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Normalize edges to ``a`` < ``b``, dropping self-loops and duplicates."""
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.where(col("a") != col("b")).distinct()


def _merges(edges: DataFrame, seed: int) -> Lookup:
    """Build the node-to-component mapping for one contraction pass.

    Each node maps to whichever has the smallest hash: itself, its lowest-hash neighbour, or that neighbour's
    lowest-hash neighbour. The second hop lets all leaves of a star merge in one pass, even if the hub's hash is larger.
    """

    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("draw"), col(node_col).alias("id")
        )

    min_neighbours = Lookup.of(
        both_ways(edges, "a", "b")
        .groupBy("a")
        .agg(F.min(hash_sort_key("b"))["id"].alias("b"))
    )
    paths = min_neighbours.select(col("a").alias("b"), col("b").alias("c")).join(
        min_neighbours.rows, "b", stored=True
    )
    return Lookup.of(
        paths.select(
            col("a").alias("node"),
            least(*map(hash_sort_key, "abc"))["id"].alias("component"),
        )
    )


def _compose_mappings(mapping: DataFrame, next_mapping: Lookup) -> DataFrame:
    next_components = next_mapping.select(
        col("node").alias("component"), col("component").alias("onward")
    )
    joined = next_components.join(mapping, "component", "left", stored=True)
    return joined.select("node", coalesce("onward", "component").alias("component"))
