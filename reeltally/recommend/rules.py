"""Association rules: users who liked these movies also liked that one.

MLlib's FP-growth has no limit on itemset size, so a group of accounts that like the same forty movies would
make it enumerate 2**40 itemsets. Rules with one or two antecedents need only pairs and triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    sort_array,
)

from reeltally.analytics.users import liked_movies
from reeltally.operators.cooccurrence import cooccurrences
from reeltally.operators.graphs import both_ways
from reeltally.operators.joins import Lookup
from reeltally.workspace import materialize


def liked_together_rules(
    ratings: DataFrame, min_support: int = 20, min_confidence: float = 0.5
) -> DataFrame:
    """Mine rules from ``mid_a`` (and optionally ``mid_b``) to ``then_mid``, with support, confidence and lift."""
    likes = materialize(liked_movies(ratings))
    frequent_pairs = cooccurrences(likes, ["uid"], "mid", min_support).select(
        "a", "b", "common"
    )
    pairs = Lookup.of(
        frequent_pairs.toDF("rarer", "commoner", "support").withColumn(
            "pair", monotonically_increasing_id()
        )
    )
    item_support = Lookup.of(
        likes.groupBy("mid").count().where(col("count") >= min_support)
    )

    pair_rules = both_ways(
        pairs.rows.drop("pair").toDF("mid_a", "then_mid", "support"),
        "mid_a",
        "then_mid",
    )
    pair_rules = item_support.select(
        col("mid").alias("mid_a"), col("count").alias("premise_fans")
    ).join(pair_rules, "mid_a")
    triple_rules = pairs.select(
        least("rarer", "commoner").alias("mid_a"),
        greatest("rarer", "commoner").alias("mid_b"),
        col("support").alias("premise_fans"),
    ).join(_rotations(_frequent_triples(likes, pairs, min_support)), ["mid_a", "mid_b"])

    rules = (
        triple_rules.unionByName(pair_rules, allowMissingColumns=True)
        .withColumn("confidence", col("support") / col("premise_fans"))
        .where(col("confidence") >= min_confidence)
    )
    base_rate = col("count") / likes.agg(count_distinct("uid")).scalar()
    return (
        item_support.select(col("mid").alias("then_mid"), "count")
        .join(rules, "then_mid")
        .select(
            "mid_a",
            "mid_b",
            "then_mid",
            "support",
            "confidence",
            (col("confidence") / base_rate).alias("lift"),
        )
    )


def _frequent_triples(likes: DataFrame, pairs: Lookup, min_support: int) -> DataFrame:
    """Return each frequent triple as a sorted ``movies`` array with its ``support``.

    A frequent triple is two frequent pairs that share their rarer movie and are liked by the same users, so it
    is counted as a co-occurrence of pairs. Keying each pair by its rarer movie avoids a row explosion on popular
    movies, which pair with everything and are liked by many users.
    """
    liked_pairs = materialize(
        pairs.select("rarer", "commoner", "pair")
        .join(likes.toDF("uid", "rarer"), "rarer")
        .join(likes.toDF("uid", "commoner"), ["uid", "commoner"], "left_semi")
        .drop("commoner")
    )
    triples = cooccurrences(liked_pairs, ["uid", "rarer"], "pair", min_support)
    triples = pairs.select(col("pair").alias("a"), "rarer", "commoner").join(
        triples, "a"
    )
    triples = pairs.select(col("pair").alias("b"), col("commoner").alias("third")).join(
        triples, "b"
    )
    movies = sort_array(array("rarer", "commoner", "third"))
    return materialize(
        triples.select(movies.alias("movies"), col("common").alias("support"))
    )


def _rotations(triples: DataFrame) -> DataFrame:
    """Expand each triple into three rules, one with each movie as the consequent."""
    rules = triples.select("*", explode("movies").alias("then_mid"))
    antecedent = array_remove("movies", col("then_mid"))
    return rules.select(
        antecedent[0].alias("mid_a"),
        antecedent[1].alias("mid_b"),
        "then_mid",
        "support",
    )
