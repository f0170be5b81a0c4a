"""Movie nearest neighbours by audience or tag similarity, and item-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, log

from reeltally.analytics.tags import tag_users
from reeltally.analytics.users import build_viewing_history
from reeltally.operators.cooccurrence import nearest_by_overlap
from reeltally.operators.joins import Lookup, lookup_join
from reeltally.operators.similarity import cosine_neighbours
from reeltally.recommend.offers import best_offers
from reeltally.workspace import materialize

NEIGHBOURS = 10


def audience_neighbours(
    seen: DataFrame, k: int = NEIGHBOURS, min_common: int = 3
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by shared users over the geometric mean of both audience sizes.

    ``seen`` is a materialized table of distinct user-movie pairs. The result is exact and includes every user.
    """
    nearest = nearest_by_overlap(seen, ["uid"], "mid", min_common, k)
    return nearest.select(
        col("a").alias("mid"),
        "pos",
        col("b").alias("other_mid"),
        "common",
        "similarity",
    )


def neighbour_recommendations(
    ratings: DataFrame, k: int = 10, history: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``k`` unrated movies by summed similarity to the movies they liked.

    Pass ``history`` to reuse an existing ``build_viewing_history`` result for these ratings.
    """
    history = build_viewing_history(ratings) if history is None else history
    neighbours = Lookup.of(
        audience_neighbours(history).select("mid", "other_mid", "similarity")
    )
    return best_offers(history, neighbours, NEIGHBOURS, k)


def tag_neighbours(
    tags: DataFrame, k: int = 10, threshold: float = 0.5, min_tags: int = 5
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by tags, among movies with at least ``min_tags`` distinct tags.

    Tags are weighted by TF-IDF, with the user count as the term frequency, and movies are compared by
    cosine similarity. The result is exact.
    """
    tag_counts = materialize(tag_users(tags))
    movies = Lookup.of(tag_counts.groupBy("mid").agg(count("*").alias("tags")))
    doc_frequencies = tag_counts.groupBy("tag").agg(count("*").alias("frequency"))
    weight = col("users") * log(movies.rows.count() / col("frequency"))
    vectors = (
        lookup_join(
            movies.join(tag_counts, "mid", stored=True).where(col("tags") >= min_tags),
            doc_frequencies,
            "tag",
        )
        .select(
            col("mid").alias("id"),
            col("tag").alias("feature"),
            weight.alias("weight"),
            "frequency",
        )
        .where(col("weight") > 0)
    )
    nearest = cosine_neighbours(vectors, threshold, k)
    return nearest.select(
        col("a").alias("mid"), col("b").alias("other_mid"), "similarity"
    )
