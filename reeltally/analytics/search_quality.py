"""Offline evaluation of keyword search, using held-out user tags as queries for the tagged movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    split,
    zeroifnull,
)

from reeltally.analytics.search import document_words, rarity, bm25_term_frequency
from reeltally.functions.text import words
from reeltally.operators.joins import Lookup, lookup_join
from reeltally.operators.sparse_search import best_products
from reeltally.workspace import materialize


def replay_tags_as_searches(
    movies: DataFrame, tags: DataFrame, cutoff_ts: int, k: int = 10
) -> DataFrame:
    """Run each tag added at or after ``cutoff_ts`` as a ``search`` over documents indexed with only earlier tags.

    Return one row per search and tagged catalogue ``mid``, with the tag's ``uses``, the movie's BM25 ``relevance``
    and its rank ``pos`` if it is in the top ``k``. Searches with the same terms run only once.
    """
    catalogue = Lookup.of(movies.select("mid").distinct())
    holdout_tags = tags.where(col("tag").isNotNull() & (col("ts") >= cutoff_ts))
    tag_counts = holdout_tags.groupBy(col("tag").alias("search"), "mid").agg(
        count("*").alias("uses")
    )
    query = array_join(sort_array(array_distinct(words("search"))), " ")
    targets = materialize(catalogue.join(tag_counts, "mid").withColumn("query", query))
    postings = _postings(movies, tags.where(col("ts") < cutoff_ts), catalogue)
    scored = materialize(_score_relevance(targets.select("query", "mid"), postings))
    ranks = _first_places(
        scored.groupBy("query").agg(F.min("relevance").alias("bar")), postings, k
    )
    results = targets.join(scored, ["query", "mid"], "left").join(
        ranks.drop("relevance"), ["query", "mid"], "left"
    )
    return results.select("search", "mid", "uses", "relevance", "pos").fillna(
        {"relevance": 0.0}
    )


def search_hit_rate(results: DataFrame) -> DataFrame:
    """Return one row with the total ``uses`` and the fraction of them (``share``) that retrieved the tagged movie."""
    total_uses = F.sum("uses")
    hits = F.sum(col("uses") * col("pos").isNotNull().cast("int"))
    return results.agg(
        zeroifnull(total_uses).alias("uses"), (hits / total_uses).alias("share")
    )


def _postings(movies: DataFrame, tags: DataFrame, catalogue: Lookup) -> DataFrame:
    """Build an inverted index with the BM25 term score (``gain``) for each (``word``, ``mid``) pair."""
    term_counts = materialize(
        catalogue.join(
            document_words(movies, tags).groupBy("mid", "word").count(), "mid"
        )
    )
    num_docs = catalogue.rows.count()
    total_length = term_counts.agg(F.sum("count")).first()[0]
    relative_lengths = term_counts.groupBy("mid").agg(
        (F.sum("count") * float(num_docs) / (total_length or 1)).alias("length")
    )
    idf = term_counts.groupBy("word").agg(rarity(count("*"), num_docs).alias("rarity"))
    term_stats = lookup_join(
        lookup_join(term_counts, relative_lengths, "mid", stored=True), idf, "word"
    )
    term_score = col("rarity") * bm25_term_frequency(col("count"), col("length"))
    return materialize(term_stats.select("word", "mid", term_score.alias("gain")))


def _score_relevance(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute BM25 ``relevance`` for each (``query``, ``mid``) pair with at least one matching term."""
    query_terms = pairs.distinct().withColumn("word", explode(split("query", " ")))
    return (
        query_terms.join(postings, ["word", "mid"])
        .groupBy("query", "mid")
        .agg(F.sum("gain").alias("relevance"))
    )


def _first_places(queries: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Retrieve each query's top ``k`` documents without producing a row for every matching document.

    Results are exact down to the query's score threshold (``bar``).
    """
    queries_with_ids = materialize(
        queries.withColumn("number", monotonically_increasing_id())
    )
    query_terms = queries_with_ids.select(
        "number", explode(split("query", " ")), lit(1.0), col("bar") - 1e-8
    )
    top_results = best_products(
        query_terms, postings.select("mid", "word", "gain"), k
    ).toDF("number", "mid", "relevance", "pos")
    return top_results.join(queries_with_ids, "number").select(
        "query", "mid", "relevance", "pos"
    )
