"""Keyword search over the movie documents, ranked by Okapi BM25."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    left,
    lit,
    log,
    row_number,
    sequence,
    transform,
    when,
)

from reeltally.analytics.catalogue import deduplicate_movies
from reeltally.analytics.tags import distinct_tags
from reeltally.functions.scores import desc_rounded
from reeltally.functions.text import words
from reeltally.operators.joins import lookup_join
from reeltally.operators.ranking import top_k
from reeltally.workspace import materialize

# BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def document_words(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Tokenize each movie's name, description and distinct tags into one row per ``word`` occurrence.

    Tags of movies missing from the catalogue are included; callers filter them out after aggregating.
    """
    unique_movies = deduplicate_movies(movies.select("mid", "name", "descr"))
    texts = unique_movies.select(
        "mid", concat_ws(" ", "name", "descr").alias("text")
    ).union(distinct_tags(tags))
    return texts.select("mid", explode(words("text")).alias("word"))


def rarity(doc_freq: Column, num_docs: int) -> Column:
    """Compute the inverse document frequency (IDF) of a term found in ``doc_freq`` of ``num_docs`` documents."""
    return log((num_docs + 1) / (doc_freq + 0.5))


def bm25_term_frequency(term_freq: Column, relative_length: Column) -> Column:
    """Compute the BM25 term frequency weight. ``relative_length`` is the document length divided by the mean."""
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
    return (SATURATION + 1) * term_freq / (term_freq + damping)


def search(
    movies: DataFrame, tags: DataFrame, queries: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the ``k`` most relevant movies for each query, among those matching at least one query term.

    All queries share one pass over the documents. Non-query terms only contribute to document length,
    so they are aggregated into one count per document before the shuffle.
    """
    query_terms = sorted(
        {word for text in queries for word in re.findall(r"[^\W_]+", text.lower())}
    )
    term_counts = (
        document_words(movies, tags)
        .groupBy("mid", when(col("word").isin(query_terms), col("word")).alias("word"))
        .agg(count("*").alias("occurrences"))
    )
    doc_window = Window.partitionBy("mid")
    postings = materialize(
        movies.select("mid")
        .distinct()
        .join(term_counts, "mid", "left")
        .withColumn("length", F.sum("occurrences").over(doc_window))
        .withColumn("is_first", row_number().over(doc_window.orderBy("word")) == 1)
    )
    num_docs, total_length = postings.agg(
        count_if("is_first"), F.sum("occurrences")
    ).first()
    mean_length = total_length / num_docs if total_length else 1.0

    hits = postings.where(col("word").isNotNull())
    matching_queries = F.filter(
        lit(sorted(set(queries))).cast("array<string>"),
        lambda text: array_contains(words(text), col("word")),
    )
    idf = hits.groupBy("word").agg(rarity(count("*"), num_docs).alias("rarity"))
    weights = idf.withColumn("search", explode(matching_queries))
    term_score = col("rarity") * bm25_term_frequency(
        col("occurrences"), col("length") / mean_length
    )
    matches = lookup_join(hits, weights, "word", stored=True)
    scored = matches.groupBy("search", "mid").agg(F.sum(term_score).alias("relevance"))
    top_results = top_k(scored, ["search"], [desc_rounded("relevance"), "mid"], k)
    return top_results.select("search", "pos", "mid", "relevance")


def suggest_titles(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """For each title word prefix (``typed``), return the top ``k`` movies by ``raters`` and the total ``matches``."""

    def build_prefixes(word: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(word)), lambda length: left(word, length)
        )

    rater_counts = ratings.groupBy("mid").agg(count_distinct("uid").alias("raters"))
    titles = materialize(
        deduplicate_movies(movies.select("mid", "name"))
        .join(rater_counts, "mid", "left")
        .fillna({"raters": 0})
    )
    prefixes = array_distinct(flatten(transform(words("name"), build_prefixes)))
    title_prefixes = titles.withColumn("typed", explode(prefixes))
    match_counts = title_prefixes.groupBy("typed").agg(count("*").alias("matches"))
    suggestions = top_k(title_prefixes, ["typed"], [desc("raters"), "mid"], k).join(
        match_counts, "typed"
    )
    return suggestions.select("typed", "pos", "mid", "name", "raters", "matches")
