"""Genre membership, and per-genre rankings and reports.

A movie belongs to every vocabulary term that is a case-insensitive substring of its ``genres`` text.
So ``Music`` matches ``Musical`` and ``Science`` matches ``Science Fiction``, while ``Sci-Fi`` matches nothing.
The vocabulary is a literal in the query plan, so matching is a per-row expression rather than a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    lit,
    lower,
    size,
    try_divide,
    when,
)

from reeltally.analytics.statistics import (
    filter_dated_ratings,
    merge_totals,
    movie_totals,
)
from reeltally.functions.flags import Flags
from reeltally.functions.periods import enclosing_periods
from reeltally.functions.scores import finite_score, desc_rounded, is_on_scale
from reeltally.functions.text import list_entries
from reeltally.operators.frames import union_by_name
from reeltally.operators.joins import lookup_join
from reeltally.operators.ranking import Order, number_rows, collect_ordered_list, top_k
from reeltally.workspace import materialize


def has_genre(term: str) -> Column:
    """Check whether ``genres`` contains ``term``, ignoring case. Null genres never match."""
    return lower("genres").contains(lower(lit(term)))


def matching_terms(lowercase_col: str, terms: Sequence[str]) -> Column:
    """Return the terms found in a lowercase text column, in their original case and sorted by code point."""
    vocabulary = lit(sorted(terms)).cast("array<string>")
    return F.filter(vocabulary, lambda term: col(lowercase_col).contains(lower(term)))


def genre_members(movies: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return distinct (``genre``, ``mid``) pairs for the terms matched by any of a movie's catalogue rows."""
    lowercased = movies.select("mid", lower("genres").alias("lowered"))
    return lowercased.select(
        explode(matching_terms("lowered", terms)).alias("genre"), "mid"
    ).distinct()


def scored_members(df: DataFrame, averages: DataFrame) -> DataFrame:
    """Join ``avg`` onto ``df`` by ``mid``, dropping movies without an average score."""
    scored = averages.select("mid", "avg").where(col("avg").isNotNull())
    return df.join(scored, "mid").select(*df.columns, "avg")


def score_sort_order() -> Order:
    """Return the sort order for score rankings. Ties are broken by ascending id so results are deterministic."""
    return [desc("avg"), "mid"]


def genre_top(genre_movies: DataFrame, averages: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-rated movies per genre, one row each. No minimum rating count is applied."""
    return top_k(
        scored_members(genre_movies, averages), ["genre"], score_sort_order(), k
    ).select("genre", "pos", "mid", "avg")


def genre_top_lists(
    genre_movies: DataFrame, averages: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``genre_top`` in its published schema: one row per genre with ordered ``recs`` (``rid``, ``score``)."""
    recs = collect_ordered_list(col("mid").alias("rid"), col("avg").alias("score"))
    return (
        genre_top(genre_movies, averages, k)
        .groupBy(col("genre").alias("genres"))
        .agg(recs.alias("recs"))
    )


def genre_ranking(genre_movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Rank every rated movie within each of its genres, and add the genre size."""
    return number_rows(
        scored_members(genre_movies, averages),
        ["genre"],
        score_sort_order(),
        size="genre_size",
    )


def weighted_genre_top(
    genre_movies: DataFrame, ratings: DataFrame, prior_votes: int = 25, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre by Bayesian average, using ``prior_votes`` votes at the global mean."""
    totals = materialize(movie_totals(ratings.where(is_on_scale())))
    global_mean = totals.agg(try_divide(F.sum("score_sum"), F.sum("scored"))).scalar()
    bayesian_avg = (col("score_sum") + global_mean * prior_votes) / (
        col("scored") + prior_votes
    )
    scored = genre_movies.join(
        totals.select(
            "mid", col("scored").alias("votes"), bayesian_avg.alias("weighted")
        ),
        "mid",
    )
    top_movies = top_k(scored, ["genre"], [desc_rounded("weighted"), "mid"], k)
    return top_movies.select("genre", "pos", "mid", "votes", "weighted")


def genre_top_changes(
    genre_movies: DataFrame, ratings: DataFrame, new_ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Report which movies would enter, leave or move within each genre's top ``k`` if ``new_ratings`` were added."""
    old_totals = materialize(movie_totals(ratings))
    new_totals = merge_totals(old_totals.unionByName(movie_totals(new_ratings)))
    old_ranks = genre_top(genre_movies, old_totals, k).select(
        "genre", "mid", col("pos").alias("old_pos")
    )
    new_ranks = genre_top(genre_movies, new_totals, k).select(
        "genre", "mid", col("pos").alias("new_pos")
    )
    status = (
        when(col("old_pos").isNull(), "entered")
        .when(col("new_pos").isNull(), "left")
        .when(col("old_pos") != col("new_pos"), "moved")
        .otherwise("same")
    )
    return old_ranks.join(new_ranks, ["genre", "mid"], "full").withColumn(
        "status", status
    )


def genre_period_rollup(
    movies: DataFrame, ratings: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Roll up rating count, exact distinct raters and mean score per genre by month, year and all time.

    The null genre is the site-wide total: it counts each rating once, including movies with no matching term.
    Genres are encoded as bit flags, so the largest shuffle has one row per user and month instead of also
    being exploded by genre and period.
    """
    flags = Flags(terms)
    movie_flags = (
        genre_members(movies, terms).groupBy("mid").agg(*flags.collect("genre"))
    )
    ratings_with_flags = lookup_join(
        filter_dated_ratings(ratings).drop("ts"),
        movie_flags,
        "mid",
        "left",
        stored=True,
    )
    exploded_periods = explode(enclosing_periods("yearmonth"))
    exploded_genres = explode(array_append(flags.labels(), lit(None)))

    rating_totals = (
        ratings_with_flags.groupBy("yearmonth", *flags.columns)
        .agg(
            count("*").alias("cnt"),
            count(finite_score()).alias("scored"),
            F.sum(finite_score()).alias("total"),
        )
        .withColumn("period", exploded_periods)
    )
    user_counts = (
        ratings_with_flags.groupBy("uid", "yearmonth")
        .agg(*flags.union())
        .withColumn("period", exploded_periods)
        .groupBy("uid", "period")
        .agg(*flags.union())
        .groupBy("period", *flags.columns)
        .agg(count("*").alias("users"))
    )
    return (
        union_by_name([rating_totals, user_counts])
        .withColumn("genre", exploded_genres)
        .groupBy("genre", "period")
        .agg(
            F.sum("cnt").alias("ratings"),
            F.sum("users").alias("raters"),
            try_divide(F.sum("total"), F.sum("scored")).alias("avg"),
        )
    )


def vocabulary_gaps(movies: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Report vocabulary coverage for each genre label in the catalogue.

    ``status`` is ``exact``, ``partial`` (substring match only) or ``missed``. ``unreachable`` counts the label's
    movies that have no matched label at all and so cannot appear in any genre ranking.
    """
    labels = movies.select(
        "mid", explode(list_entries(lower("genres"))).alias("label")
    ).distinct()
    coverage = labels.groupBy("mid").agg(
        bool_or(size(matching_terms("label", terms)) > 0).alias("is_reached")
    )
    status = (
        when(exists("terms", lambda term: lower(term) == col("label")), "exact")
        .when(size("terms") > 0, "partial")
        .otherwise("missed")
    )
    return (
        lookup_join(labels, coverage, "mid")
        .groupBy("label")
        .agg(
            count("*").alias("movies"),
            count_if(~col("is_reached")).alias("unreachable"),
        )
        .withColumn("terms", matching_terms("label", terms))
        .select("label", "movies", "terms", status.alias("status"), "unreachable")
    )
