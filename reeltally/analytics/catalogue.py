"""Movie catalogue cleaning, enrichment with ratings and tags, and aggregation by catalogue attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from reeltally.analytics.genres import score_sort_order, scored_members
from reeltally.analytics.statistics import (
    average_scores,
    merge_totals,
    movie_totals,
    rating_counts,
)
from reeltally.analytics.tags import distinct_tags, tag_lists
from reeltally.functions.text import letters_and_numbers, list_entries, trim
from reeltally.operators.frames import union_by_name
from reeltally.operators.joins import lookup_join
from reeltally.operators.ranking import greatest_per_key, running_total, top_k
from reeltally.workspace import materialize

# Month names as they appear in release dates.
MONTHS = "January February March April May June July August September October November December".split()
EARLIEST_RELEASE_YEAR = 1800


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate by ``mid``, keeping the greatest record in column order so the result is deterministic."""
    return greatest_per_key(movies, ["mid"])


def with_tags(movies: DataFrame, unique_tags: DataFrame) -> DataFrame:
    """Add ``tags`` to deduplicated movies from the output of ``distinct_tags``; null for untagged movies."""
    return movies.join(tag_lists(unique_tags), "mid", "left")


def with_average_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the catalogue rows of rated movies with their average score (``avg``)."""
    return lookup_join(movies, average_scores(ratings), "mid", stored=True)


def explode_credits(movies: DataFrame, column: str) -> DataFrame:
    """Explode ``actors`` or ``directors`` into distinct (``mid``, ``person``) rows across all of a movie's records."""
    return movies.select(
        "mid", explode(list_entries(column)).alias("person")
    ).distinct()


def parse_catalogue(movies: DataFrame) -> DataFrame:
    """Deduplicate movies and parse free text into numbers, dates and arrays. Unparseable values become null."""
    return deduplicate_movies(movies).select(
        "mid",
        regexp_replace(trim("name"), r" \([0-9]{4}\)\z", "").alias("title"),
        _extract_int(trim("timelong"), r"\A([0-9]{1,4}) minutes\z").alias("minutes"),
        _parse_release_date(trim("issue")).alias("issued"),
        _parse_year(trim("shoot")).alias("shot_year"),
        *[
            list_entries(name).alias(name)
            for name in ("languages", "genres", "actors", "directors")
        ],
    )


def duplicate_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find ids whose titles match ignoring case, spacing and punctuation. The most rated id is canonical."""
    titles = movies.select(letters_and_numbers("name").alias("title_key"), "mid").where(
        col("title_key") != ""
    )
    titles_with_counts = materialize(
        titles.distinct().join(rating_counts(ratings), "mid", "left").fillna({"cnt": 0})
    )
    duplicates = (
        titles_with_counts.groupBy("title_key")
        .agg(
            count("*").alias("ids"),
            F.sum("cnt").alias("total_cnt"),
            min_by("mid", struct(-col("cnt"), "mid")).alias("keep_mid"),
        )
        .where(col("ids") > 1)
    )
    return lookup_join(titles_with_counts, duplicates, "title_key").select(
        "title_key", "mid", "cnt", "total_cnt", "keep_mid"
    )


def merged_title_statistics(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute ``cnt`` and ``avg`` after merging the ratings of duplicate titles into their canonical id.

    ``ids`` is the number of rated ids merged into each row. Each id uses the title of its deduplicated record.
    """
    canonical_ids = duplicate_titles(
        deduplicate_movies(movies.select("mid", "name")), ratings
    ).select("mid", "keep_mid")
    totals = movie_totals(ratings).join(canonical_ids, "mid", "left")
    remapped = totals.withColumns(
        {"mid": coalesce("keep_mid", "mid"), "ids": lit(1)}
    ).drop("keep_mid")
    return merge_totals(remapped).select("mid", "ids", "cnt", "avg")


def movie_pages(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Build one serving record per movie with its name, rating count, popularity rank, mean score and tags."""
    names = deduplicate_movies(movies.select("mid", "name"))
    totals = movie_totals(ratings).select("mid", "cnt", "avg")
    pages = materialize(names.join(totals, "mid", "left").fillna({"cnt": 0}))
    # Movies with equal counts share a rank, so only the distinct counts need to be sorted.
    cumulative_counts = running_total(
        pages.groupBy("cnt").count(),
        [],
        [desc("cnt")],
        col("count"),
        "at_least_as_many",
    )
    ranks = cumulative_counts.select(
        "cnt", (col("at_least_as_many") - col("count") + 1).alias("popularity_rank")
    )
    ranked = lookup_join(pages, ranks, "cnt").select(
        "mid", "name", "cnt", "avg", "popularity_rank"
    )
    return with_tags(ranked, distinct_tags(tags))


def top_movies_by_language_decade(
    movies: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-rated movies for each language and production decade."""
    year = _parse_year(col("shoot"))
    movie_groups = (
        movies.where(year.isNotNull())
        .select(
            explode(list_entries("languages")).alias("lang"),
            (year - year % 10).alias("decade"),
            "mid",
        )
        .distinct()
    )
    top_movies = top_k(
        scored_members(movie_groups, average_scores(ratings)),
        ["lang", "decade"],
        score_sort_order(),
        k,
    )
    return top_movies.select("lang", "decade", "pos", "mid", "avg")


def credit_scores(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute movie count, rating count, mean of movie averages and top-rated movie per actor and director."""
    credits = union_by_name(
        explode_credits(movies, column).withColumn("credit", lit(credit))
        for credit, column in (("actor", "actors"), ("director", "directors"))
    )
    sort_key = when(col("avg").isNotNull(), struct(-col("avg"), "mid"))
    return (
        lookup_join(
            credits, movie_totals(ratings).select("mid", "cnt", "avg"), "mid", "left"
        )
        .groupBy("credit", "person")
        .agg(
            count("*").alias("movies"),
            coalesce(F.sum("cnt"), lit(0)).alias("ratings"),
            avg("avg").alias("avg"),
            min_by("mid", sort_key).alias("best_mid"),
        )
    )


def _extract_int(text: Column, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit("")).cast("int")


def _parse_year(text: Column) -> Column:
    return _extract_int(text, r"\A([0-9]{4})\z")


def _parse_release_date(text: Column) -> Column:
    """Parse a date like ``April 5, 2010``. Return null if it is invalid or before ``EARLIEST_RELEASE_YEAR``."""
    pattern = r"\A([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"
    month = array_position(lit(MONTHS), regexp_extract(text, pattern, 1))
    day = _extract_int(text, pattern, 2)
    year = _extract_int(text, pattern, 3)
    return when(
        year >= EARLIEST_RELEASE_YEAR, concat_ws("-", year, month, day).try_cast("date")
    )
