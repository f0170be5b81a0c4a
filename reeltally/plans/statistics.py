"""Publish the four statistics tables from stored ratings and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltally.analytics.genres import genre_members, genre_top_lists
from reeltally.analytics.statistics import monthly_counts, movie_totals
from reeltally.sources.site import Site
from reeltally.sources.store import Commit, Store
from reeltally.workspace import materialize

COUNTS = "rating_counts"
MONTHLY_COUNTS = "monthly_rating_counts"
AVERAGES = "average_scores"
GENRE_LISTS = "genre_top_movies"


def publish_statistics(
    store: Store, target: Store | None = None, time_zone: str = "UTC", k: int = 10
) -> None:
    """Overwrite counts, monthly counts, averages and per-genre top ``k`` lists in ``target`` (default: ``store``).

    The four tables are published atomically. If an input lacks a column or a write fails, all four remain unchanged.
    """
    with (target or store).commit() as commit:
        write_statistics(commit, Site(store), time_zone, k)


def write_statistics(
    commit: Commit, site: Site, time_zone: str = "UTC", k: int = 10
) -> None:
    """Overwrite the statistics tables as part of ``commit``."""
    for name, df in statistics_tables(
        site.ratings, genre_members(site.movies, site.terms), time_zone, k
    ).items():
        commit.replace(name, df)


def statistics_tables(
    ratings: DataFrame, members: DataFrame, time_zone: str, k: int
) -> dict[str, DataFrame]:
    """Return the four statistics tables keyed by name. Three of them share a single scan of the ratings."""
    totals = materialize(movie_totals(ratings))
    return {
        COUNTS: totals.select("mid", "cnt"),
        MONTHLY_COUNTS: monthly_counts(ratings, time_zone),
        AVERAGES: totals.select("mid", "avg"),
        GENRE_LISTS: genre_top_lists(members, totals, k),
    }
