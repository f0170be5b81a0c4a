"""Named accessors for a site's input tables, each validated against its schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.sources.store import Store

MOVIES = "movies"
RATINGS = "ratings"
TAGS = "movie_tags"
PEOPLE = "people"
GENRE_TERMS = "genre_terms"
CLOSURES = "account_closures"

# Default genres to build top lists for when a site has no genre_terms table.
DEFAULT_TERMS = tuple("""
    Action Adventure Animation Comedy Crime Documentary Drama Family Fantasy Foreign
    History Horror Music Mystery Romance Science Tv Thriller War Western
    """.split())

# The vocabulary is configuration that gets embedded in query plans, so a larger table indicates a mistake.
MAX_TERMS = 1000


def _input_table(name: str, schema: StructType) -> cached_property[DataFrame]:
    return cached_property(
        lambda site: schemas.conform_to_schema(site.store.read(name), schema)
    )


class Site:
    """Exposes job input tables from a store or a plain folder of Parquet tables."""

    movies = _input_table(MOVIES, schemas.MOVIE)
    ratings = _input_table(RATINGS, schemas.RATING)
    tags = _input_table(TAGS, schemas.TAG)
    people = _input_table(PEOPLE, schemas.PERSON)
    rating_docs = _input_table("rating_docs", schemas.JSON_DOCUMENT)
    rating_feed = _input_table("rating_feed", schemas.change_schema(schemas.RATING))
    movie_updates = _input_table("movie_updates", schemas.change_schema(schemas.MOVIE))
    people_updates = _input_table(
        "people_updates", schemas.change_schema(schemas.PERSON)
    )
    closures = _input_table(CLOSURES, schemas.change_schema(schemas.CLOSURE))

    def __init__(self, store: Store):
        self.store = store

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Site:
        return cls(Store(spark, location))

    def lines(self, record_type: str) -> DataFrame:
        """Read the archived text lines for a record type: ``movie``, ``rating`` or ``tag``."""
        return schemas.conform_to_schema(
            self.store.read(f"{record_type}_lines"), schemas.TEXT_LINE
        )

    @cached_property
    def terms(self) -> list[str]:
        """The genre vocabulary, sorted by code point."""
        if GENRE_TERMS not in self.store:
            return sorted(DEFAULT_TERMS)
        rows = (
            schemas.conform_to_schema(self.store.read(GENRE_TERMS), schemas.GENRE_TERM)
            .dropna()
            .take(MAX_TERMS + 1)
        )
        if len(rows) > MAX_TERMS:
            raise ValueError(f"{GENRE_TERMS} holds more than {MAX_TERMS} terms")
        return sorted({row.genre for row in rows})
