"""Predicates and helper expressions for the ``score`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, when

LOWEST, LIKED, HIGHEST = 0.5, 4.0, 5.0


def is_finite() -> Column:
    """Check that the score is not null, NaN or infinite. Spark sorts NaN above infinity, so one comparison suffices."""
    return F.abs("score") < float("inf")


def is_on_scale() -> Column:
    """Check that the score is between 0.5 and 5 stars, inclusive. Null and NaN do not match."""
    return col("score").between(LOWEST, HIGHEST)


def is_like() -> Column:
    """Check that the score is between 4 and 5 stars, inclusive."""
    return col("score").between(LIKED, HIGHEST)


def finite_score() -> Column:
    """Return the score if it is finite, otherwise null so that aggregates ignore it."""
    return when(is_finite(), col("score"))


def clip_to_scale(value: Column) -> Column:
    return least(greatest(value, lit(LOWEST)), lit(HIGHEST))


def desc_rounded(col_name: str) -> Column:
    """Sort descending after rounding to nine decimals, so that floating-point summation order cannot break ties."""
    return floor(col(col_name) * 1e9 + 0.5).desc()
