"""Temporary views and functions for querying the ratings with Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.periods import (
    SECONDS_PER_DAY,
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
)


def register_functions(spark: SparkSession) -> None:
    """Register ``local_day(seconds [, zone])`` and ``year_month(seconds [, zone])`` in the session.

    These are SQL functions, which the optimizer inlines. They match their equivalents in ``functions.periods``.
    """
    arguments = "seconds BIGINT, zone_name STRING DEFAULT 'UTC'"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION local_day({arguments}) RETURNS DATE
        RETURN CASE WHEN seconds BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} THEN date_from_unix_date(
            CAST(floor(unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone_name)) / {SECONDS_PER_DAY}) AS INT)
        ) END
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION year_month({arguments}) RETURNS INT
        RETURN year(local_day(seconds, zone_name)) * 100 + month(local_day(seconds, zone_name))
    """)


def register_views(ratings: DataFrame, time_zones: Sequence[str] = ("UTC",)) -> None:
    """Register the temporary view ``ratings`` and the derived view ``ratings_by_month``.

    ``ratings_by_month`` has one row per rating and ``time_zone``, with the local ``yearmonth``. A query that filters
    on a single time zone scans the ratings only once.
    """
    if not time_zones or not all(
        re.fullmatch(r"[\w/+:-]+", zone) for zone in time_zones
    ):
        raise ValueError(f"expected names of time zones, got {time_zones}")
    spark = ratings.sparkSession
    register_functions(spark)
    ratings.createOrReplaceTempView("ratings")
    union_query = " UNION ALL ".join(
        f"SELECT *, '{zone}' AS time_zone, year_month(ts, '{zone}') AS yearmonth FROM ratings"
        for zone in time_zones
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW ratings_by_month AS {union_query}")
