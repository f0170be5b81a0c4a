from datetime import date

from pyspark.sql.functions import expr, least, lit

from reeltally.analytics.charts import rating_bursts
from tests.support import get_query_plan, collect_sorted_rows


def test_distinct_raters_are_counted_only_for_burst_days(spark):
    ratings = spark.range(60).selectExpr(
        "id AS uid", "nullif(id % 2, 0) AS mid", "4d AS score"
    )
    bursts = rating_bursts(
        ratings.withColumn("ts", least(expr("uid div 2"), lit(7)) * 86400)
    )
    assert collect_sorted_rows(bursts) == [
        (mid, date(1970, 1, 8), 23, 23, 0.25, 4.0) for mid in (1, None)
    ]
    assert "LeftSemi" in get_query_plan(bursts).rpartition("count(distinct")[2]
