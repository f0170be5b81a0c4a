import re

from reeltally.recommend.neighbours import neighbour_recommendations
from reeltally.recommend.picks import top_k_unseen
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    clone_session,
)


def test_candidates_are_aggregated_and_filtered_within_user_partitions(spark):
    spark = clone_session(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.reeltally.rowsPerTask": "1000"},
    )
    ratings = spark.range(1, 400).selectExpr(
        "id div 4 AS uid", "id % 4 AS mid", "5d AS score"
    )
    recommendations = neighbour_recommendations(ratings)
    assert re.search(
        r"hashpartitioning\(uid#\w+, _salt#\w+, 5\)", get_query_plan(recommendations)
    )
    assert "LeftAnti" not in get_query_plan(recommendations)
    assert collect_sorted_rows(recommendations.drop("score")) == [(0, 1, 0)]


def test_cogrouped_recommendations_match_broadcast_path(spark):
    def build_recommendations(session):
        uid_expr = "if(id < 400, -1, id % 150) AS uid"
        ratings = session.range(2000).selectExpr(
            uid_expr, "pmod(xxhash64(id), 90) - 9 AS mid", "double(id % 7) AS score"
        )
        return neighbour_recommendations(ratings)

    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.reeltally.rowsPerTask": "500",
    }
    cogrouped = build_recommendations(clone_session(spark, large_data_conf))
    assert "FlatMapCoGroupsInArrow" in get_query_plan(cogrouped)
    assert_same_rows(cogrouped, build_recommendations(spark))


def test_top_k_unseen_skips_seen_items_without_hash_shuffle(spark):
    ranked = spark.range(1, 100).selectExpr(
        "'all' AS chart", "id AS pos", "id + 100 AS mid"
    )
    seen = spark.range(101, 190).where("id <> 105").selectExpr("7L AS uid", "id AS mid")
    requests = spark.range(1).selectExpr("7L AS uid", "'all' AS chart", "88L AS seen")
    recommendations = top_k_unseen(requests, ranked, "chart", seen, 3)
    assert "hashpartitioning" not in get_query_plan(recommendations)
    assert collect_sorted_rows(recommendations.select("pos", "mid")) == [
        (1, 105),
        (2, 190),
        (3, 191),
    ]
