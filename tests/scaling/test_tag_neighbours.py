from reeltally.operators.similarity import cosine_neighbours
from tests.support import assert_same_rows, get_query_plan


def test_cosine_neighbours_avoid_pairwise_join_when_many_items_share_tags(spark):
    columns = (
        "id div 2 AS id",
        "id % 2 AS feature",
        "1d + id % 2 * (id div 2 % 3) AS weight",
        "900 AS frequency",
    )
    actual = cosine_neighbours(spark.range(1800).selectExpr(*columns), 0.5, 2)
    assert "Join" not in get_query_plan(actual)
    expected = [
        (a, b, 1.0)
        for a in range(900)
        for b in [b for b in range(a % 3, 9, 3) if b != a][:2]
    ]
    assert_same_rows(actual.select("a", "b", "similarity"), expected)
