import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from reeltally.analytics.users import build_viewing_history
from tests.support import collect_sorted_rows, table


def test_viewing_history_is_deduplicated_and_clustered_by_user(spark):
    history = build_viewing_history(
        spark.range(3000).selectExpr(
            "id % 100 AS uid", "id div 200 AS mid", "id / 300 AS score"
        )
    )
    pairs = {(n % 100, n // 200) for n in range(3000)}
    liked = {(n % 100, n // 200) for n in range(1200, 1501)}
    assert collect_sorted_rows(history) == collect_sorted_rows(
        (*pair, pair in liked) for pair in pairs
    )
    assert history.selectExpr("uid", "input_file_name()").distinct().count() < 100 + 8
