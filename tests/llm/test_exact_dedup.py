import hashlib
import re

import pytest

from reeltally.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents
from tests.support import get_query_plan, collect_sorted_rows

LONG_TEXT = "word " * 200_000
ROWS = [
    (1, "a b"),
    (2, "\ta\r\nb\x0b\x0c"),
    (3, "a b"),
    (4, "A b"),
    (5, None),
    (6, ""),
    (7, " "),
    (None, "a b      "),
    (9, "🙂 x"),
    (8, "🙂\nx"),
    (10, LONG_TEXT + "a"),
    (11, LONG_TEXT + "b"),
    (12, "twice"),
    (12, "twice"),
    *[(doc_id, "hot copy") for doc_id in range(100, 400)],
    (400, "hot  copy"),
    (400, "hot  copy"),
    *[(doc_id, f"lone {doc_id}") for doc_id in range(1000, 1300)],
]
EXPECTED_KEPT_IDS = [2, 3, 4, 7, 8, 10, 11, 12, 400, *range(1000, 1300)]


@pytest.mark.parametrize(
    "counters", [16, None], ids=["only the hot group is heavy", "all groups are heavy"]
)
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(large_spark, counters):
    actual = exact_duplicates(
        documents(large_spark, ROWS, clashing=True), counters
    ).collect()
    assert len(actual) == len(ROWS) - 1
    assert sorted(row.doc_id for row in actual if row.kept) == EXPECTED_KEPT_IDS
    groups = {row.doc_id: (row.keep_id, row.group_size) for row in actual}
    assert [groups[doc_id] for doc_id in (1, 3, 5, 9, 12, 100)] == [
        (2, 2),
        (3, 1),
        (7, 3),
        (8, 2),
        (12, 2),
        (400, 302),
    ]
    assert {bytes(row.digest) for row in actual if row.doc_id < 3} == {
        hashlib.sha256(b"ab").digest()
    }


def test_dedup_preserves_columns_with_one_shuffle_and_no_python_udfs(large_spark):
    deduplicated_df = drop_exact_duplicates(
        documents(large_spark, ROWS, clashing=True), counters=16
    )
    plan = get_query_plan(deduplicated_df)
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastHashJoin"),
    ) == (1, 1)
    assert not re.search("Python|Arrow|Pandas", plan)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        {
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in ROWS
            if row[0] in EXPECTED_KEPT_IDS
        }
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
