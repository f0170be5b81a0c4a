import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from reeltally.llm.batches import RaggedArray, lengths_to_bounds
from reeltally.llm.chaining import GAP_COST, Match, align, chains, minimizers
from reeltally.llm.substring_dedup import (
    Repeats,
    cut_repeated_passages,
    cut_words,
    repeated_passages,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    random_text,
    random_words,
)
from tests.support import collect_sorted_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_minimizers_are_the_least_of_each_window_within_a_row():
    rng = np.random.default_rng(1)
    rows = RaggedArray(
        rng.integers(1, 30, 64).astype(np.uint64), lengths_to_bounds([3, 0, 4, 50, 7])
    )
    expected = np.zeros(64, bool)
    for start, end in pairwise(rows.bounds):
        for first in range(start, end - 3):
            expected[first : first + 4] |= (
                rows.values[first : first + 4] == rows.values[first : first + 4].min()
            )
    assert minimizers(rows, 4).tolist() == expected.tolist()


@pytest.mark.parametrize("seed", range(10))
def test_the_first_chain_is_the_best_of_all_ordered_subsets(seed):
    rng = random.Random(seed)
    matches = [
        Match(30 * n, 30 * n + rng.randrange(20), rng.randrange(-60, 60))
        for n in range(9)
    ]

    def score(chain):
        gaps = [
            (b.first - a.last, b.first + b.shift - a.last - a.shift)
            for a, b in pairwise(chain)
        ]
        worth = sum(match.last - match.first + 20 for match in chain) - GAP_COST * sum(
            map(sum, gaps)
        )
        return worth if all(in_source > 0 for _, in_source in gaps) else -np.inf

    found = list(chains(matches, 20))
    assert sorted(sum(found, [])) == matches
    assert score(found[0]) == pytest.approx(
        max(score(c) for size in range(1, 10) for c in combinations(matches, size))
    )


def test_an_alignment_crosses_edits_and_stops_where_the_texts_part():
    source = list(range(100))
    text = (
        [-1] * 20
        + source[10:30]
        + source[32:50]
        + [-2]
        + source[50:70]
        + [-3]
        + source[71:90]
        + [-4] * 20
    )
    assert align(text, source, text.index(40), 40, edit_cost=5) == (20, 99, 10, 90, 4)


def test_planted_passages_are_found_and_everything_reported_is_true(large_spark):
    rng = random.Random(2)
    hot, fuzzy, scrapped, line, refrain = (
        random_words(rng, count) for count in (50, 200, 56, 49, 45)
    )
    edited = [
        *fuzzy[:40],
        "new",
        *fuzzy[40:80],
        *fuzzy[82:120],
        "other",
        *fuzzy[121:160],
        "words",
        *fuzzy[161:],
    ]

    def around(words):
        return [
            *random_words(rng, rng.randrange(90)),
            *words,
            *random_words(rng, rng.randrange(90)),
        ]

    texts = {
        1: around(scrapped[:34]),
        2: around(scrapped[20:]),
        3: around(scrapped),
        4: around(scrapped),
    }
    texts |= {
        5: fuzzy,
        6: edited,
        7: around(line),
        8: around(line),
        9: around(random_words(rng, 80) * 2),
    }
    texts |= {10: fuzzy[100:] + fuzzy[:100], 11: ["la"] * 70, 12: around(["la"] * 300)}
    texts |= {13: around(refrain + refrain[:5]), 14: around(refrain * 4)}
    texts |= {doc_id: around(hot) for doc_id in range(100, 220)}
    found = repeated_passages(
        documents(large_spark, [(n, " ".join(words)) for n, words in texts.items()])
    ).collect()

    for row in found:
        passage = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert row.source_doc_id < row.doc_id and len(passage) >= 50
        assert edit_distance(passage, source) <= row.edits <= 0.2 * len(passage)
    assert {row.doc_id for row in found} == {4, 6, 10, 12, 14, *range(101, 220)}
    assert [row for row in found if row.doc_id == 6] == [(6, 5, 0, 199, 0, 200, 5)]
    assert sum(row.doc_id == 12 for row in found) < 20
    first_holder = {}
    covered = {
        (row.doc_id, word) for row in found for word in range(row.start, row.end)
    }
    for doc_id, words in texts.items():
        for start in range(len(words) - 49):
            if (
                first_holder.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                assert covered >= {(doc_id, word) for word in range(start, start + 50)}


def replace_words(words, places):
    # The edits are made up for the test.
    return [
        f"edit{place}" if place in places else word for place, word in enumerate(words)
    ]


def collect_repeated_passages(spark, texts):
    return repeated_passages(
        documents(spark, [(n, " ".join(words)) for n, words in texts.items()])
    ).collect()


def test_passages_are_found_down_to_the_least_identity_and_no_further(spark):
    rng, texts, expected = random.Random(4), {}, []
    edits = [
        (60, range(5, 60, 10)),
        (100, range(4, 100, 8)),
        (50, range(2, 50, 5)),
        (50, range(3, 43, 4)),
    ]
    edits += [(50, range(20, 30)), (50, [1]), (50, range(3, 47, 4))]
    for number, (length, places) in enumerate(edits):
        texts[number] = random_words(rng, length)
        texts[100 + number] = (
            ["before"] + replace_words(texts[number], places) + ["after"]
        )
        if 5 * len(places) <= length:
            expected.append(
                (100 + number, number, 1, length + 1, 0, length, len(places))
            )
    assert sorted(collect_repeated_passages(spark, texts)) == expected


def test_edited_copies_are_found_behind_scraps_and_behind_patchworks_of_scraps(
    large_spark,
):
    rng = random.Random(5)
    passage = random_words(rng, 56)
    hidden = random_words(rng, 56)
    texts = {
        1: passage[:34],
        2: passage[20:],
        3: passage,
        4: replace_words(passage, [28]),
    }
    for number in range(8):
        texts[10 + number] = line = random_words(rng, 30)
        texts[20 + number] = hidden[:34] + line if number % 2 else line + hidden[20:]
    texts |= {30: hidden, 31: replace_words(hidden, [28])}
    assert sorted(collect_repeated_passages(large_spark, texts)) == [
        (4, 3, 0, 56, 0, 56, 1),
        (31, 30, 0, 56, 0, 56, 1),
    ]


def test_cutting_leaves_the_rest_as_written():
    assert cut_words(" a  b\nc d\te f ", [[3, 5], [1, 2], [3, 4]]) == " a  c f "
    assert cut_words("a b\nc", [[2, 3]]) == "a b" and cut_words(" a b ", [[0, 2]]) == ""


def test_later_documents_lose_the_passage_and_keep_all_their_columns(spark):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    long = random_text(rng, 150_000)
    untouched = [(1, f"{long} {passage}"), (4, None), (5, ""), (6, "twice")]
    rows = [
        *untouched,
        (2, f"Before:\n{passage.upper()}\nafter."),
        (3, f" {passage} "),
        (6, "twice"),
        (None, passage),
    ]
    found = cut_repeated_passages(documents(spark, rows, clashing=True))
    assert collect_sorted_rows(found) == collect_sorted_rows(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [*untouched, (2, "Before:\nafter.")]
    )


def test_an_empty_table_and_impossible_settings(spark):
    assert cut_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="whole window"):
        Repeats(min_words=10)
