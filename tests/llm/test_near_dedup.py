import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm.near_dedup import (
    Likeness,
    drop_near_duplicates,
    near_duplicate_classes,
)
from reeltally.llm.probminhash import similarities, sketches, weighted_shingles
from reeltally.llm.words import hash_words
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    random_text,
    random_words,
)
from tests.support import collect_sorted_rows


def bags(*texts, width=5):
    return weighted_shingles(hash_words(pa.array(texts)), width)


def reference_shingle_weights(text, width=5):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    shingles = list(x | y)
    x, y = (
        np.array([weights.get(shingle, 0) for shingle in shingles])
        for weights in (x, y)
    )
    shared = x * y > 0
    return (1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1)).sum()


@pytest.mark.parametrize("seed", range(5))
def test_probability_jaccard_and_sketch_estimate_match_reference(seed):
    rng = random.Random(seed)
    texts = [
        "".join(
            f"{word} " * rng.choice([1, 2, 400]) for word in rng.sample("abcdefghij", 7)
        )
        for _ in "xy"
    ]
    exact = reference_probability_jaccard(
        *(reference_shingle_weights(text, 1) for text in texts)
    )
    assert similarities(
        bags(*texts, "z", width=1), 0, np.array([2, 0, 1, 2])
    ) == pytest.approx([0, 1, exact, 0])
    sketch_x, sketch_y = sketches(bags(*texts, width=1), 4096)
    assert (sketch_x == sketch_y).mean() == pytest.approx(exact, abs=0.03)


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [random_text(random.Random(1), num_words) for num_words in (0, 3, 40, 5000)]
    assert sketches(bags(*texts), 125).tolist() == [
        sketches(bags(text), 125)[0].tolist() for text in texts
    ]


@pytest.fixture(scope="module")
def crowded():
    """Return document rows and their expected near-duplicate classes from an all-pairs comparison.

    The rows include exact duplicates, transitive chains, near-threshold pairs and shared boilerplate.
    """
    rng = random.Random(3)
    base, boilerplate, chain_words = (
        random_words(rng, count) for count in (70, 60, 200)
    )

    def apply_random_edits(words, num_edits):
        replacements = dict(
            zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
        )
        return [replacements.get(position, word) for position, word in enumerate(words)]

    texts = [base] * 25 + [
        apply_random_edits(base, rng.randint(1, 3)) for _ in range(45)
    ]
    texts += [boilerplate + random_words(rng, rng.randint(4, 16)) for _ in range(45)]
    texts += [chain_words[start : start + 94] for start in (0, 10, 20, 30, 41, 51)]
    texts += [random_words(rng, 30) for _ in range(20)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    classes = {doc_id: doc_id for doc_id, _ in rows}
    for (a, x), (b, y) in combinations(
        [(doc_id, reference_shingle_weights(text)) for doc_id, text in rows], 2
    ):
        if (
            classes[a] != classes[b]
            and x.keys() & y.keys()
            and reference_probability_jaccard(x, y) >= 0.8 - 1e-9
        ):
            low, high = sorted((classes[a], classes[b]))
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return rows, classes


@pytest.mark.parametrize("tile", [6, 256])
def test_classes_match_brute_force_for_any_tile_size(spark, crowded, tile):
    rows, classes = crowded
    result_df = near_duplicate_classes(documents(spark, rows), Likeness(tile=tile))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in classes.items()
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    rng = random.Random(4)
    prefix = random_text(rng, 60_000)
    long_text = f"{prefix} {random_text(rng, 60_000)}"
    expected_rows = [
        (1, None),
        (4, "Two words"),
        (6, "two other"),
        (7, long_text),
        (9, f"{prefix} {random_text(rng, 60_000)}"),
        (10, "z"),
    ]
    dropped_rows = [
        (2, ""),
        (3, " \n"),
        (5, "two\tWORDS"),
        (8, f"{long_text} and more"),
        (10, "z"),
        (10, "a"),
        (None, "no id"),
    ]
    result_df = drop_near_duplicates(
        documents(spark, dropped_rows + expected_rows, clashing=True)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
