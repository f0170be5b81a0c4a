"""Tests for toxicity filtering. All texts are synthetic, and the insults are deliberately misspelled."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm.channel import Deobfuscator, build_lattice, viterbi
from reeltally.llm.char_model import (
    CharModel,
    advance_contexts,
    code_points,
    count_ngrams,
    chars_to_symbols,
)
from reeltally.llm.toxicity import (
    drop_toxic,
    restore_texts,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents
from tests.support import get_query_plan, collect_sorted_rows, table

BENIGN_WORDS = "you are a good little friend and we will see the green hill all week so tell me this is it".split()
INSULTS = ["idiot", "stupid", "worthless", "loser"]
OBFUSCATED_INSULTS = [
    "1d10t",
    "s t u p i d",
    "stuuuuupid",
    "w0rthl3$$",
    "L.O.S.E.R",
    "$tup1d!!!",
    "l 0 s 3 r,",
    "iiiddd!ot",
]


def harmless(rng, num_words=25):
    return " ".join(rng.choices(BENIGN_WORDS, k=num_words))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        (n, f"{harmless(rng)} {'' if n % 4 else rng.choice(INSULTS)} {harmless(rng)}")
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def characters(corpus):
    counts = np.zeros(1 << 18, np.int64)
    count_ngrams(pa.array([text for _, text in corpus]), counts)
    return CharModel(counts)


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        *[(n, int(n % 4 == 0)) for n in range(300)],
        (0, 0),
        (301, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, [*corpus, corpus[0], (400, None)], clashing=True)
    return train_toxicity(docs, table(spark, "doc_id long, toxic int", labels))


def test_deobfuscator_normalizes_leetspeak_spacing_and_repetition_and_preserves_plain_text(
    characters,
):
    cases = {
        "You are a s t u p i d 1d10t!": "you are a stupid idiot!",
        "goooood   l1ttl3\nfr-i-end": "good little friend",
        "w0rth1ess l.o.s.e.r.": "worthless loser.",
        "See the hill, all week: 2024 + 15 = 2039 ($5).": "see the hill, all week: 2024 + 15 = 2039 ($5).",
        "": "",
        "i d": "i d",
        "i o": "i o",
    }
    assert Deobfuscator(characters).restore(pa.array(cases)).to_pylist() == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "span", [" 1i77le", " w e e k", " g00od!", " t.e.1.1", " a111"]
)
def test_viterbi_finds_minimum_cost_path(characters, span):
    candidates, costs = build_lattice(code_points([span]))
    positions = np.arange(len(span))

    def compute_path_cost(path):
        context = np.zeros(1, np.uint64)
        cost = costs[path, positions].sum()
        emitted_chars = candidates[path, positions][np.array(path) < 3]
        for symbol in np.append(chars_to_symbols(emitted_chars), np.uint64(0))[:, None]:
            cost += characters.cost(context, symbol)[0] if context | symbol else 0
            context = advance_contexts(context, symbol)
        return cost

    path_costs = {
        path: compute_path_cost(path)
        for path in product(*map(np.flatnonzero, np.isfinite(costs.T)))
    }
    decoded = viterbi(
        characters, candidates, costs, np.array([0]), np.array([len(span)])
    )
    decoded_cost = min(
        cost
        for path, cost in path_costs.items()
        if (candidates[path, positions] == decoded).all()
    )
    assert decoded_cost == pytest.approx(min(path_costs.values()))


def test_detects_held_out_and_obfuscated_insults_even_at_end_of_long_text(
    spark, corpus, model
):
    rng = random.Random(2)
    obfuscated_rows = [
        (1000 + 4 * n, f"{harmless(rng)} {word} {harmless(rng)}")
        for n, word in enumerate(OBFUSCATED_INSULTS)
    ]
    long_text = harmless(rng, 500_000)
    edge_case_rows = [
        (2000, f"{long_text} 1diot"),
        (2001, long_text),
        (2002, None),
        (2003, ""),
        (2003, ""),
        (2005, "x9" * 5000),
    ]
    scores = score_toxicity(
        documents(
            spark, [*corpus[300:], *obfuscated_rows, *edge_case_rows, (None, "idiot")]
        ),
        model,
    ).collect()
    assert len(scores) == 100 + len(OBFUSCATED_INSULTS) + len(edge_case_rows)
    assert [
        doc_id for doc_id, score in scores if (score >= 0.5) != (doc_id % 4 == 0)
    ] == []
    assert (
        0
        < dict(scores)[2002]
        == dict(scores)[2003]
        == min(score for _, score in scores)
    )


def test_drop_toxic_preserves_clean_rows_without_shuffle(spark, model):
    docs = documents(
        spark,
        [(1, "you L0SER"), (2, "Good Friend"), (2, "Good Friend"), (3, None)],
        clashing=True,
    )
    clean_df = drop_toxic(docs, model)
    assert "Exchange" not in get_query_plan(clean_df)
    assert collect_sorted_rows(clean_df) == [
        (2, "Good Friend", *CONFLICTING_COLUMN_NAMES)
    ] * 2 + [(3, None, *CONFLICTING_COLUMN_NAMES)]
    assert dict(restore_texts(docs, model.deobfuscator).collect()) == {
        1: "you loser",
        2: "good friend",
        3: "",
    }


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    untrained_model = train_toxicity(
        documents(spark, []), table(spark, "doc_id long, toxic int", [])
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
    assert 0 <= untrained_model.score(pa.array(["1d10t"]))[0] < 0.5
