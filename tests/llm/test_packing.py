import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reeltally.llm.batches import RaggedArray, lengths_to_bounds
from reeltally.llm.bm25 import BM25Index, inverse_frequencies
from reeltally.llm.packing import pack_documents, retrieval_order, sequences
from reeltally.llm.queries import BYTE_TOKENIZER
from reeltally.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file
from reeltally.workspace import materialize
from tests.llm.corpora import documents, library_ids, random_text

TOPICS = [
    "goal match league coach striker season stadium referee".split(),
    "flour butter oven sugar dough recipe bake cream".split(),
    "planet orbit comet galaxy telescope star rocket moon".split(),
    "court judge lawyer verdict jury appeal trial witness".split(),
]


def build_bm25_index(texts):
    terms, term_freqs = RaggedArray(
        np.concatenate(texts), lengths_to_bounds(list(map(len, texts)))
    ).counted(16)
    lengths = np.array(list(map(len, texts)))
    return BM25Index(
        terms,
        term_freqs,
        lengths / lengths.mean(),
        inverse_frequencies(np.bincount(terms.values), len(texts)),
    )


def test_bm25_scores_match_formula_for_dense_and_sparse_postings():
    rng = np.random.default_rng(1)
    texts = [(rng.zipf(1.3, rng.integers(1, 60)) % 400).tolist() for _ in range(80)]
    doc_freqs = Counter(term for text in texts for term in set(text))
    avg_length = np.mean(list(map(len, texts)))

    def score_term(term, text):
        idf = math.log(1 + (80 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * text.count(term)
            * 2.2
            / (text.count(term) + 1.2 * (0.25 + 0.75 * len(text) / avg_length))
        )

    for seed_doc in (0, 41):
        expected = [
            sum(score_term(term, text) for term in set(texts[seed_doc]))
            for text in texts
        ]
        assert build_bm25_index(texts).scores(seed_doc) == pytest.approx(
            expected, rel=1e-5
        )


def test_retrieval_order_fills_window_and_seeds_next_with_split_document():
    index = build_bm25_index(
        [[1, 2, 3], [9, 9, 9], [3, 4, 5], [1, 2, 9], [4, 5, 7], [8, 8, 8]]
    )
    assert retrieval_order(index, np.full(6, 3), filled=0, window=8).tolist() == [
        0,
        3,
        2,
        4,
        1,
        5,
    ]


def test_packs_each_token_once_with_at_most_one_short_sequence_per_task(large_spark):
    rng = random.Random(1)
    path = tokenizer_file(BYTE_TOKENIZER)
    rows = [
        (-1, None),
        (0, ""),
        (1, " a" * 63),
        (2, " a" * 64),
        (3, random_text(rng, 20_000)),
    ]
    rows += [
        (n, random_text(rng, rng.randrange(40)) if n % 3 else "a much copied text")
        for n in range(10, 300)
    ]
    docs = documents(large_spark, [*rows, (None, "no id")], clashing=True)
    pieces = materialize(
        pack_documents(docs, path, end_id=1, window=64, shard_tokens=1500)
    )
    expected = {
        doc_id: [*ids, 1]
        for (doc_id, _), ids in zip(rows, library_ids(path, [text for _, text in rows]))
    }

    def concat_pieces(key_col, offset_col):
        ids_by_key = defaultdict(list)
        for piece in sorted(pieces.collect(), key=lambda piece: piece[offset_col]):
            assert (piece[offset_col], piece.length) == (
                len(ids_by_key[piece[key_col]]),
                len(piece.ids) // 4,
            )
            assert piece.length and piece.doc_tokens == len(expected[piece.doc_id])
            ids_by_key[piece[key_col]] += np.frombuffer(
                piece.ids, TOKEN_ID_DTYPE
            ).tolist()
        return ids_by_key

    assert concat_pieces("doc_id", "start") == expected
    packed = concat_pieces("sequence_id", "offset")
    assert (
        max(map(len, packed.values())) == 64
        and sum(len(ids) < 64 for ids in packed.values()) <= 3
    )
    assert {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in sequences(pieces).collect()
    } == packed


def test_groups_by_topic_across_shards_and_preserves_duplicate_rows(spark):
    rng = random.Random(2)
    rows = [(n, " " + " ".join(rng.choices(TOPICS[n % 4], k=9))) for n in range(400)]
    docs = documents(spark, rows + rows[:1])
    pieces = materialize(
        pack_documents(
            docs, tokenizer_file(BYTE_TOKENIZER), 1, window=45, shard_tokens=1000
        )
    )
    assert (
        np.mean(
            [
                len({n % 4 for n in row.doc_ids}) == 1
                for row in sequences(pieces).collect()
            ]
        )
        > 0.85
    )
    assert sum(row.length for row in pieces.where("doc_id = 0").collect()) == 20


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_file(BYTE_TOKENIZER), 1
    ).isEmpty()
