"""Check the built-in corpus queries and pipeline on sample data against SQL, the tokenizer library and brute force."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from reeltally.llm import queries
from reeltally.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file
from tests.llm.corpora import documents, library_ids
from tests.support import assert_same_rows, connect_duckdb, get_sample_dir, table


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        connect_duckdb(sample)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
    ],
    ids=["exact_copies", "warc_round_trip"],
)
def test_queries_match_reference_sql(spark, sample, query, statement):
    actual = query(spark, sample)
    expected = connect_duckdb(sample).sql(statement)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_token_digests_match_reference_tokenizer(spark, sample, texts):
    path = tokenizer_file(queries.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected_round_trips = []
    expected_stored = []
    start = 0
    for doc_id, ids in zip(texts, library_ids(path, texts.values())):
        contents = (
            np.array(ids, TOKEN_ID_DTYPE).tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_round_trips.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
        expected_stored.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 1], TOKEN_ID_DTYPE)),
            )
        )
        start += len(ids) + 1
    assert (
        sorted(queries.bpe_round_trip(spark, sample).collect()) == expected_round_trips
    )
    assert sorted(queries.stored_tokens(spark, sample).collect()) == expected_stored


def test_packed_pieces_match_reference_tokenizer_with_minimal_padding(
    spark, sample, texts
):
    encoded = dict(
        zip(texts, library_ids(tokenizer_file(queries.BYTE_TOKENIZER), texts.values()))
    )
    pieces = queries.packed_pieces(spark, sample).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array([*encoded[piece.doc_id], 1], TOKEN_ID_DTYPE)[piece.start :][
                : piece.length
            ]
        )
    total_tokens = sum(len(ids) + 1 for ids in encoded.values())
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )


def test_nearest_embeddings_have_high_recall_against_brute_force(spark, sample):
    brute_force_sql = """
        SELECT q.vec_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.embedding, c.embedding)) <= 10"""
    expected = set(connect_duckdb(sample).sql(brute_force_sql).fetchall())
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )


def test_toxicity_predictions_meet_f1_threshold_on_held_out_documents(spark, sample):
    labels = dict(
        connect_duckdb(sample).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    scores = queries.toxicity_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    pairs = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in scores
            if row.held_out and row.doc_id in labels
        ]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() >= 0.8
