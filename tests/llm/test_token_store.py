import random

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm.queries import WORD_TOKENIZER
from reeltally.llm.token_store import TokenStore, write_tokens
from reeltally.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file
from reeltally.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_matrix
from tests.llm.corpora import documents, library_ids, random_text


class CountingFile:
    def __init__(self, ids):
        stream = pa.BufferOutputStream()
        write_matrix(stream, ids)
        self.content = stream.getvalue().to_pybytes()
        self.bytes_read = 0

    def size(self):
        return len(self.content)

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, 1), (9, 2), (BLOCK_BITS, 256), (2 * BLOCK_BITS + 5, 70_000)],
)
def test_access_rank_and_select_match_linear_scan(length, alphabet):
    rng = np.random.default_rng(length)
    ids = (rng.zipf(1.1, length) % alphabet).astype(TOKEN_ID_DTYPE)
    matrix = WaveletMatrix(CountingFile(ids))
    positions = np.array([0, length - 1, *rng.integers(0, length, 50)])
    assert (
        matrix.decode().tolist() == ids.tolist()
        and matrix.access(positions).tolist() == ids[positions].tolist()
    )
    for token in [*ids[positions[:6]], 99_999]:
        token_positions = np.flatnonzero(ids == token)
        assert (
            matrix.rank(token, positions).tolist()
            == np.searchsorted(token_positions, positions).tolist()
        )
        assert (
            matrix.select(token, np.arange(matrix.count(token))).tolist()
            == token_positions.tolist()
        )


def test_file_size_is_near_entropy_and_count_avoids_full_scan():
    ids = (np.random.default_rng(1).zipf(1.3, 2_000_000) % 5000).astype(TOKEN_ID_DTYPE)
    file = CountingFile(ids)
    probabilities = np.unique_counts(ids).counts / len(ids)
    assert WaveletMatrix(file).count(7) == (ids == 7).sum()
    assert file.bytes_read < file.size() / 5
    assert (
        8 * file.size() / len(ids)
        < 1.15 * -(probabilities * np.log2(probabilities)).sum()
    )
    with pytest.raises(ValueError, match="not a whole"):
        WaveletMatrix(pa.BufferReader(file.content[:-3]))


def test_store_queries_match_concatenated_token_stream(large_spark, tmp_path):
    rng = random.Random(1)
    path = tokenizer_file(WORD_TOKENIZER)
    rows = [
        (-5, None),
        (0, ""),
        (1, "again"),
        (1, "again"),
        (1, "other"),
        (2, random_text(rng, 5000)),
    ]
    rows += [(2**40 + n, random_text(rng, 30)) for n in range(60)]
    docs = documents(
        large_spark, [(None, "no id"), *rng.sample(rows, len(rows))], clashing=True
    )
    write_tokens(docs, str(tmp_path), path, end_id=1, shard_tokens=500)
    store = TokenStore(large_spark, str(tmp_path))
    encoded = [[*ids, 1] for ids in library_ids(path, [text for _, text in rows])]
    stream = sum(encoded, [])
    starts = np.cumsum([0, *map(len, encoded)])

    assert store.manifest.count() > 8
    expected = [
        (row[0], start, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert sorted(store.documents().collect()) == expected
    assert (
        sorted(store.tokens(len(stream) - 1200, len(stream) + 9).collect())
        == list(enumerate(stream))[-1200:]
    )
    query_tokens = [1, stream[20], 7]
    assert dict(store.counts(query_tokens).collect()) == {
        token: stream.count(token) for token in query_tokens
    }
    expected_end_tokens = [
        (start + length - 1, doc_id, length - 1)
        for doc_id, start, length, _ in expected
    ]
    assert sorted(store.occurrences(1).collect()) == expected_end_tokens


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        write_tokens(
            documents(spark, []), str(tmp_path), tokenizer_file(WORD_TOKENIZER), 1
        )
        .documents()
        .isEmpty()
    )
