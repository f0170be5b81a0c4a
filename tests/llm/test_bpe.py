import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.batches import RaggedArray, lengths_to_bounds
from reeltally.llm.bpe import BPECodec, decode_documents, encode_documents
from reeltally.llm.merges import Merges
from reeltally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from reeltally.llm.tokens import TOKEN_ID_DTYPE, Encoder, tokenizer_file
from tests.llm.corpora import documents, library_ids, random_text
from tests.support import get_query_plan, collect_sorted_rows, table

EDGE_CASE_FRAGMENTS = [
    *"aeinrst  \n\t\r'.,1éÀ×÷Σİ漢🙂",
    "́",
    " ",
    "\u0085",
    " ",
    "\x1c",
    "<|endoftext|>",
    "'s",
    "ing",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoders(request):
    return BPECodec(tokenizer_file(request.param)), Encoder(
        tokenizer_file(request.param)
    )


def as_lists(array: RaggedArray):
    return [array[i].tolist() for i in range(len(array))]


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(encoders, texts):
    codec = encoders[0]
    reference = encoders[0].tokenizer
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [as_lists(encoder.encode(pa.array(texts))) for encoder in encoders] == [
        expected
    ] * 2
    decoded = codec.decode(codec.encode(pa.array(texts))).to_pylist()
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("seed", range(12))
def test_verify_accepts_exactly_the_correct_proposals_with_random_merges(seed):
    rng, ranks = random.Random(seed), {}
    while len(ranks) < 14:
        ranks.setdefault(
            tuple(rng.randrange(2 + len(ranks)) // rng.randint(1, 2) for _ in range(2)),
            len(ranks),
        )

    def apply_reference_bpe(word):
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], 2 + rank, *word[pos + 2 :]]
        return word

    words = [rng.choices([0, 1], k=length) for length in [*range(1, 12)] * 20 + [300]]
    symbols = RaggedArray(
        np.concatenate(words), lengths_to_bounds(list(map(len, words)))
    )
    expected = list(map(apply_reference_bpe, words))
    merges = Merges(
        np.array([(*pair, 2 + rank) for pair, rank in ranks.items()]), np.arange(2), 16
    )
    proposals = merges.propose(symbols)
    assert merges.verify(proposals).tolist() == [
        ids == expected_ids for ids, expected_ids in zip(as_lists(proposals), expected)
    ]
    assert (
        as_lists(merges.merge(symbols)) == as_lists(merges.encode(symbols)) == expected
    )


def test_encode_merges_only_words_that_fail_verification(encoders, monkeypatch):
    codec, merge_inputs = encoders[0], []
    words = codec.symbols(
        codec.split(
            [" the", " tokenization", " houses", " thesanedble", " enheittzer"]
        )[0]
    )
    original_merge = codec.merges.merge
    failed_mask = ~codec.merges.verify(codec.merges.propose(words))
    monkeypatch.setattr(
        codec.merges,
        "merge",
        lambda symbols: merge_inputs.extend(as_lists(symbols))
        or original_merge(symbols),
    )
    codec.merges.encode(words)
    assert 0 < failed_mask.sum() <= 3 and merge_inputs == as_lists(
        words.take(np.flatnonzero(failed_mask))
    )


def test_corpus_round_trips_without_shuffle(spark):
    path = tokenizer_file(BYTE_TOKENIZER)
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (4, random_text(random.Random(1), 250_000)),
        (5, "ab" * 9000),
    ]
    encoded_df = encode_documents(
        documents(spark, [*rows, (None, "no id")], clashing=True), path
    )
    assert "Exchange" not in get_query_plan(encoded_df)
    actual = [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in sorted(encoded_df.collect())
    ]
    assert actual == library_ids(path, [text for _, text in rows])
    assert collect_sorted_rows(decode_documents(encoded_df, path)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_decode_skips_null_and_unknown_ids_and_encode_handles_empty_input(spark):
    path = tokenizer_file(BYTE_TOKENIZER)
    invalid_ids_df = table(
        spark,
        "doc_id long, ids binary",
        [(1, None), (2, np.array([10**6, 0], TOKEN_ID_DTYPE).tobytes())],
    )
    assert collect_sorted_rows(decode_documents(invalid_ids_df, path)) == [
        (1, ""),
        (2, "!"),
    ]
    assert encode_documents(documents(spark, []), path, decoded=True).isEmpty()


def test_rejects_context_dependent_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="depend on the text around"):
        BPECodec(str(tmp_path / "prefixed.json"))
