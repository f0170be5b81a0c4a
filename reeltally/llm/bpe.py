"""Shuffle-free BPE encoding and decoding of a corpus. The merge algorithm is implemented in ``merges``.

Results match the ``tokenizers`` library with ``add_special_tokens=False`` and ``skip_special_tokens=False``.
Null or empty text encodes to an empty id sequence, which decodes to an empty string. Texts and words are never
truncated, and rows are not deduplicated.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from reeltally.llm.batches import (
    RaggedArray,
    CachedBroadcast,
    lengths_to_bounds,
    map_slices,
)
from reeltally.llm.corpus import drop_null_ids, texts
from reeltally.llm.merges import Merges
from reeltally.llm.tokens import TOKEN_ID_DTYPE, Encoder

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, token ``ids`` packed as little-endian 32-bit integers and, optionally, the decoded text."""
    codec = CachedBroadcast(docs.sparkSession, BPECodec(tokenizer_path))

    def encode_batch(batch: pa.RecordBatch):
        ids = codec.value.encode(batch["text"])
        return (
            batch["doc_id"],
            ids.pack(),
            *([codec.value.decode(ids)] if decoded else []),
        )

    return map_slices(
        texts(docs),
        encode_batch,
        "doc_id long, ids binary" + ", decoded string" * decoded,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from binary ``ids``. Null counts as empty; unknown ids are skipped."""
    codec = CachedBroadcast(encoded_df.sparkSession, BPECodec(tokenizer_path))
    ids_df = drop_null_ids(encoded_df).select(
        "doc_id", coalesce("ids", lit(b"")).alias("ids")
    )

    def decode_batch(batch: pa.RecordBatch):
        return batch["doc_id"], codec.value.decode(
            RaggedArray.unpack(batch["ids"], TOKEN_ID_DTYPE)
        )

    return map_slices(ids_df, decode_batch, "doc_id long, text string", by="ids")


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


class BPECodec(Encoder):
    """A byte-level BPE codec. Applies the tokenizer file's normalizer and pre-tokenizer, then a ``Merges``."""

    def __init__(self, path: str):
        super().__init__(path)
        config = json.loads(self.definition)
        model = config["model"]
        decoder = config["decoder"]
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        )
        is_byte_level = "ByteLevel" in str(config["pre_tokenizer"]) and (
            not decoder or decoder["type"] == "ByteLevel"
        )
        if not (is_plain_bpe and is_byte_level):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self._word_end = model["end_of_word_suffix"] or ""
        self._decodes_bytes = bool(decoder)

    def merge(self, words: list[str | int]) -> RaggedArray:
        return self.merges.encode(self.symbols(words))

    def symbols(self, words: list[str | int]) -> RaggedArray:
        """Return the byte-level token ids of each word before merging. An added token is a single-symbol word."""
        added_tokens = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        word_strings = (
            ["?" if isinstance(word, int) else word for word in words]
            if added_tokens
            else words
        )
        characters = np.frombuffer("".join(word_strings).encode("utf-16-le"), "<u2")
        symbols = RaggedArray(
            self._symbols[0, characters],
            lengths_to_bounds(list(map(len, word_strings))),
        )
        last_indices = symbols.bounds[1:] - 1
        symbols.values[last_indices] = self._symbols[1, characters[last_indices]]
        symbols.values[last_indices[list(added_tokens)]] = list(added_tokens.values())
        return symbols

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token ids to text. If the tokenizer has no decoder, join the token strings with spaces."""
        ids = ids.where(ids.values < self.vocabulary_size)
        joined = self._spellings.take(ids.values).joined(ids.bounds).pack()
        if self._decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.large_string(),
            )
        return pc.binary_replace_slice(joined, 0, 1, b"").cast(pa.large_string())

    @cached_property
    def merges(self) -> Merges:
        model = json.loads(self.definition)["model"]
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
            np.int64,
        ).reshape(-1, 3)
        symbols = np.unique([*self._symbols[self._symbols >= 0], *self.added.values()])
        return Merges(rules, symbols, self.vocabulary_size)

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Token id lookup table for the byte alphabet: row 0 within a word, row 1 at the end of a word."""
        table = np.full((2, 512), -1)
        for char in byte_alphabet():
            table[:, ord(char)] = [
                self.tokenizer.token_to_id(char + suffix)
                for suffix in ("", self._word_end)
            ]
        return table

    @cached_property
    def _spellings(self) -> RaggedArray:
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}

        def token_to_bytes(token: str | None) -> bytes:
            if token is None:
                return b""
            if not self._decodes_bytes:
                return f" {token}".encode()
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        tokens = map(self.tokenizer.id_to_token, range(self.vocabulary_size))
        return RaggedArray.unpack(
            pa.array(map(token_to_bytes, tokens), pa.large_binary())
        )
