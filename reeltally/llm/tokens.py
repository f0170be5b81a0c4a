"""Tokenize texts using a ``tokenizers`` file, caching results so that each distinct word is encoded only once."""

from __future__ import annotations

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from reeltally.llm.batches import RaggedArray
from reeltally.llm.memo import VectorizedCache

# Token ids in tables and checksums are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_LATIN = "".join(filter(str.isalpha, map(chr, range(0x130))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN}]+")
_PROBE_TEXT = f"It's  two\n\n spaces,\tTabs  and 123 (more).\nwords.com, é. \r\n{_LATIN} {_LATIN[::-1]} "


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start of whitespace, and between a Latin letter and a comma or period.

    Returns the chunks (zero-copy) and the chunk bounds of each text.
    """
    text_bytes = RaggedArray.unpack(texts)
    values = text_bytes.values
    candidates = np.flatnonzero(
        (values == ord(" "))
        | (values == ord("\n"))
        | (values == ord(","))
        | (values == ord("."))
    )
    prev_byte = values.take(candidates - 1, mode="clip")
    prev2_byte = values.take(candidates - 2, mode="clip")
    after_space = (prev_byte <= ord(" ")) | (
        (prev_byte > 127) & np.isin(prev2_byte, _WIDE_SPACE_BYTES)
    )
    after_letter = ((prev_byte | 32) - ord("a") < 26) | (
        (prev2_byte == 0xC3) & (prev_byte | 32 != "÷".encode()[1])
    )
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[candidates] = np.where(
        values[candidates] <= ord(" "), ~after_space, after_letter
    )
    is_boundary[text_bytes.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return RaggedArray(values, bounds).pack(), np.searchsorted(
        bounds, text_bytes.bounds
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Runs the library's normalizer, pre-tokenizer and model on distinct words, skipping the offset tracking that
    dominates the library's runtime. The tokenizer file is read on the driver and serialized with the encoder.
    Tokens must not span ``cut_chunks`` boundaries; a file that fails validation on a probe text is rejected.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary_size = max(self.tokenizer.get_vocab().values()) + 1
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self.added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Translation table for plain words, matching the library's output for each letter and for a leading space.
        self._rewritten = {
            ord(letter): "".join(self._words(letter)) for letter in _LATIN
        }
        self._rewritten[ord(" ")] = "".join(self._words(" a")).removesuffix("a")

        def is_context_dependent(token: AddedToken) -> bool:
            options = token.lstrip, token.rstrip, token.single_word, token.normalized
            return any(options) or bool(re.search(r"[\s.,]", token.content))

        chunks = (
            cut_chunks(pa.array([_PROBE_TEXT]))[0].cast(pa.large_string()).to_pylist()
        )
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if (
            any(map(is_context_dependent, added_tokens.values()))
            or expected_ids
            != Encoder.merge(self, self.split(chunks)[0]).values.tolist()
        ):
            raise ValueError(
                f"the tokens of {path} depend on the text around their word"
            )

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each worker rebuilds them."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> RaggedArray:
        """Return the token ids of each text, appending ``eos_id`` if given."""
        chunks, bounds = cut_chunks(texts)
        ids = RaggedArray.unpack(self._memo(chunks), TOKEN_ID_DTYPE).joined(bounds)
        if eos_id is None:
            return ids
        return RaggedArray(
            np.insert(ids.values, ids.bounds[1:], eos_id),
            ids.bounds + np.arange(len(ids.bounds)),
        )

    def split(self, chunks: list[str]) -> tuple[list[str | int], np.ndarray]:
        """Return the pre-tokenized words and the word bounds of each chunk. Added tokens are returned as ids."""
        words, bounds = [], [0]
        for chunk in chunks:
            if self._added_pattern.search(chunk):
                for index, part in enumerate(self._added_pattern.split(chunk)):
                    words += [self.added[part]] if index % 2 else self._words(part)
            elif _PLAIN_WORD.fullmatch(chunk):
                words.append(chunk.translate(self._rewritten))
            else:
                words += self._words(chunk)
            bounds.append(len(words))
        return words, np.array(bounds)

    def merge(self, words: list[str | int]) -> RaggedArray:
        """Return the token ids of each pre-tokenized word."""
        ids = []
        bounds = [0]
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            ids += (
                [word]
                if isinstance(word, int)
                else [token.id for token in tokenize(word)]
            )
            bounds.append(len(ids))
        return RaggedArray(np.array(ids, TOKEN_ID_DTYPE), np.array(bounds))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> VectorizedCache:
        return VectorizedCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        words, bounds = self.split(chunks)
        return self.merge(words).joined(bounds).astype(TOKEN_ID_DTYPE).pack()

    def _words(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
