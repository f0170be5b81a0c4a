"""A single shard of a BM25 inverted index, queried with its own documents."""

from __future__ import annotations

import numpy as np

from reeltally.llm.batches import RaggedArray, lengths_to_bounds, ranges

K1, B = 1.2, 0.75

# Terms that occur in more than this fraction of documents have their postings stored as a dense row.
DENSE_SHARE = 1 / 16


def inverse_frequencies(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


class BM25Index:
    """A BM25 index built from each document's distinct ``terms`` and their frequencies, ``tf``.

    ``idf`` and ``relative_lengths`` (document length over the mean) are corpus-wide, so scores are shard-independent.
    """

    def __init__(
        self,
        terms: RaggedArray,
        tf: np.ndarray,
        relative_lengths: np.ndarray,
        idf: np.ndarray,
    ):
        self._terms, doc_indices = terms, terms.owners()
        weights = (
            idf[terms.values]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * relative_lengths[doc_indices]))
        )
        doc_freqs = np.bincount(terms.values, minlength=len(idf))
        is_dense_term = doc_freqs > DENSE_SHARE * len(terms)
        self._dense_row = np.where(is_dense_term, np.cumsum(is_dense_term) - 1, -1)
        self._dense = np.zeros((is_dense_term.sum(), len(terms)), np.float32)
        dense_mask = is_dense_term[terms.values]
        self._dense[
            self._dense_row[terms.values[dense_mask]], doc_indices[dense_mask]
        ] = weights[dense_mask]
        by_term = np.flatnonzero(~dense_mask)[
            np.argsort(terms.values[~dense_mask], kind="stable")
        ]
        self._holders = np.where(is_dense_term, 0, doc_freqs)
        self._starts = lengths_to_bounds(self._holders)
        self._documents = doc_indices[by_term]
        self._weights = weights[by_term]

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document, using all terms of the document at index ``query_doc`` as the query."""
        query = self._terms[query_doc]
        dense_rows = self._dense_row[query]
        postings = ranges(self._starts[query], self._holders[query])
        sparse_scores = np.bincount(
            self._documents[postings], self._weights[postings], len(self._terms)
        )
        return self._dense[dense_rows[dense_rows >= 0]].sum(axis=0) + sparse_scores
