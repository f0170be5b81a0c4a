"""RaBitQ (Gao and Long, 2024): 1-bit quantization of randomly rotated vectors, with an error bound per estimate."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

QUERY_BITS = 4


class Codes(NamedTuple):
    """RaBitQ codes. Each holds the sign bits of the rotated unit residual (packed into 64-bit words), the distance
    from the centroid, and the cosine similarity between that residual and its quantized form.
    """

    bits: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray


class Quantizer:
    """Quantizes centred vectors randomly rotated into ``code_bits`` dimensions. Error scales as 1 / sqrt(code_bits)."""

    def __init__(self, centre: np.ndarray, code_bits: int, seed: int):
        self.centre, self.seed = centre, seed
        self.code_bits = -(-max(code_bits, len(centre)) // 64) * 64

    @cached_property
    def _rotation(self) -> np.ndarray:
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.code_bits, len(self.centre))
        )
        return np.linalg.qr(gaussian)[0].T

    def encode(self, vectors: np.ndarray) -> Codes:
        directions, radius = self._directions(vectors)
        alignment = np.abs(directions).sum(axis=1) / np.sqrt(self.code_bits)
        return Codes(
            _words(directions > 0), radius, np.where(radius > 0, alignment, 1.0)
        )

    def estimate(
        self, queries: np.ndarray, codes: Codes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated squared distance from each query to each quantized vector, and its standard error.

        Queries are quantized to ``QUERY_BITS`` bit planes, so each inner product reduces to a few popcounts.
        """
        directions, radius = self._directions(queries)
        low = directions.min(axis=1, keepdims=True)
        step = (directions.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1)
        levels = np.rint((directions - low) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )

        dot_products = np.zeros((len(queries), len(codes.bits)), np.uint32)
        code_words = np.ascontiguousarray(codes.bits.T)
        for plane in reversed(range(QUERY_BITS)):
            dot_products <<= 1
            for query_word, code_word in zip(_words(levels >> plane & 1).T, code_words):
                dot_products += np.bitwise_count(query_word[:, None] & code_word)

        positive_sum = step * dot_products + low * np.bitwise_count(codes.bits).sum(
            axis=1
        )
        total_sum = step * levels.sum(axis=1, keepdims=True) + low * self.code_bits
        cosine = (2 * positive_sum - total_sum) / (
            np.sqrt(self.code_bits) * codes.alignment
        )
        variance = (
            np.maximum(1 - codes.alignment**2, 0) / (self.code_bits - 1) + step**2 / 12
        )
        scale = 2 * radius[:, None] * codes.radius
        return (
            radius[:, None] ** 2 + codes.radius**2 - scale * cosine,
            scale * np.sqrt(variance) / codes.alignment,
        )

    def _directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dim = vectors.shape[1]
        residuals = vectors - self.centre[:dim]
        radius = np.linalg.norm(residuals, axis=1)
        return (
            residuals / np.where(radius > 0, radius, 1)[:, None] @ self._rotation[:dim],
            radius,
        )


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view("<u8")
