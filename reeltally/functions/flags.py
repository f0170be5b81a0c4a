"""Subsets of a short, fixed list of labels, encoded as 64-bit bitmasks.

Unlike arrays, bitmasks can be merged with ``bit_or`` in Spark's fast hash aggregate. They add only a few bytes to
each shuffled row, whereas exploding the labels would multiply the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    call_function,
    col,
    concat,
    getbit,
    lit,
    when,
)

_BITS = 64


class Flags:
    """Expressions for a subset of ``labels`` stored as bitmasks in ``columns``. Null represents the empty set."""

    def __init__(self, labels: Sequence[str]):
        self._words = {
            f"_flags_{i}": list(labels[i : i + _BITS])
            for i in range(0, len(labels) or 1, _BITS)
        }
        self.columns = list(self._words)

    def collect(self, label_col: str) -> list[Column]:
        """Return aggregate expressions that set the bit for each value in ``label_col``."""
        positions = {
            name: array_position(_string_array_literal(labels), col(label_col))
            for name, labels in self._words.items()
        }
        return [
            bit_or(
                when(pos > 0, call_function("shiftleft", lit(1).cast("long"), pos - 1))
            ).alias(name)
            for name, pos in positions.items()
        ]

    def union(self) -> list[Column]:
        """Return aggregate expressions that merge the bitmasks across rows with bitwise OR."""
        return [bit_or(name).alias(name) for name in self.columns]

    def labels(self) -> Column:
        """Decode the bitmasks into an array of labels."""

        def decode_mask(name: str) -> Column:
            return F.filter(
                _string_array_literal(self._words[name]),
                lambda _, pos: getbit(name, pos) == 1,
            )

        return concat(*map(decode_mask, self.columns))


def _string_array_literal(labels: list[str]) -> Column:
    return lit(labels).cast("array<string>")
