"""String helpers for trimming, pipe-delimited lists, tokenization and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Trim every character up to and including the space (U+0020), which covers tabs and control characters.
TRIM_CHARS = "".join(map(chr, range(0x21)))
LIST_SEPARATOR = "|"

_DECIMAL = r"\A[\x00-\x20]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*\z"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing ``TRIM_CHARS`` from ``text``. Non-breaking spaces are preserved."""
    return btrim(text, lit(TRIM_CHARS))


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase ``text``. Used to normalize tags and towns for comparison."""
    return lower(trim(text))


def split_list(text: Column | str) -> Column:
    """Split a pipe-delimited string into its raw entries."""
    return split(text, "\\" + LIST_SEPARATOR)


def list_entries(text: Column | str) -> Column:
    """Split on pipes into distinct, trimmed, non-empty entries in first-seen order. Null returns an empty array."""
    entries = array_distinct(array_remove(transform(split_list(text), trim), ""))
    return coalesce(entries, array())


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase sequences of Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def letters_and_numbers(text: Column | str) -> Column:
    """Lowercase ``text`` and remove everything except Unicode letters and numbers."""
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and padding. Return null if invalid."""
    # The cast accepts exactly this format, except that it also treats DEL as padding.
    return when(~text.contains("\x7f"), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite, optionally padded number such as ``4``, ``.5``, ``3.`` or ``4.5e0``. Return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
