"""Map tags to a canonical spelling by normalizing case, punctuation and Unicode form and correcting typos."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    struct,
    trim,
)

from reeltally.operators.joins import Lookup, lookup_join

MIN_FUZZY_MATCH_LENGTH = 5
DOMINANCE_RATIO = 5


def normalize_tag(tag_col: str) -> Column:
    """Normalize a tag to lowercase NFKC, collapsing punctuation, separators and control characters to single spaces."""

    @arrow_udf("string")
    def normalize_nfkc(tags: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFKC", text or "") for text in tags.to_pylist()],
            pa.string(),
        )

    return trim(
        regexp_replace(lower(normalize_nfkc(tag_col)), r"[\p{P}\p{Z}\p{Cc}]+", " ")
    )


def tag_spellings(tags: DataFrame) -> DataFrame:
    """Map each distinct ``tag`` in a stored table to its normalized ``form`` and ``preferred`` spelling.

    ``users`` is the form's distinct user count. A form is corrected to the most used form at edit distance 1 if
    that has at least ``DOMINANCE_RATIO`` times as many users. Corrections are applied transitively. Null tags and
    tags that normalize to an empty string are excluded.
    """
    raw_tags = tags.select("tag").dropna().distinct()
    forms = Lookup.of(raw_tags.withColumn("form", normalize_tag("tag")))
    tag_uses = forms.join(tags.select("tag", "uid"), "tag", stored=True).where(
        col("form") != ""
    )
    user_counts = Lookup.of(
        tag_uses.groupBy("form").agg(count_distinct("uid").alias("users"))
    )
    resolved_forms = user_counts.rows.join(
        _resolve_correction_chains(_find_spelling_corrections(user_counts.rows)),
        "form",
        "left",
    )
    spellings = lookup_join(forms.rows, resolved_forms, "form", stored=True)
    return spellings.select(
        "tag", "form", "users", coalesce("preferred", "form").alias("preferred")
    )


def with_preferred_spelling(tags: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add the ``preferred`` spelling to every row of the stored ``tags`` table; null where there is none."""
    joined = lookup_join(
        tags, spellings.select("tag", "preferred"), "tag", "left", stored=True
    )
    return joined.select(*tags.columns, "preferred")


def _find_spelling_corrections(forms: DataFrame) -> DataFrame:
    """Return each ``form`` that should be corrected, with its immediate ``preferred`` replacement.

    Each form generates a pattern for every position where a wildcard can be inserted or replace a character.
    Two forms are at edit distance 1 if and only if they share a pattern, so taking the most used form per pattern
    avoids pairwise comparison. The number of forms per pattern is bounded by the alphabet size.
    """
    form_length = length("form")
    edit_positions = forms.where(form_length >= MIN_FUZZY_MATCH_LENGTH).withColumn(
        "place", explode(sequence(lit(0), 2 * form_length))
    )
    # Normalized forms never contain "?", so it is a safe wildcard. Hashing keeps the keys short for long forms.
    pattern = expr(
        "unhex(md5(left(form, int(place div 2)) || '?' || substr(form, int((place + 3) div 2))))"
    )
    top_form = F.min(struct((-col("users")).alias("lead"), "form")).over(
        Window.partitionBy("pattern")
    )
    candidates = edit_positions.withColumn("pattern", pattern).withColumn(
        "leader", top_form
    )
    corrections = candidates.where(
        -col("leader.lead") >= DOMINANCE_RATIO * col("users")
    )
    return corrections.groupBy("form").agg(F.min("leader")["form"].alias("preferred"))


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve each correction chain to its final form by pointer jumping.

    Each pass doubles the hops covered. User counts grow geometrically along a chain, so only a few passes are needed.
    """
    paths = Lookup.of(corrections)
    while True:
        next_hops = paths.select(
            col("form").alias("preferred"), col("preferred").alias("onward")
        )
        extended_paths = next_hops.join(paths.rows, "preferred", "left", stored=True)
        if extended_paths.where(col("onward").isNotNull()).isEmpty():
            return paths.rows
        paths = Lookup.of(
            extended_paths.select(
                "form", coalesce("onward", "preferred").alias("preferred")
            )
        )
