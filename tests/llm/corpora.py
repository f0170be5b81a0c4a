"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import table

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row digest shortness keep_id class_id spans rest score size start ids hash pos words slot count".split()


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    clashing: bool = False,
) -> DataFrame:
    docs_df = table(spark, "doc_id long, text string", rows).coalesce(2)
    return with_clashing_columns(docs_df) if clashing else docs_df


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def random_words(rng: random.Random, word_count: int) -> list[str]:
    syllables = "ka ro mi te su na lé vo".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(word_count)
    ]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def library_ids(path: str, texts: Iterable[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
