"""Predefined queries that run the corpus operators.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``. Where an operator produces text,
token ids or files, the query returns digests instead. Queries that can be expressed in SQL have a DuckDB equivalent
in a ``<NAME>_SQL`` constant, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, lower, sha2

from reeltally.llm.bpe import encode_documents
from reeltally.llm.exact_dedup import exact_duplicates
from reeltally.llm.near_dedup import near_duplicate_classes
from reeltally.llm.neighbours import build_index, nearest_neighbours
from reeltally.llm.packing import pack_documents
from reeltally.llm.sharding import assign_shards
from reeltally.llm.substring_dedup import repeated_passages
from reeltally.llm.token_store import write_tokens
from reeltally.llm.tokens import tokenizer_file
from reeltally.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from reeltally.llm.warc import read_archive, write_archive
from reeltally.workspace import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(col("vec_id") % 100 == 0), k=10
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER),
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size along a Hilbert curve over language, source and length."""
    assignments = assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    balance_by = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using five-word shingles and a similarity of at least 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    output_dir = scratch_folder(spark, "warc").path
    write_archive(read_table(spark, data_dir, "pages"), output_dir)
    return read_archive(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents with their lexical neighbours into 2048-token sequences and return one row per piece."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as wavelet matrices, read them back and return a summary of each document."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "tokens").path
    stored_docs = write_tokens(
        docs, output_dir, tokenizer_file(WORD_TOKENIZER), END_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
