"""Obfuscation-resistant toxicity scoring: each text is deobfuscated by ``channel``, then classified.

The classifier is a sparse logistic regression whose features ("cues") are words and word prefixes. Weights are
non-negative, so adding benign text cannot mask an insult. A score depends only on the text, which is never truncated.
Null and empty texts get the minimum score, that of a text with no cues, and duplicate rows get identical scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, sqrt, xxhash64

from reeltally.llm.batches import (
    Batches,
    RaggedArray,
    CachedBroadcast,
    lengths_to_bounds,
    map_slices,
    slices,
)
from reeltally.llm.channel import Deobfuscator
from reeltally.llm.char_model import train_char_model
from reeltally.llm.corpus import drop_null_ids, texts
from reeltally.llm.words import split_words
from reeltally.operators.joins import shuffle_partitions
from reeltally.operators.ranking import greatest_per_key
from reeltally.workspace import materialize, scratch_scope

THRESHOLD = 0.5

# Prefix lengths, taken from each word plus a trailing space. The last length captures the whole word.
CUE_LENGTHS = (4, 5, 6, 7, 8, 1 << 20)
L1_PENALTY = 0.6
TRAINING_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        _, cue_ids, counts = find_cues(
            *self.deobfuscator.restore_spans(texts), self.cues
        )
        weighted_sums = np.bincount(
            cue_ids.owners(),
            self.weights[cue_ids.values] * _saturate_counts(counts),
            len(cue_ids),
        )
        return _logistic(self.bias + weighted_sums)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 30_000, max_cues: int = 5_000
) -> ToxicityModel:
    """Train the character model on all ``docs`` and fit the classifier to ``labels`` (``doc_id``, ``toxic``).

    The classifier is trained on at most ``sample_size`` labelled rows, sampled by a hash of the id, and has at most
    ``max_cues`` weights. Null labels are skipped, and a text or id with conflicting labels is treated as toxic. If
    there are no toxic examples, every score is below the threshold.
    """
    spark = docs.sparkSession
    deobfuscator = Deobfuscator(train_char_model(docs))
    deobfuscator_bc = CachedBroadcast(spark, deobfuscator)
    valid_labels = (
        drop_null_ids(labels)
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    labelled = (
        texts(docs).join(sampled_labels, "doc_id").withColumn("hash", xxhash64("text"))
    )
    # Deduplicate so that rare words in a heavily duplicated text are not selected as cues.
    deduplicated = greatest_per_key(labelled, ["hash"], ["toxic", "doc_id"])
    deduplicated = greatest_per_key(
        deduplicated.repartition(shuffle_partitions(spark), "doc_id"), ["doc_id"]
    )

    def deobfuscate_batch(batch: pa.RecordBatch):
        return deobfuscator_bc.value.restore(batch["text"]), batch["toxic"]

    with scratch_scope():
        sample = materialize(
            map_slices(
                deduplicated.select("text", "toxic"),
                deobfuscate_batch,
                "text string, toxic boolean",
            )
        )
        cues = _promising_cues(sample, max_cues)

        def extract_features(batch: pa.RecordBatch):
            _, cue_ids, counts = find_cues(*split_words(batch["text"]), cues)
            return (
                cue_ids.astype("<i4").pack(),
                RaggedArray(counts, cue_ids.bounds).astype("<i4").pack(),
                batch["toxic"],
            )

        examples = map_slices(
            sample, extract_features, "cues binary, times binary, toxic boolean"
        ).toArrow()
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    cue_ids, counts = (
        RaggedArray.unpack(examples[name].combine_chunks(), "<i4")
        for name in ("cues", "times")
    )
    targets = examples["toxic"].to_numpy().astype(float)
    return ToxicityModel(
        deobfuscator,
        cues,
        *fit_weights(cue_ids, _saturate_counts(counts.values), targets, len(cues)),
    )


def restore_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated ``text`` used as classifier input."""
    deobfuscator_bc = CachedBroadcast(docs.sparkSession, deobfuscator)

    def deobfuscate_batch(batch: pa.RecordBatch):
        return batch["doc_id"], deobfuscator_bc.value.restore(batch["text"])

    return map_slices(texts(docs), deobfuscate_batch, "doc_id long, text string")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1. Does not shuffle."""
    model_bc = CachedBroadcast(docs.sparkSession, model)

    def score_batch(batch: pa.RecordBatch):
        return batch["doc_id"], model_bc.value.score(batch["text"])

    return map_slices(texts(docs), score_batch, "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    model_bc = CachedBroadcast(docs.sparkSession, model)

    def filter_batches(batches: Batches):
        for batch in slices(batches, "text"):
            yield batch.filter(
                model_bc.value.score(batch["text"].fill_null("")) < threshold
            )

    return drop_null_ids(docs).mapInArrow(filter_batches, docs.schema)


def find_cues(
    spans: pa.Array, span_ids: RaggedArray, cues: pa.Array | None = None
) -> tuple[pa.Array, RaggedArray, np.ndarray]:
    """Return the cue vocabulary, the cue ids found in each text, and their occurrence counts.

    ``span_ids`` encodes each text as indices into the deobfuscated ``spans``. ``cues`` defaults to all cues found.
    """
    words, word_ids = split_words(
        pc.replace_substring_regex(spans, r"[^\pL\pM ]+", " ")
    )
    padded_words = pc.binary_join_element_wise(words, "", " ")
    prefixes = pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded_words, 0, length) for length in CUE_LENGTHS]
    )
    cues = prefixes.unique() if cues is None else cues
    prefix_ids = (
        pc.index_in(prefixes, cues)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(CUE_LENGTHS), len(words))
        .T
    )
    is_new_cue = (prefix_ids >= 0) & (np.diff(prefix_ids, prepend=-1) != 0)
    cue_ids = RaggedArray(
        prefix_ids[is_new_cue], lengths_to_bounds(is_new_cue.sum(axis=1))
    )
    for indices in (word_ids, span_ids):
        cue_ids = cue_ids.take(indices.values).joined(indices.bounds)
    return cues, *cue_ids.counted(32)


def fit_weights(
    cue_ids: RaggedArray, values: np.ndarray, targets: np.ndarray, num_cues: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to the L1-penalized logistic loss by accelerated projected gradient descent.

    One synthetic non-toxic example with no cues keeps the bias finite, and negative if there is no training data.
    """
    rows = np.append(cue_ids.owners(), np.arange(len(targets) + 1))
    columns = np.append(cue_ids.values, np.full(len(targets) + 1, num_cues))
    values = np.append(values, np.ones(len(targets) + 1))
    targets = np.append(targets, 0)
    # A diagonal upper bound on the Hessian gives a safe step size for each weight.
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows], num_cues + 1) / 4
        + 1e-9
    )
    weights = lookahead = np.zeros(num_cues + 1)
    for step in range(TRAINING_STEPS):
        errors = _logistic(np.bincount(rows, values * lookahead[columns])) - targets
        updated = (
            lookahead
            - np.bincount(columns, values * errors[rows], num_cues + 1) / curvature
        )
        updated[:num_cues] = np.maximum(
            updated[:num_cues] - L1_PENALTY / curvature[:num_cues], 0
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:num_cues], float(weights[num_cues])


def _promising_cues(sample: DataFrame, max_cues: int) -> pa.Array:
    """Select the cues whose toxic rate is at least 1/3 and most significantly exceeds the sample's base rate."""

    def count_cues(batch: pa.RecordBatch):
        cues, cue_ids, _ = find_cues(*split_words(batch["text"]))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[cue_ids.owners()]
        return cues, *(
            np.bincount(ids, minlength=len(cues))
            for ids in (cue_ids.values[is_toxic], cue_ids.values)
        )

    base_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    counts = (
        map_slices(sample, count_cues, "cue string, toxic long, texts long")
        .groupBy("cue")
        .sum()
    )
    toxic_count = col("sum(toxic)")
    total_count = col("sum(texts)")
    significance = (toxic_count - base_rate * total_count) / sqrt(total_count + 2)
    top_cues = (
        counts.where((toxic_count > 1) & (3 * toxic_count >= total_count))
        .orderBy(significance.desc(), "cue")
        .limit(max_cues)
    )
    return pa.array([row.cue for row in top_cues.collect()], pa.string())


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    """Apply term frequency saturation: 1 for a single occurrence, approaching 2 as the count grows."""
    return 2 - 1 / counts


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
