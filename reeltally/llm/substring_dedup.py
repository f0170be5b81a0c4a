"""Substring deduplication: find exact and near-duplicate passages whose source is a document with a smaller id.

1. Seeding: every word k-mer is a seed, short enough that some survive the maximum edits allowed in a passage. Each
   is joined to its first occurrence, so the number of anchors is linear in the number of copies.
2. Chaining: a document's anchors to each source are chained colinearly, with gap costs.
3. Alignment: chains that cannot contain a passage are filtered out using 4-bit sketches of the surrounding words.
   For the remaining chains, only those words are fetched from both texts and aligned.
4. Exact-match fallback: a passage's seeds may first occur in fragments that are each too short to align. Where all
   seeds of a span are duplicates and no exact alignment covers it, every passage-length window is matched by hash,
   as are the windows around the first occurrences of its unaligned seeds.
5. Residual near-duplicates: spans of duplicate seeds that no passage covers are re-anchored against each other, which
   excludes the fragments, then chained and aligned again until none remain; see ``_behind_scraps``.

Every exact duplicate of passage length is found. A near-duplicate can be missed if almost all its seeds first occur
elsewhere and are too far apart to form a span. Texts are read in full. Null, empty and short texts have no passages,
and duplicates within a document are ignored. For rows with the same id, the lexicographically greatest text is used.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    when,
)

from reeltally.llm.batches import (
    Batches,
    RaggedArray,
    lengths_to_bounds,
    map_partitions,
    map_slices,
    run_bounds,
    slices,
    whole_groups,
)
from reeltally.llm.chaining import DROP_EDITS, Alignment, Match, align, chains
from reeltally.llm.corpus import wrap_rows_in_struct, deduplicate_by_id, texts
from reeltally.llm.seeding import all_anchors, corpus_anchors, first_anchors
from reeltally.llm.words import WORD_PATTERN, hash_words, sliding_hashes
from reeltally.operators.frames import union_by_name
from reeltally.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    build_bloom_filter,
    shuffle_partitions,
)
from reeltally.workspace import materialize, scratch_scope

_PASSAGE = ("doc_id", "source_doc_id", *Alignment._fields)
_EXCERPT = "doc_id long, item int, holder long, low int, high int, matches binary"


@dataclass(frozen=True)
class Repeats:
    """Match thresholds: a passage needs at least ``min_words`` words and a ``min_identity`` fraction left unedited."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4

    def __post_init__(self):
        if not 0 < self.min_identity < 1 or self.least_shared(self.seed_words) < 1:
            raise ValueError(
                "a passage must keep a whole window of seed words, and identity must lie between 0 and 1"
            )

    @property
    def most_edits(self) -> int:
        """Maximum number of edits allowed in a minimum-length passage."""
        return math.floor(round(self.min_words * (1 - self.min_identity), 6))

    def least_shared(self, width: int) -> int:
        """Return the fewest ``width``-grams a passage can share with its source. An edit breaks at most ``width``."""
        return (
            math.ceil(round(self.min_words * (1 - width * (1 - self.min_identity)), 6))
            - width
            + 1
        )


def repeated_passages(docs: DataFrame, config: Repeats = Repeats()) -> DataFrame:
    """Return one row per duplicate passage. Passages within a document may overlap.

    Words ``[start, end)`` of ``doc_id`` match words ``[source_start, source_end)`` of ``source_doc_id``,
    and ``edits`` is the number of edits between them.
    """
    return _passages(texts(deduplicate_by_id(docs)), config)


def cut_repeated_passages(docs: DataFrame, config: Repeats = Repeats()) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving all columns. Documents that become empty are dropped."""
    docs = deduplicate_by_id(docs)
    spans = (
        _passages(texts(docs), config)
        .groupBy("doc_id")
        .agg(collect_set(array("start", "end")).alias("spans"))
    )

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists.to_pylist())
        return pa.array(
            [cut_words(text.as_py(), spans) if spans else None for text, spans in rows],
            pa.string(),
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for the filter.
    remaining_text = remove_spans.asNondeterministic()(
        when(col("spans").isNotNull(), col("row.text")), "spans"
    )
    rows = (
        wrap_rows_in_struct(docs)
        .join(spans, "doc_id", "left")
        .withColumn("rest", remaining_text)
    )
    updated_row = (
        col("row").withField("text", coalesce("rest", "row.text")).alias("row")
    )
    return rows.where(~col("rest").eqNullSafe("")).select(updated_row).select("row.*")


def cut_words(text: str, spans: list[list[int]]) -> str:
    """Remove the given word ranges and their trailing whitespace from ``text``, leaving the rest unchanged."""
    starts = [*(word.start() for word in WORD_PATTERN.finditer(text)), len(text)]
    segments, cursor = [], 0
    for start, end in sorted(spans):
        segments.append(text[cursor : starts[start]])
        cursor = max(cursor, starts[end])
    return (
        "".join(segments) + text[cursor:]
        if cursor < len(text)
        else "".join(segments).rstrip()
    )


def _passages(corpus: DataFrame, config: Repeats) -> DataFrame:
    with scratch_scope() as scope:
        with scratch_scope() as seeding_scope:
            excerpts = seeding_scope.keep(
                _excerpts_to_fetch(corpus_anchors(corpus, config.seed_words), config)
            )
        excerpts = _filter_candidate_chains(excerpts, corpus, config)
        corpus = build_bloom_filter(
            materialize(excerpts.select(col("holder").alias("doc_id")).distinct()), 8
        )(corpus)
        aligned = materialize(_align_excerpts(_with_words(excerpts, corpus), config))
        windows = aligned.where(col("covered").isNotNull()).select(
            "hash", "doc_id", "start", "covered"
        )
        passage_dfs = [
            _select_passages(aligned),
            _find_remaining_exact_passages(windows, config),
            *_behind_scraps(aligned, corpus, config),
        ]
        best_match = F.min(
            struct("edits", "source_doc_id", "source_start", "source_end")
        ).alias("closest")
        deduplicated = (
            union_by_name(passage_dfs).groupBy("doc_id", "start", "end").agg(best_match)
        )
        return scope.keep(deduplicated.select("*", "closest.*").select(*_PASSAGE))


def _select_passages(aligned: DataFrame) -> DataFrame:
    return aligned.where(col("hash").isNull()).select(*_PASSAGE)


def _select_uncovered_seeds(aligned: DataFrame) -> DataFrame:
    return aligned.where(col("hash").isNotNull() & col("covered").isNull()).select(
        "hash", "doc_id", "start"
    )


def _behind_scraps(
    aligned: DataFrame, corpus: DataFrame, config: Repeats
) -> Iterator[DataFrame]:
    """Yield the passages found among the uncovered seeds in ``aligned``.

    Each pass joins the remaining seeds to their first occurrence among themselves, which takes linear work and
    resolves large duplicate clusters. Once few pairs remain, or a pass fails to halve them, a final pass joins each
    seed to all its occurrences in earlier documents.
    """
    seeds = _select_uncovered_seeds(aligned)
    prev_num_pairs = math.inf
    pair_threshold = 0
    corpus = materialize(
        corpus.join(materialize(seeds.select("doc_id").distinct()), "doc_id", "semi")
    )
    while True:
        totals = (
            seeds.groupBy("hash")
            .count()
            .selectExpr("sum(count)", "sum(count / 2 * (count - 1))")
        )
        num_seeds, num_pairs = totals.first()
        if not num_pairs:
            return
        pair_threshold = max(pair_threshold, num_seeds)
        is_last = num_pairs <= pair_threshold or 2 * num_pairs > prev_num_pairs
        with scratch_scope() as scope:
            anchors = all_anchors(seeds) if is_last else first_anchors(seeds)
            excerpts = _filter_candidate_chains(
                materialize(_excerpts_to_fetch(anchors, config, again=True)),
                corpus,
                config,
            )
            aligned = scope.keep(_align_excerpts(_with_words(excerpts, corpus), config))
        yield _select_passages(aligned)
        if is_last:
            return
        seeds = _select_uncovered_seeds(aligned)
        prev_num_pairs = num_pairs


def _excerpts_to_fetch(
    anchors: DataFrame, config: Repeats, again: bool = False
) -> DataFrame:
    """Chain the anchors of each ``doc_id`` and list the word ranges ``[low, high)`` to fetch from each ``holder``.

    Each chain produces two rows, ordered by ``item``: the document's excerpt, then the source's excerpt with the
    chain's ``matches``. Rows with a null ``item`` are spans of duplicate seeds. If ``matches`` is set, it lists the
    seeds to re-anchor when no passage covers them. Otherwise the span's windows are matched by hash, which residual
    passes (``again=True``) do not need to repeat.

    A chain with fewer than half the seeds guaranteed in a passage is dropped as spurious, unless it lies in a span
    of duplicates, where the other seeds may simply have different sources. In that case even one seed is aligned.
    """
    min_words = config.min_words
    width = config.seed_words
    margin = config.min_words + config.most_edits
    min_anchors = config.least_shared(width) // 2

    def chain_document(
        doc_id: int, starts: np.ndarray, sources: np.ndarray, shifts: np.ndarray
    ) -> Iterator[tuple]:
        in_exact_run, in_fuzzy_run, is_resolved = np.zeros((3, len(starts)), bool)
        for run in () if again else _stretches(starts, 1, min_words - width, 1):
            in_exact_run[run] = True
            yield doc_id, None, doc_id, int(starts[run][0]), int(
                starts[run][-1]
            ) + width, None
        fuzzy_runs = _fuzzy_stretches(starts, config)
        for run in fuzzy_runs:
            in_fuzzy_run[run] = True
            is_resolved[run] = _is_inside_exact_copy(
                starts[run], sources[run], shifts[run], config
            )

        is_informative = ~is_resolved & ~_echoes(starts, sources, shifts, min_words)
        is_candidate = is_informative & (sources != doc_id)
        chain_ids = np.arange(len(starts))
        item_ids = itertools.count()
        for group in _neighbourhoods(
            np.flatnonzero(is_candidate),
            starts,
            sources,
            in_fuzzy_run,
            min_anchors,
            2 * min_words,
        ):
            matches = _matches(group, starts, shifts, width)
            for chain in (
                chains(list(matches), min_words // 2)
                if len(matches) > 1
                else [list(matches)]
            ):
                members = np.concatenate([matches[match] for match in chain])
                if len(members) >= min_anchors or in_fuzzy_run[members].any():
                    is_resolved[members], chain_ids[members] = True, members[0]
                    (first, _, first_shift), (_, last, last_shift) = chain[0], chain[-1]
                    source_range = (
                        first + first_shift - margin,
                        last + last_shift + margin,
                    )
                    yield doc_id, next(item_ids), doc_id, first - margin, int(
                        starts[members].max()
                    ) + margin, None
                    yield doc_id, next(item_ids), int(
                        sources[group[0]]
                    ), *source_range, np.array(chain, "<i4").tobytes()
        for run in fuzzy_runs:
            # A run that forms a single chain is already matched to the first occurrence of all its seeds.
            if len(set(chain_ids[run][is_informative[run]].tolist())) > 1:
                seeds = starts[run][is_informative[run]]
                yield doc_id, None, doc_id, int(seeds[0]), int(
                    seeds[-1]
                ) + width, seeds.astype("<i4").tobytes()
        needs_fallback = in_exact_run & ~is_resolved & (sources != doc_id)
        for source, source_start in set(
            zip(
                sources[needs_fallback].tolist(),
                (starts + shifts)[needs_fallback].tolist(),
            )
        ):
            yield source, None, source, source_start + width - min_words, source_start + min_words, None

    def chain_anchors(batches: Batches):
        for batch in whole_groups(batches, "doc_id"):
            doc_ids, *columns = (
                batch[name].to_numpy()
                for name in ("doc_id", "start", "source_doc_id", "shift")
            )
            excerpt_rows = []
            for begin, end in itertools.pairwise(run_bounds(doc_ids)):
                excerpt_rows += chain_document(
                    int(doc_ids[begin]), *(column[begin:end] for column in columns)
                )
            yield list(zip(*excerpt_rows))

    excerpts = map_partitions(
        _partition_by_document(anchors, "start"), chain_anchors, _EXCERPT
    )
    return excerpts.withColumn("low", greatest("low", lit(0))).distinct()


def _stretches(
    starts: np.ndarray, max_gap: int, min_span: int, min_seeds: int
) -> list[slice]:
    """Split ``starts`` at gaps above ``max_gap`` and return the runs that meet ``min_span`` and ``min_seeds``."""
    breaks = np.flatnonzero(starts[1:] - starts[:-1] > max_gap) + 1
    begins = np.append(0, breaks)
    ends = np.append(breaks, len(starts))
    is_long = (starts[ends - 1] - starts[begins] >= min_span) & (
        ends - begins >= min_seeds
    )
    return list(map(slice, begins[is_long], ends[is_long]))


def _fuzzy_stretches(starts: np.ndarray, config: Repeats) -> list[slice]:
    """Return candidate near-duplicates: runs with short gaps and a passage's minimum seed count and unedited length."""
    width = config.seed_words
    return _stretches(
        starts,
        4 * width,
        config.min_words - config.most_edits - width,
        config.least_shared(width),
    )


def _is_inside_exact_copy(
    starts: np.ndarray, sources: np.ndarray, shifts: np.ndarray, config: Repeats
) -> np.ndarray:
    """Flag the anchors of a run that are redundant because they lie well inside an exact match to another location."""
    min_words = config.min_words
    width = config.seed_words
    is_inside = np.zeros(len(starts), bool)
    order = np.lexsort((shifts, sources))
    runs = run_bounds(
        sources[order],
        shifts[order],
        np.cumsum(np.diff(starts[order], prepend=0) > width),
    )
    first_starts = starts[order[runs[:-1]]]
    last_starts = starts[order[runs[1:] - 1]]
    exact_runs = np.flatnonzero(last_starts - first_starts >= min_words - width)
    for first, last in zip(first_starts[exact_runs], last_starts[exact_runs]):
        interior = first + min_words * (first > starts[0]), last + 1 - min_words * (
            last < starts[-1]
        )
        is_inside[slice(*np.searchsorted(starts, interior))] = True
    for run in exact_runs:
        is_inside[order[runs[run] : runs[run + 1]]] = False
    return is_inside


def _echoes(
    starts: np.ndarray, sources: np.ndarray, shifts: np.ndarray, distance: int
) -> np.ndarray:
    """Flag all but the first of nearby anchors to the same source position, so repetitive text matches only once."""
    source_starts = starts + shifts
    is_repeat = np.zeros(len(starts), bool)
    order = np.lexsort((source_starts, sources))
    curr, prev = order[1:], order[:-1]
    same_position = (sources[curr] == sources[prev]) & (
        source_starts[curr] == source_starts[prev]
    )
    is_repeat[curr] = same_position & (starts[curr] - starts[prev] < distance)
    return is_repeat


def _neighbourhoods(
    anchors: np.ndarray,
    starts: np.ndarray,
    sources: np.ndarray,
    wanted: np.ndarray,
    min_anchors: int,
    max_gap: int,
) -> list[np.ndarray]:
    """Split ``anchors`` by source and at long gaps. Keep groups with at least ``min_anchors`` or a ``wanted`` one."""
    anchors = anchors[np.argsort(sources[anchors], kind="stable")]
    runs = run_bounds(
        sources[anchors], np.cumsum(np.diff(starts[anchors], prepend=0) > max_gap)
    )
    keep_mask = (np.diff(runs) >= min_anchors) | np.logical_or.reduceat(
        wanted[anchors], runs[:-1]
    )
    return [anchors[runs[run] : runs[run + 1]] for run in np.flatnonzero(keep_mask)]


def _matches(
    anchors: np.ndarray, starts: np.ndarray, shifts: np.ndarray, width: int
) -> dict[Match, np.ndarray]:
    """Merge adjacent or overlapping anchors on a diagonal into matches. Map each to its anchors, in text order."""
    runs = [anchors]
    if len(anchors) > 1:
        anchors = anchors[np.argsort(shifts[anchors], kind="stable")]
        curr, prev = anchors[1:], anchors[:-1]
        breaks = (shifts[curr] != shifts[prev]) | (starts[curr] - starts[prev] > width)
        runs = np.split(anchors, np.flatnonzero(breaks) + 1)
    matches = {
        Match(int(starts[run[0]]), int(starts[run[-1]]), int(shifts[run[0]])): run
        for run in runs
    }
    return {match: matches[match] for match in sorted(matches)}


def _filter_candidate_chains(
    excerpts: DataFrame, corpus: DataFrame, config: Repeats
) -> DataFrame:
    """Drop chains from the materialized ``excerpts`` whose two texts share too few word trigrams for a passage.

    Most chains are spurious, increasingly so as the corpus grows. Only a 4-bit sketch of each word is shuffled here.
    Equal words have equal sketches, so there are no false negatives.
    """
    columns = excerpts.columns
    min_trigrams = config.least_shared(3)
    chunk_size = 1024

    def to_sketches(batch: pa.RecordBatch):
        words = hash_words(batch["text"])
        nibbles = np.insert(
            words.values.astype("u1") & 15, words.bounds[1:][words.lengths % 2 == 1], 0
        )
        return (
            batch["doc_id"],
            RaggedArray(
                nibbles[::2] | nibbles[1::2] << 4,
                lengths_to_bounds((words.lengths + 1) // 2),
            ).pack(),
        )

    def filter_partition(batches: Batches):
        for batch in whole_groups(batches, "doc_id"):
            for begin in range(0, len(batch), chunk_size):
                rows = batch.slice(begin, chunk_size)
                is_candidate = (
                    _shared_runs(RaggedArray.unpack(rows["words"])) >= min_trigrams
                )
                yield rows.select(columns).filter(np.repeat(is_candidate, 2)).columns

    is_chain = col("item").isNotNull()
    sketches = map_slices(corpus, to_sketches, "holder long, words binary")
    with scratch_scope() as scope:
        sketched = _fetch_excerpt_words(
            excerpts.where(is_chain), sketches, "low div 2", "(high + 1) div 2"
        )
        candidates = map_partitions(
            _partition_by_document(sketched, "item"), filter_partition, _EXCERPT
        )
        return scope.keep(candidates.unionByName(excerpts.where(~is_chain)))


def _shared_runs(sketches: RaggedArray) -> np.ndarray:
    """For each pair of rows, count the first's nibble trigrams that occur in the second. May slightly overcount."""
    nibbles = (
        np.stack([sketches.values & 15, sketches.values >> 4], axis=1)
        .ravel()
        .astype(np.int32)
    )
    rows = np.repeat(np.arange(len(sketches), dtype=np.int32), 2 * sketches.lengths)
    trigrams = (
        (rows >> 1) << 12
        | nibbles << 8
        | np.roll(nibbles, -1) << 4
        | np.roll(nibbles, -2)
    )
    is_second = rows & 1 == 1
    is_present = np.zeros(len(sketches) // 2 << 12, bool)
    is_present[trigrams[is_second]] = True
    return np.bincount(
        trigrams[is_present[trigrams] & ~is_second] >> 12, minlength=len(sketches) // 2
    )


def _with_words(excerpts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add each excerpt's word hashes, sliced from its ``holder`` document."""

    def to_word_hashes(batch: pa.RecordBatch):
        return batch["doc_id"], hash_words(batch["text"]).pack()

    words = map_slices(corpus, to_word_hashes, "holder long, words binary")
    return _fetch_excerpt_words(excerpts, words, "4 * low", "4 * high").drop("high")


def _fetch_excerpt_words(
    excerpts: DataFrame, doc_words: DataFrame, begin: str, end: str
) -> DataFrame:
    """Join on ``holder`` and add bytes ``[begin, end)`` of its ``words``. Skewed join keys are salted."""
    skewed_keys = HotKeys(excerpts, ["holder"])
    joined = skewed_keys.split(excerpts).join(
        skewed_keys.replicate(doc_words), ["holder", SALT_COLUMN]
    )
    return joined.withColumn(
        "words", expr(f"substring(words, int({begin}) + 1, int({end} - {begin}))")
    ).drop(SALT_COLUMN)


def _align_excerpts(excerpts: DataFrame, config: Repeats) -> DataFrame:
    """Align excerpts and return passages, windows outside any exact passage, and seeds outside any passage.

    Window and seed rows have a ``hash``. Only window rows set ``covered``, which is true inside a fuzzy passage.
    """
    edit_cost = 1 / (1 - config.min_identity)
    min_words = config.min_words
    width = config.seed_words
    min_seeds = config.least_shared(config.seed_words)
    min_bigrams = config.least_shared(2)
    drop_edits = max(config.most_edits, DROP_EDITS)

    def align_chain(target: dict, source: dict) -> list[Alignment]:
        words = [
            np.frombuffer(excerpt["words"], "<u4").tolist()
            for excerpt in (target, source)
        ]
        source_bigrams = set(itertools.pairwise(words[1]))
        if (
            sum(map(source_bigrams.__contains__, itertools.pairwise(words[0])))
            < min_bigrams
        ):
            return []
        offsets = (target["low"], target["low"], source["low"], source["low"], 0)
        alignments = []
        for first, last, shift in (
            np.frombuffer(source["matches"], "<i4").reshape(-1, 3).tolist()
        ):
            low = max(first - min_words, target["low"])
            high = min(last + min_words, target["low"] + len(words[0]))
            if (
                not alignments
                or low < alignments[-1].start
                or high > alignments[-1].end
            ):
                local = align(
                    *words,
                    first - target["low"],
                    first + shift - source["low"],
                    edit_cost,
                    drop_edits,
                )
                alignments.append(Alignment(*map(sum, zip(local, offsets))))
        return [
            aln
            for aln in alignments
            if min(aln.end - aln.start, aln.source_end - aln.source_start) >= min_words
        ]

    def find_unmatched_windows(span: dict, passages: list[Alignment]) -> np.ndarray:
        hashes = sliding_hashes(np.frombuffer(span["words"], "<u4"), min_words).view(
            np.int64
        )
        covered, has_exact_match = np.zeros((2, len(hashes)), bool)
        for passage in passages:
            contained = slice(
                max(passage.start - span["low"], 0),
                max(passage.end - min_words + 1 - span["low"], 0),
            )
            (covered if passage.edits else has_exact_match)[contained] = True
        starts = np.flatnonzero(~has_exact_match)
        # Deduplicate identical windows starting within one window length: the first and last cover all the others.
        dedup_keys = hashes[starts] + 2 * (starts // min_words) + covered[starts]
        starts = np.union1d(
            *(
                starts[::step][np.unique(dedup_keys[::step], return_index=True)[1]]
                for step in (1, -1)
            )
        )
        doc_ids = np.full(len(starts), span["doc_id"])
        return np.stack(
            [doc_ids, span["low"] + starts, hashes[starts], covered[starts]]
        )

    def find_uncovered_seeds(span: dict, passages: list[Alignment]) -> np.ndarray:
        starts = np.frombuffer(span["matches"], "<i4")
        for passage in passages:
            starts = starts[(starts < passage.start) | (starts + width > passage.end)]
        if len(starts) < min_seeds:
            return np.zeros((3, 0), np.int64)
        hashes = sliding_hashes(np.frombuffer(span["words"], "<u4"), width).view(
            np.int64
        )
        return np.stack(
            [np.full(len(starts), span["doc_id"]), starts, hashes[starts - span["low"]]]
        )

    def align_partition(batches: Batches):
        for batch in whole_groups(slices(batches, "words"), "doc_id"):
            passage_rows = []
            windows = [np.zeros((4, 0), np.int64)]
            seeds = [np.zeros((3, 0), np.int64)]
            for doc_id, rows in itertools.groupby(
                batch.to_pylist(), lambda row: row["doc_id"]
            ):
                passages = set()
                for row in rows:
                    if row["item"] is None:
                        output, find_remaining = (
                            (seeds, find_uncovered_seeds)
                            if row["matches"]
                            else (windows, find_unmatched_windows)
                        )
                        output.append(
                            find_remaining(row, [passage for _, passage in passages])
                        )
                    else:
                        source = next(rows)
                        passages.update(
                            (source["holder"], passage)
                            for passage in align_chain(row, source)
                        )
                passage_rows += [
                    (doc_id, source, *passage, None, None)
                    for source, passage in sorted(passages)
                ]
            yield list(zip(*passage_rows))
            doc_ids, starts, hashes, covered = np.hstack(windows)
            nulls = pa.nulls(len(doc_ids))
            yield doc_ids, nulls, starts, *[nulls] * 4, hashes, covered.astype(bool)
            doc_ids, starts, hashes = np.hstack(seeds)
            nulls = pa.nulls(len(doc_ids))
            yield doc_ids, nulls, starts, *[nulls] * 4, hashes, nulls

    alignment_fields = ", ".join(f"{name} int" for name in Alignment._fields)
    schema = f"doc_id long, source_doc_id long, {alignment_fields}, hash long, covered boolean"
    return map_partitions(
        _partition_by_document(excerpts, "item"), align_partition, schema
    )


def _find_remaining_exact_passages(windows: DataFrame, config: Repeats) -> DataFrame:
    """Build passages from consecutive windows that occur in an earlier document and that no alignment covers."""
    duplicates = first_anchors(windows).where(
        ~col("covered") & (col("source_doc_id") < col("doc_id"))
    )
    diagonal_keys = ["doc_id", "source_doc_id", "shift"]
    run_id = col("start") - row_number().over(
        Window.partitionBy(*diagonal_keys).orderBy("start")
    )
    bounds = F.min("start").alias("start"), (F.max("start") + config.min_words).alias(
        "end"
    )
    runs = (
        duplicates.withColumn("run", run_id).groupBy(*diagonal_keys, "run").agg(*bounds)
    )
    source_bounds = {
        f"source_{name}": col(name) + col("shift") for name in ("start", "end")
    }
    return runs.withColumns(source_bounds | {"edits": lit(0)}).select(*_PASSAGE)


def _partition_by_document(df: DataFrame, sort_col: str) -> DataFrame:
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), "doc_id")
    return partitioned.sortWithinPartitions("doc_id", asc_nulls_last(sort_col))
