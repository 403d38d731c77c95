"""Find exact and near-duplicate passages across documents using collinear chaining.

A quick search finds most duplicates, leaving little work for the full search. Its seeds are
short word n-grams, selected by winnowing so that identical spans produce identical seeds.
Every occurrence of a seed is anchored to its first occurrence in the corpus, which keeps the
join linear no matter how many documents share a passage. The anchors of each document pair are
then chained and aligned by :mod:`tallyhouse.llm.chaining`.

The first document containing a seed may have only a fragment of a passage that later documents
share in full. When a seed occurs more than twice, the passage-length n-grams around it are
therefore joined as well, which guarantees that no exact duplicate is missed.

These sparse seeds can miss edited passages, so any text still uncovered goes through
:mod:`tallyhouse.llm.seed_search`, where a single shared seed starts an alignment.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    octet_length,
)

from tallyhouse.llm.arrays import (
    key_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tallyhouse.llm.chaining import Anchor, Passage, align_chain, chains, extended
from tallyhouse.llm.corpus import (
    select_docs_with_id,
    only,
    releasing_shuffles,
    replace_spans,
)
from tallyhouse.llm.records import (
    PACK_BYTES,
    PACK_SCHEMA,
    apply_by_group,
    estimate_num_groups,
    assign_groups,
    pack_records,
    find_duplicates_by_key,
    unpack_records,
)
from tallyhouse.llm.seed_extension import MatchBounds
from tallyhouse.llm.seed_search import find_seeded_docs, find_seeded_passages
from tallyhouse.llm.texts import (
    TokenizedTexts,
    ngram_hashes,
    slice_batches,
    to_utf8_buffer,
    tokenize_words,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.runtime import materialize, scratch_folder, scratch_scope

_POSITION_FIELDS = [("doc_id", "<i8"), ("at", "<i4")]
_SEED_DTYPE = np.dtype([("seed", "<i8"), *_POSITION_FIELDS])
# An occurrence of a shared seed, paired with its first. "crowded" means more than two occurrences.
_SHARED_SEED_DTYPE = np.dtype(
    [
        *_POSITION_FIELDS,
        ("source_at", "<i4"),
        ("source_id", "<i8"),
        ("length", "<i4"),
        ("crowded", "?"),
    ]
)
_PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "n_words",
    "n_edits",
    "first_word",
)


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds: at least ``min_words`` words and ``min_identity`` with the source.

    The quick search selects one seed from every ``window`` consecutive n-grams of ``seed_words``
    words. The full search derives its seeds from the two thresholds: by default, all 4-grams.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    window: int = 16

    def __post_init__(self) -> None:
        if min(self.seed_words, self.window) < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "Sizes must be positive, and min_identity above 0 and at most 1."
            )
        if self.least_span <= self.seed_words:
            raise ValueError("A passage must have room for two windows of seeds.")

    @property
    def least_span(self) -> int:
        """Minimum number of words from an exact duplicate's first seed to the end of its last."""
        return self.min_words - 2 * (self.window - 1)


class _Corpus(NamedTuple):
    """Documents, their total text ``size`` in bytes, and whether they contain duplicate ids."""

    docs: DataFrame
    size: int
    repeats_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        has_duplicate_ids = count_distinct("doc_id") < count("*")
        stats_df = docs.agg(
            coalesce(F.sum(octet_length("text")), lit(0)), has_duplicate_ids
        )
        return cls(docs, *stats_df.first())

    def texts(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return the maximum ``text`` per ``doc_id``, optionally limited to those in ``ids_df``."""
        df = self.docs if ids_df is None else only(self.docs, ids_df)
        return (
            df.groupBy("doc_id").agg(F.max("text").alias("text"))
            if self.repeats_ids
            else df
        )


def repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), tile_rows: int = 4096
) -> DataFrame:
    """Return one row for each passage that also appears in a document with a smaller id.

    ``doc_id``, ``start`` and ``end`` locate the passage; ``source_doc_id``, ``source_start`` and
    ``source_end`` locate its source. Offsets are in characters, zero-based and end-exclusive.
    ``n_words`` is the passage length, and ``n_edits`` counts inserted, deleted or replaced words.
    Passages may overlap but are never nested. Ties between identical spans are broken by fewest
    edits, then earliest source. Words are split on ASCII whitespace, ignoring the case of A-Z.

    A passage starts and ends with words that match its source. Each of its unedited seeds is
    guaranteed to be covered if neither side has more edits than a minimum-length passage allows
    (12 by default). A passage with more edits is found by extending any part that qualifies.
    ``tile_rows`` limits how many occurrences of a seed are compared at once and does not affect
    the result.

    Null, empty and short texts produce no passages, and long texts are not truncated. A document
    is never matched against itself, so duplicate rows count once. If an id has several different
    texts, the maximum is used. Rows with a null id are dropped, extra columns are ignored, and
    empty input returns no rows.
    """
    if tile_rows < 1:
        raise ValueError("tile_rows must be positive.")
    corpus = _Corpus.of(select_docs_with_id(docs))
    spark = docs.sparkSession
    quick_dir = scratch_folder(spark)
    remaining_dir = scratch_folder(spark)
    with releasing_shuffles(spark):
        with scratch_scope():
            quick_df = materialize(_quick_search(corpus, rule), quick_dir)
        with scratch_scope():
            remaining_df = materialize(
                _full_search(corpus, quick_df, rule, tile_rows), remaining_dir
            )
    return _drop_nested_passages(quick_df.union(remaining_df)).drop("first_word")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the :func:`repeated_passages` from ``docs``, keeping only the first occurrence."""
    return replace_spans(docs, passages, "")


def _quick_search(corpus: _Corpus, rule: PassageRule) -> DataFrame:
    """Find all exact duplicates, plus near-duplicates anchored to a winnowed seed's first document."""
    docs = corpus.docs
    num_groups = estimate_num_groups(corpus.size)
    texts_dir = scratch_folder(docs.sparkSession)
    pairs_dir = scratch_folder(docs.sparkSession)
    with scratch_scope():
        short_seeds = _find_shared_seeds(
            docs, partial(_select_seeds, rule=rule), rule.seed_words, num_groups
        )
        shared_seeds = materialize(short_seeds)
        candidate_docs = materialize(
            _find_candidate_docs(shared_seeds, num_groups, rule)
        )
        texts = materialize(
            corpus.texts(candidate_docs).join(candidate_docs, "doc_id"), texts_dir
        )
        frequent_seed_docs = texts.where(F.size("crowded") > 0)
        long_seeds = _find_shared_seeds(
            frequent_seed_docs,
            partial(_select_long_seeds, rule=rule),
            rule.min_words,
            num_groups,
        )
        pairs = materialize(
            _find_anchored_pairs(shared_seeds.union(long_seeds), num_groups, rule),
            pairs_dir,
        )
    texts = texts.select("doc_id", "text")
    return _drop_nested_passages(
        _align_pairs(
            pairs, texts, "anchors", partial(_align_anchored_passages, rule=rule)
        )
    )


def _full_search(
    corpus: _Corpus, known: DataFrame, rule: PassageRule, tile_rows: int
) -> DataFrame:
    """Find passages around the seeds not already covered by the ``known`` passages."""
    bounds = MatchBounds.of(rule.min_words, rule.min_identity)

    def extend_cores(
        cores: pa.Array, own: Sequence[int], theirs: Sequence[int]
    ) -> list[Passage]:
        passages, covered = [], np.zeros(len(own), bool)
        for position, *core in cores.to_pylist():
            if not covered[position : core[1]].all():
                passage = extended(Passage(*core), own, theirs, rule.min_identity)
                covered[passage.start : passage.end] = True
                passages.append(passage)
        return _minimum_cover(passages)

    span = array("first_word", col("first_word") + col("n_words"))
    spans = known.groupBy("doc_id").agg(collect_list(span).alias("covered"))
    pairs_dir = scratch_folder(known.sparkSession)
    with scratch_scope():
        words_dir = scratch_folder(known.sparkSession)
        with scratch_scope():
            seeded_docs = find_seeded_docs(
                corpus.texts(), spans, corpus.size, bounds, tile_rows, words_dir
            )
        pairs = materialize(
            find_seeded_passages(seeded_docs, corpus.size, bounds), pairs_dir
        )
    paired_ids = pairs.select(
        explode(array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    return _align_pairs(
        pairs, materialize(corpus.texts(materialize(paired_ids))), "cores", extend_cores
    )


def _minimum_cover(passages: list[Passage]) -> list[Passage]:
    """Return the fewest passages that cover the same words.

    Repetitive text produces a separate alignment at every offset.
    """
    cover: list[Passage] = []
    for passage in sorted(passages, key=lambda p: (p.start, -p.end, p.edits)):
        if not cover or passage.end > cover[-1].end:
            if len(cover) > 1 and passage.start <= cover[-2].end:
                cover.pop()
            cover.append(passage)
    return cover


def _count_remaining_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words from each position (inclusive) to the end of its text."""
    return words.offsets[1:][offsets_to_row_indices(words.offsets)] - np.arange(
        len(words.hashes)
    )


def _winnow(words: TokenizedTexts, rule: PassageRule) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's n-gram hash and the index of the minimum in the window it starts."""
    hashes = ngram_hashes(words.hashes, rule.seed_words)
    min_hashes = np.concatenate([hashes, ~np.zeros(rule.window, np.uint64)])
    min_offsets = np.zeros(len(min_hashes), np.min_scalar_type(rule.window))
    width = 1
    # Each step merges two windows into one of up to twice their width.
    while step := min(width, rule.window - width):
        min_in_right = min_hashes[step:] < min_hashes[:-step]
        min_offsets = (
            min_offsets[:-step] * ~min_in_right
            + (min_offsets[step:] + step) * min_in_right
        )
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return hashes.view(np.int64), np.arange(len(hashes)) + min_offsets[: len(hashes)]


def _build_seed_records(
    ids: pa.Array, words: TokenizedTexts, hashes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    rows = offsets_to_row_indices(np.searchsorted(positions, words.offsets))
    records = np.empty(len(positions), _SEED_DTYPE)
    records["seed"], records["doc_id"] = hashes[positions], ids.to_numpy()[rows]
    records["at"] = positions - words.offsets[rows]
    return records


def _select_seeds(batch: pa.RecordBatch, rule: PassageRule) -> np.ndarray:
    words = tokenize_words(batch["text"])
    hashes, min_positions = _winnow(words, rule)
    positions = min_positions[
        _count_remaining_words(words) >= rule.window + rule.seed_words - 1
    ]
    positions = positions[np.diff(positions, prepend=-1) != 0]
    return _build_seed_records(batch["doc_id"], words, hashes, positions)


def _select_long_seeds(batch: pa.RecordBatch, rule: PassageRule) -> np.ndarray:
    """Select passage-length n-grams whose seeds are all shared, with at least one ``crowded``."""
    num_windows = rule.min_words - rule.window - rule.seed_words + 2
    words = tokenize_words(batch["text"])
    min_positions = _winnow(words, rule)[1]
    starts = np.flatnonzero(_count_remaining_words(words) >= rule.min_words)
    shared_cumsum, frequent_cumsum = (
        lengths_to_offsets(_positions_to_mask(batch[name], words)[min_positions])
        for name in ("shared", "crowded")
    )
    starts = starts[
        shared_cumsum[starts + num_windows] - shared_cumsum[starts] == num_windows
    ]
    starts = starts[frequent_cumsum[starts + num_windows] > frequent_cumsum[starts]]
    hashes = ngram_hashes(words.hashes, rule.min_words).view(np.int64)
    return _build_seed_records(batch["doc_id"], words, hashes, starts)


def _find_shared_seeds(
    texts: DataFrame, select_seeds: Callable, length: int, num_groups: int
) -> DataFrame:
    """Find occurrences of selected seeds that appear in multiple documents, packed by document."""

    def pack_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, PACK_BYTES):
            seeds = np.frombuffer(
                b"".join(map(select_seeds, slice_batches([batch]))), _SEED_DTYPE
            )
            yield from pack_records(
                seeds, assign_groups(seeds["seed"], num_groups)
            ).to_batches()

    def anchor_seeds(group: pa.Table) -> pa.Table:
        records, offsets = find_duplicates_by_key(
            unpack_records(group["records"], _SEED_DTYPE), "seed"
        )
        seed_idx = offsets_to_row_indices(offsets)
        starts = offsets[:-1]
        ids = records["doc_id"].copy()
        min_id = np.minimum.reduceat(ids, starts)
        max_id = np.maximum.reduceat(ids, starts)
        source_positions = np.where(
            ids == min_id[seed_idx], records["at"], np.iinfo(np.int32).max
        )
        shared = np.empty(len(records), _SHARED_SEED_DTYPE)
        shared["doc_id"], shared["at"], shared["length"] = ids, records["at"], length
        shared["source_id"] = min_id[seed_idx]
        shared["source_at"] = np.minimum.reduceat(source_positions, starts)[seed_idx]
        shared["crowded"] = (np.diff(offsets) > 2)[seed_idx]
        shared = shared.compress((min_id < max_id)[seed_idx])
        return pack_records(shared, assign_groups(shared["doc_id"], num_groups))

    return apply_by_group(
        texts.mapInArrow(pack_seeds, PACK_SCHEMA), num_groups, anchor_seeds, PACK_SCHEMA
    )


def _find_candidate_docs(
    shared: DataFrame, num_groups: int, rule: PassageRule
) -> DataFrame:
    """Find documents that may share a passage, with their ``shared`` and ``crowded`` seed positions."""

    def collect_positions(group: pa.Table) -> pa.Table:
        records, offsets = find_duplicates_by_key(
            unpack_records(group["records"], _SHARED_SEED_DTYPE), "doc_id"
        )
        positions = records["at"].copy()
        is_frequent = records["crowded"]
        columns = {
            "doc_id": records["doc_id"][offsets[:-1]],
            "shared": _to_list_array(positions, offsets),
            "crowded": _to_list_array(
                positions[is_frequent],
                lengths_to_offsets(row_sums(is_frequent, offsets)),
            ),
        }
        return pa.table(columns).take(
            _filter_by_seed_span(offsets_to_row_indices(offsets), positions, rule)
        )

    return apply_by_group(
        shared,
        num_groups,
        collect_positions,
        "doc_id long, shared array<int>, crowded array<int>",
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _filter_by_seed_span(
    rows: np.ndarray, positions: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the rows with two seeds spanning ``least_span`` to ``2 * min_words`` words."""
    keys = np.sort(rows << 32 | positions)
    end_idx = np.searchsorted(keys, keys + rule.least_span - rule.seed_words)
    spans = keys.take(end_idx, mode="clip") - keys + rule.seed_words
    return np.unique(
        keys[(spans >= rule.least_span) & (spans <= 2 * rule.min_words)] >> 32
    )


def _positions_to_mask(positions: pa.ListArray, words: TokenizedTexts) -> np.ndarray:
    """Convert per-text lists of word positions to a boolean mask over all words."""
    mask = np.zeros(len(words.hashes), bool)
    text_starts = np.repeat(words.offsets[:-1], positions.value_lengths().to_numpy())
    mask[text_starts + positions.flatten().to_numpy()] = True
    return mask


def _find_anchored_pairs(
    shared: DataFrame, num_groups: int, rule: PassageRule
) -> DataFrame:
    """Collect ``anchors`` for each candidate document pair. List size is bounded by text length."""

    def collect_anchors(group: pa.Table) -> pa.Table:
        records = unpack_records(group["records"], _SHARED_SEED_DTYPE)
        is_duplicate = records["source_id"] < records["doc_id"]
        is_long = records["length"] == rule.min_words
        records = np.r_[
            records.compress(is_duplicate & ~is_long),
            _drop_covered_runs(records.compress(is_duplicate & is_long)),
        ]
        records = records.take(np.lexsort((records["source_id"], records["doc_id"])))
        offsets = key_offsets(records["doc_id"], records["source_id"])
        anchors = np.column_stack([records[name] for name in Anchor._fields])
        columns = {
            name: records[name][offsets[:-1]] for name in ("doc_id", "source_id")
        }
        columns["anchors"] = _to_list_array(anchors.ravel(), offsets * anchors.shape[1])
        endpoints = np.r_[
            records["at"], records["at"] + records["length"] - rule.seed_words
        ]
        pair_idx = np.tile(offsets_to_row_indices(offsets), 2)
        return pa.table(columns).take(_filter_by_seed_span(pair_idx, endpoints, rule))

    return apply_by_group(
        shared,
        num_groups,
        collect_anchors,
        "doc_id long, source_id long, anchors array<int>",
    )


def _drop_covered_runs(ngrams: np.ndarray) -> np.ndarray:
    """Keep the first and last n-gram per bucket of ``length`` positions, as they cover the rest."""
    ngrams = ngrams.take(
        np.lexsort([ngrams[key] for key in ("source_id", "source_at", "at", "doc_id")])
    )
    offsets = key_offsets(ngrams["doc_id"], ngrams["at"] // ngrams["length"])
    return ngrams.take(np.r_[offsets[:-1], offsets[1:] - 1])


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    window = window.orderBy(
        "start", desc("end"), "n_edits", "source_doc_id", "source_start"
    )
    max_end_df = passages.withColumn(
        "reached", coalesce(F.max("end").over(window), lit(0))
    )
    return max_end_df.where(col("end") > col("reached")).drop("reached")


def _align_pairs(
    pairs: DataFrame, texts: DataFrame, hints_col: str, find_passages: Callable
) -> DataFrame:
    """Join each pair to its two texts and apply ``find_passages`` to ``hints_col`` and their words."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, columns=["text", "source_text"]):
            doc_words = tokenize_words(batch["text"])
            source_words = tokenize_words(batch["source_text"])
            inputs = zip(
                batch[hints_col],
                _hashes_by_text(doc_words),
                _hashes_by_text(source_words),
                strict=True,
            )
            matches = [
                (row, *passage)
                for row, (hints, doc_hashes, source_hashes) in enumerate(inputs)
                for passage in find_passages(hints.values, doc_hashes, source_hashes)
            ]
            if matches:
                row, start, end, *source_span, edits = np.array(matches, np.int64).T
                columns = [
                    batch["doc_id"].take(row),
                    *_to_char_offsets(batch["text"], doc_words, row, start, end),
                    batch["source_id"].take(row),
                    *_to_char_offsets(
                        batch["source_text"], source_words, row, *source_span
                    ),
                ]
                yield pa.record_batch(
                    [*columns, end - start, edits, start], _PASSAGE_COLUMNS
                )

    pairs = lookup(pairs, texts, ["doc_id"], "inner")
    pairs = lookup(
        pairs, texts.toDF("source_id", "source_text"), ["source_id"], "inner"
    )
    return pairs.mapInArrow(
        align_batches, ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
    )


def _hashes_by_text(words: TokenizedTexts) -> Iterator[Sequence[int]]:
    return (
        memoryview(words.hashes[start:end]) for start, end in pairwise(words.offsets)
    )


def _to_char_offsets(
    texts: pa.Array,
    words: TokenizedTexts,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Convert word ranges to start and end character offsets within each row's text."""
    (data, offsets), text_starts = to_utf8_buffer(texts), words.offsets[rows]
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    positions = np.array(
        [
            offsets[rows],
            words.starts[text_starts + starts],
            words.ends[text_starts + ends - 1],
        ]
    )
    positions -= np.searchsorted(continuation_offsets, positions)
    return positions[1:] - positions[0]


def _align_anchored_passages(
    listed: pa.Array, own: Sequence[int], theirs: Sequence[int], rule: PassageRule
) -> list[Passage]:
    """Align one document pair's passages. Anchors are verified first, as seed hashes can collide."""
    anchors = [
        (pos, source_pos, length)
        for pos, source_pos, length in listed.to_numpy().reshape(-1, 3).tolist()
        if pos + length <= len(own)
        and own[pos : pos + length] == theirs[source_pos : source_pos + length]
    ]
    passages: list[Passage] = []
    covered = np.zeros(len(own), bool)
    for chain in chains(anchors):
        start, end = chain[0].at, chain[-1].end
        if end - start < rule.least_span:
            continue
        if covered[max(start - rule.window, 0) : end + rule.window].all():
            continue
        for passage in align_chain(chain, own, theirs, rule.min_identity):
            span_covered = covered[passage.start : passage.end]
            if len(span_covered) >= rule.min_words and not span_covered.all():
                span_covered[:] = True
                passages.append(passage)
    return passages
