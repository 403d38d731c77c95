"""Pack documents into training sequences using lexical retrieval.

A first pass computes the corpus statistics for BM25. Documents are then shuffled once into
bounded-size shards by their minimum word hash (MinHash), so documents with more vocabulary in
common are more likely to be co-located. Each shard builds an inverted index of all its words.
A sequence starts with a seed document and is filled with the seed's unused neighbours, in
descending score order. Any overflow from the last document seeds the next sequence, so only the
final sequence of a shard can be shorter than the window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from tallyhouse.llm.byte_bpe import Encoder
from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.texts import (
    SPLIT_ON_PUNCTUATION,
    TokenizedTexts,
    count_distinct_hashes,
    slice_batches,
    tokenize_words,
)

# Terms are hashed into a fixed number of slots, limiting corpus statistics to a few megabytes.
_TERM_SLOTS = 1 << 18
# Per-document overhead in words, so empty documents also count towards the shard size.
_WORDS_PER_ROW = 64
# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


class _CorpusStatistics(NamedTuple):
    """BM25 IDF and routed document load per term slot, plus the mean document length."""

    idf: np.ndarray
    routed_load: np.ndarray
    mean_words: float


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = 1024,
    end_id: int = 0,
    shard_words: int = 700_000,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into ``window``-token sequences.

    Returns one row per piece: ``doc_id``, the ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the ``sequence_id`` and ``offset`` within that sequence, and the ``ids``
    as little-endian uint32. Sequence ids are unique but not consecutive. ``shard_words`` is the
    expected shard size: larger shards find closer neighbours but use more time and memory.

    A null or empty text is packed as just ``end_id``, and a long text spans as many sequences as
    needed. Ties between neighbours are broken by smallest id. Duplicate rows and rows with a null
    id are all packed. Extra columns are ignored. Empty input returns no rows.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive.")
    docs = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    idf, routed_load, mean_words = _compute_corpus_statistics(docs)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, offsets = encoder.encode(shard["text"])
        ids, sizes = (
            np.insert(ids, offsets[1:], end_id).astype("<u4"),
            np.diff(offsets) + 1,
        )
        pieces = _fill_windows(
            _ShardIndex(shard, idf, mean_words), sizes.tolist(), window
        )
        doc, start, length = np.array(list(pieces)).T
        sequence, offset = np.divmod(lengths_to_offsets(length)[:-1], window)
        flat_start = lengths_to_offsets(sizes)[doc] + start
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc),
                "start": start,
                "length": length,
                "doc_tokens": sizes[doc],
                "sequence_id": key[0].as_py() << 32 | sequence,
                "offset": offset,
                "ids": [
                    ids[a:b].tobytes()
                    for a, b in zip(flat_start, flat_start + length, strict=True)
                ],
            }
        )

    sharded = docs.withColumn("shard", _assign_shard(routed_load, shard_words))
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate :func:`pack_documents` pieces into ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to ``window``, unless its length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


class _ShardIndex:
    """A BM25 inverted index over one shard that returns each document at most once."""

    def __init__(self, shard: pa.Table, idf: np.ndarray, mean_words: float):
        batch_terms = [
            _terms(tokenize_words(b["text"], SPLIT_ON_PUNCTUATION))
            for b in slice_batches(shard.to_batches())
        ]
        terms, counts, terms_per_doc = map(
            np.concatenate, zip(*batch_terms, strict=True)
        )
        self._term_offsets = lengths_to_offsets(terms_per_doc)
        docs = offsets_to_row_indices(self._term_offsets)
        relative_length = np.bincount(docs, counts)[docs] / mean_words
        saturation = (
            counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * relative_length))
        )

        term_order = np.argsort(terms)
        self._posting_terms = np.cumsum(np.diff(terms[term_order], prepend=-1) != 0) - 1
        self._docs = docs[term_order]
        self._scores = (idf[terms % _TERM_SLOTS] * saturation)[term_order]
        self._terms = np.empty_like(term_order)
        self._terms[term_order] = self._posting_terms
        self._list_sizes = np.bincount(self._posting_terms)
        self._list_starts = lengths_to_offsets(self._list_sizes)
        self._used = np.zeros(len(shard), bool)
        self._unused = self._indexed = len(shard)

    def take_any(self) -> int | None:
        """Mark the first unused document as used and return it, or None if none remain."""
        return self._take(self._used.argmin()) if self._unused else None

    def take_neighbours(self, seed: int) -> Iterator[int]:
        """Yield unused documents by descending BM25 score, querying with all terms of ``seed``."""
        if self._unused < 0.8 * self._indexed:
            self._drop_used_postings()
        query = self._terms[self._term_offsets[seed] : self._term_offsets[seed + 1]]
        postings = concat_ranges(self._list_starts[query], self._list_sizes[query])
        scores = np.bincount(
            self._docs[postings], self._scores[postings], len(self._used)
        )
        while self._unused:
            scores[self._used] = -1
            yield self._take(scores.argmax())

    def _take(self, doc: np.integer) -> int:
        self._used[doc] = True
        self._unused -= 1
        return int(doc)

    def _drop_used_postings(self) -> None:
        live = np.flatnonzero(~self._used[self._docs])
        self._docs, self._scores = self._docs[live], self._scores[live]
        self._posting_terms = self._posting_terms[live]
        self._list_sizes = np.bincount(
            self._posting_terms, minlength=len(self._list_sizes)
        )
        self._list_starts, self._indexed = (
            lengths_to_offsets(self._list_sizes),
            self._unused,
        )


def _fill_windows(
    index: _ShardIndex, sizes: list[int], window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (document index, start, length) for each piece, in sequence order."""
    seed, consumed = index.take_any(), 0
    while seed is not None:
        doc = seed
        length = min(sizes[seed] - consumed, window)
        yield doc, consumed, length
        consumed = consumed + length
        capacity = window - length
        neighbours = index.take_neighbours(seed)
        while capacity and (neighbour := next(neighbours, None)) is not None:
            doc = neighbour
            consumed = min(sizes[neighbour], capacity)
            yield doc, 0, consumed
            capacity -= consumed
        seed, consumed = (
            (doc, consumed) if consumed < sizes[doc] else (index.take_any(), 0)
        )


def _terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, term frequencies and number of distinct terms."""
    terms, counts, offsets = count_distinct_hashes(words.hashes, words.offsets)
    return terms, counts, np.diff(offsets)


def _routing_slots(words: TokenizedTexts) -> np.ndarray:
    """Return the slot of each text's minimum word hash, or 0 if it has no words."""
    has_words = np.diff(words.offsets) > 0
    slots = np.zeros(len(has_words), np.int64)
    starts = words.offsets[:-1][has_words]
    slots[has_words] = np.minimum.reduceat(words.hashes, starts) % _TERM_SLOTS
    return slots


def _compute_corpus_statistics(docs: DataFrame) -> _CorpusStatistics:
    names = ["holders", "routed_docs", "routed_words"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs, routed_docs, routed_words = sums = np.zeros(
            (len(names), _TERM_SLOTS), np.int64
        )
        for batch in slice_batches(batches):
            words = tokenize_words(batch["text"], SPLIT_ON_PUNCTUATION)
            slots = _routing_slots(words)
            np.add.at(doc_freqs, _terms(words)[0] % _TERM_SLOTS, 1)
            np.add.at(routed_docs, slots, 1)
            np.add.at(routed_words, slots, np.diff(words.offsets))
        nonempty_slots = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonempty_slots, *sums[:, nonempty_slots]], ["slot", *names]
        )

    partial_counts = docs.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ["slot", *names])
    )
    table = partial_counts.groupBy("slot").sum(*names).toArrow()
    doc_freqs, routed_docs, routed_words = sums = np.zeros(
        (len(names), _TERM_SLOTS), np.int64
    )
    sums[:, table["slot"].to_numpy()] = [
        column.to_numpy() for column in table.columns[1:]
    ]
    n_docs = routed_docs.sum()
    doc_freqs = np.minimum(doc_freqs, n_docs)
    return _CorpusStatistics(
        np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32),
        routed_words + _WORDS_PER_ROW * routed_docs,
        routed_words.sum() / max(n_docs, 1),
    )


def _assign_shard(routed_load: np.ndarray, shard_words: int) -> Column:
    """Range-partition the slots by cumulative load into equal-sized shards.

    Each document is salted to a position within its slot, so a hot slot spans multiple shards.
    """
    load_offsets = lengths_to_offsets(routed_load)
    n_shards = -(-load_offsets[-1] // shard_words)

    @arrow_udf("long")
    def compute_shard_ids(texts: pa.Array, salts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        slots = np.concatenate(
            [
                _routing_slots(tokenize_words(b["text"], SPLIT_ON_PUNCTUATION))
                for b in batches
            ]
        )
        position = load_offsets[slots] + salts.to_numpy() % (
            load_offsets[slots + 1] - load_offsets[slots]
        )
        return pa.array((position / load_offsets[-1] * n_shards).astype(np.int64))

    return compute_shard_ids("text", xxhash64("doc_id", "text"))
