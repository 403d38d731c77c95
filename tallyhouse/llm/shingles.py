"""Represent texts as sparse vectors of TF-IDF weighted word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.corpus import releasing_shuffles
from tallyhouse.llm.texts import (
    count_distinct_hashes,
    ngram_hashes,
    slice_batches,
    tokenize_words,
)
from tallyhouse.runtime import materialize, scratch_folder, scratch_scope

# A slice needs many times 1 / rare_share texts for screening to prune most of its shingles.
_SCREENING_BYTES = 8 << 20
# Appended to each sorted shingle array so that searchsorted always returns a valid index.
_MAX_SENTINEL = np.iinfo(np.int64).max
# Target size of a block of texts for shingle counting, and the per-row overhead added to it.
_BLOCK_BYTES, _ROW_BYTES = 8 << 20, 64


class ShingleVectors(NamedTuple):
    """Sparse vectors. Text ``i`` has sorted, non-empty ``shingles[offsets[i]:offsets[i + 1]]``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF model that weights a shingle as ``(1 + ln tf) * (1 - ln max(share, rare_share))``.

    ``share`` is the fraction of documents containing the shingle. With ``rare_share=0`` the IDF
    is uncapped, so the more often a text is copied, the lower the similarity between its copies,
    because their edits outweigh their shared content. A positive ``rare_share`` caps the IDF.
    """

    length: int
    rare_share: float
    common: np.ndarray
    shares: np.ndarray
    total: int

    @classmethod
    def fit(
        cls, docs: DataFrame, shingle_size: int = 5, rare_share: float = 0.01
    ) -> Self:
        """Compute the exact corpus-wide document frequency of every shingle that is not rare.

        The first pass selects candidates by summing how far each shingle exceeds half of
        ``rare_share`` in each slice. That sum exceeds the other half for every common shingle,
        and never for one below half of ``rare_share``. The driver therefore collects at most
        ``2 / rare_share`` times the shingle count of an average text, regardless of corpus size.
        The second pass counts the candidates exactly.
        """
        num_docs = docs.count()
        half_share = rare_share / 2

        def compute_excess_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _SCREENING_BYTES):
                shingle_arrays = [
                    _extract_shingles(chunk["text"], shingle_size)[0]
                    for chunk in slice_batches([batch])
                ]
                shingles, doc_freqs = np.unique(
                    np.concatenate(shingle_arrays), return_counts=True
                )
                excess = doc_freqs - half_share * len(batch)
                yield pa.record_batch({"shingle": shingles, "excess": excess}).filter(
                    excess > 0
                )

        excess_df = docs.select("text").mapInArrow(
            compute_excess_counts, "shingle long, excess double"
        )
        total_excess_df = excess_df.groupBy("shingle").agg(
            F.sum("excess").alias("excess")
        )
        candidates = (
            total_excess_df.where(col("excess") > half_share * num_docs)
            .select("shingle")
            .toArrow()
        )
        common = np.append(np.sort(candidates["shingle"].to_numpy()), _MAX_SENTINEL)

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(common), np.int64)
            for batch in slice_batches(batches):
                shingles = _extract_shingles(batch["text"], shingle_size)[0]
                idx = np.searchsorted(common, shingles)
                np.add.at(counts, idx[common[idx] == shingles], 1)
            yield pa.record_batch(
                {"entry": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts_df = docs.select("text").mapInArrow(
            count_doc_frequencies, "entry long, count long"
        )
        indices, counts = (
            partial_counts_df.groupBy("entry").sum("count").toArrow().columns
        )
        shares = np.bincount(indices.to_numpy(), counts.to_numpy(), len(common)) / max(
            num_docs, 1
        )
        return cls(shingle_size, rare_share, common, shares, num_docs)

    def vectors(
        self,
        texts: pa.Array | pa.ChunkedArray,
        doc_freqs: pa.Array | pa.ChunkedArray | None = None,
    ) -> ShingleVectors:
        """Vectorize texts. Requires ``doc_freqs`` from :func:`fit_tf_idf` if ``rare_share=0``."""
        shingles, term_freqs, offsets = _extract_shingles(texts, self.length)
        if self.rare_share:
            idx = np.searchsorted(self.common, shingles)
            shares = np.where(self.common[idx] == shingles, self.shares[idx], 0)
        else:
            shares = _unpack_binary(doc_freqs, np.uint32) / self.total
        idf = 1 - np.log(np.maximum(shares, self.rare_share))
        return ShingleVectors(shingles, (1 + np.log(term_freqs)) * idf, offsets)


def fit_tf_idf(
    docs: DataFrame, shingle_size: int, rare_share: float
) -> tuple[DataFrame, TfIdf]:
    """Return the documents (``doc_id``, ``text``, ``holders``) and the fitted TF-IDF model.

    ``holders`` contains the packed document frequencies if ``rare_share=0``, and is empty otherwise.
    """
    if rare_share:
        return docs.withColumn("holders", lit(b"")), TfIdf.fit(
            docs, shingle_size, rare_share
        )
    num_docs, total_bytes = docs.agg(
        count("*"), F.sum(octet_length("text") + _ROW_BYTES)
    ).first()
    docs = _with_doc_frequencies(
        docs, shingle_size, 1 + (total_bytes or 0) // _BLOCK_BYTES
    )
    return docs, TfIdf(shingle_size, 0, np.empty(0, np.int64), np.empty(0), num_docs)


def _with_doc_frequencies(
    docs: DataFrame, shingle_size: int, num_partitions: int
) -> DataFrame:
    """Add the document frequencies of each text's sorted shingles, as packed 32-bit integers.

    Counts are pre-aggregated per block of texts, so a common shingle is shuffled once per block.
    Each shingle bucket sums the partial counts and sends the totals above 1 back to their blocks.
    """

    def pack_counts(
        partition_ids: np.ndarray, shingles: np.ndarray, counts: np.ndarray, origin: int
    ) -> pa.Table:
        sizes = np.bincount(partition_ids)
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
        )
        offsets = lengths_to_offsets(sizes[sizes > 0])
        targets = np.flatnonzero(sizes)
        columns = [
            _pack_binary(values[order], offsets)
            for values in (shingles, counts.astype("u4"))
        ]
        names = ["part", "origin", "shingles", "counts"]
        return pa.table([targets, np.full(len(targets), origin), *columns], names)

    def count_block_shingles(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        shingle_arrays = [
            _extract_shingles(batch["text"], shingle_size)[0]
            for batch in slice_batches(block.to_batches())
        ]
        shingles, counts = np.unique(np.concatenate(shingle_arrays), return_counts=True)
        return pack_counts(shingles % num_partitions, shingles, counts, key[0].as_py())

    def merge_counts(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        shingles = _unpack_binary(bucket["shingles"], np.int64)
        inverse = np.unique(shingles, return_inverse=True)[1]
        counts = np.bincount(inverse, _unpack_binary(bucket["counts"], np.uint32))[
            inverse
        ]
        sizes = pc.binary_length(bucket["shingles"]).to_numpy() // shingles.itemsize
        block_ids = bucket["origin"].to_numpy().repeat(sizes)
        is_shared = counts > 1
        return pack_counts(
            block_ids[is_shared], shingles[is_shared], counts[is_shared], key[0].as_py()
        )

    def attach_doc_frequencies(block: pa.Table, totals: pa.Table) -> pa.Table:
        shared = np.append(_unpack_binary(totals["shingles"], np.int64), _MAX_SENTINEL)
        order = np.argsort(shared)
        shared = shared[order]
        counts = np.append(_unpack_binary(totals["counts"], np.uint32), 1)[order]
        chunks = []
        for batch in slice_batches(block.to_batches()):
            shingles, _, offsets = _extract_shingles(batch["text"], shingle_size)
            idx = np.searchsorted(shared, shingles)
            doc_freqs = np.where(shared[idx] == shingles, counts[idx], 1)
            chunks.append(_pack_binary(doc_freqs.astype(np.uint32), offsets))
        return block.select(["doc_id", "text"]).append_column(
            "holders", pa.chunked_array(chunks)
        )

    spark = docs.sparkSession
    schema = "part long, origin long, shingles binary, counts binary"
    blocks = docs.withColumn(
        "part", pmod(xxhash64("doc_id"), lit(num_partitions))
    ).groupBy("part")
    output_dir = scratch_folder(spark)
    with releasing_shuffles(spark), scratch_scope():
        buckets = blocks.applyInArrow(count_block_shingles, schema).groupBy("part")
        totals = materialize(buckets.applyInArrow(merge_counts, schema)).groupBy("part")
        result_df = blocks.cogroup(totals).applyInArrow(
            attach_doc_frequencies, "doc_id long, text string, holders binary"
        )
        return materialize(result_df, output_dir)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _extract_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, ...]:
    """Return distinct shingles, counts and offsets. Short texts are padded to a single shingle."""
    words = tokenize_words(texts)
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes
    shingle_counts = np.diff(offsets) - shingle_size + 1
    return count_distinct_hashes(
        ngram_hashes(padded, shingle_size)[concat_ranges(offsets[:-1], shingle_counts)],
        lengths_to_offsets(shingle_counts),
    )
