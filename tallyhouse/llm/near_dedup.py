"""Near-duplicate detection with weighted MinHash and locality-sensitive hashing (LSH).

Improved consistent weighted sampling (Ioffe, ICDM 2010) samples each text's TF-IDF shingles so
that the collision probability of two texts equals their weighted Jaccard similarity. Texts that
match on a whole band of samples share a bucket, and are connected by an edge if their exact
similarity meets the threshold.

Buckets are never expanded into all pairs. Members are first compared with a single pivot, which
resolves a group of duplicates of any size in linear time. A bucket that still contains multiple
classes is split into bounded-size tiles, where the classes are compared exhaustively. The result
is the same as verifying every pair in every bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import matrix_to_list_array, mix64, offsets_to_row_indices
from tallyhouse.llm.corpus import (
    select_docs_with_id,
    find_connected_components,
    only,
    releasing_shuffles,
)
from tallyhouse.llm.shingles import TfIdf, ShingleVectors, fit_tf_idf
from tallyhouse.llm.texts import slice_batches
from tallyhouse.operators.joins import lookup
from tallyhouse.runtime import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_shuffle_partitions,
)

# Per-row overhead added to a text's size in bytes, which also bounds a tile's row count.
_ROW_BYTES = 4096
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 18,
    band_samples: int = 5,
    rare_share: float = 0,
    tile_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, ``class_size`` and ``kept`` flag.

    A class is a connected component, identified by its smallest id, which is the document kept.
    LSH misses a pair of similarity ``s`` with probability ``(1 - s ** band_samples) ** bands``:
    by default 0.08% at 0.8, and 1e-7 at 0.9. Words are split on ASCII whitespace and compared
    ignoring ASCII case. See :class:`TfIdf` for ``rare_share``.

    A text shorter than one shingle only matches texts with the same words, and null and blank
    texts form one class. Long texts are not truncated. Rows with the same id count as one
    document, and rows with a null id are dropped. Extra columns are ignored. Empty input returns
    no rows.
    """
    if not (0 < threshold <= 1 and 0 <= rare_share <= 1):
        raise ValueError(
            "threshold must be above 0, rare_share at least 0, and both at most 1."
        )
    docs = select_docs_with_id(docs)
    min_similarity = threshold - _TOLERANCE
    spark = docs.sparkSession
    members_dir = scratch_folder(spark)
    texts_dir = scratch_folder(spark)
    with releasing_shuffles(spark), scratch_scope():
        docs_with_freqs, tf_idf = fit_tf_idf(docs, shingle_words, rare_share)
        members = materialize(
            _find_candidate_buckets(docs_with_freqs, tf_idf, bands, band_samples),
            members_dir,
        )
        texts = materialize(
            only(docs_with_freqs, members.select("doc_id").distinct()), texts_dir
        )
    non_pivots = members.where(col("doc_id") != col("pivot"))
    classes = find_connected_components(
        _build_pivot_edges(non_pivots, texts, tf_idf, min_similarity), "doc_id"
    )

    unresolved = materialize(
        _filter_multi_class_buckets(_with_class_id(non_pivots.drop("pivot"), classes))
    )
    if not unresolved.isEmpty():
        unresolved_texts = only(texts, unresolved.select("doc_id").distinct())
        unresolved_texts = materialize(
            _prune_unmatchable_texts(unresolved_texts, tf_idf, min_similarity)
        )
        edges = materialize(
            _build_tile_edges(
                _replicate_to_tiles(unresolved, unresolved_texts, tile_bytes),
                tf_idf,
                min_similarity,
            )
        )
        if not edges.isEmpty():
            classes = find_connected_components(
                edges.union(classes.select("doc_id", "class_id")), "doc_id"
            )
    all_docs = _with_class_id(docs.select("doc_id").distinct(), classes)
    return all_docs.withColumn("kept", col("doc_id") == col("class_id"))


def weighted_minhash(vectors: ShingleVectors, count: int) -> np.ndarray:
    """Draw ``count`` consistent weighted samples per text, as hashes of (shingle, weight level)."""
    shingles = mix64(vectors.shingles.view(np.uint64))
    starts = vectors.offsets[:-1]
    keys = shingles.astype(np.int32) | 1
    sizes = np.diff(vectors.offsets)
    log_weight = np.log(vectors.weights).astype(np.float32)
    # Each random draw depends only on the shingle and the sample index.
    multipliers = (
        np.random.RandomState(0).randint(1 << 31, size=(count, 5, 1), dtype=np.int32)
        | 1
    )
    unit_scale = np.float32(0.999999 / (1 << 31))

    argmins, levels = np.empty((2, count, len(starts)), np.int64)
    for sample, multiplier in enumerate(multipliers):
        uniform = np.abs(keys * multiplier).astype(np.float32)
        uniform *= unit_scale
        step, scale = -np.log(uniform[:2] * uniform[2:4])
        level = np.floor(log_weight / step + uniform[4])
        log_value = np.log(scale) - step * (level - uniform[4] + 1)
        row_min = np.repeat(np.minimum.reduceat(log_value, starts), sizes)
        min_indices = np.flatnonzero(log_value == row_min)
        argmins[sample] = min_indices[np.searchsorted(min_indices, starts)]
        levels[sample] = level[argmins[sample]]
    return mix64(shingles[argmins] + levels.view(np.uint64)).T


def _find_candidate_buckets(
    docs: DataFrame, tf_idf: TfIdf, bands: int, band_samples: int
) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with the smallest id as ``pivot``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vectors = tf_idf.vectors(batch["text"], batch["holders"])
            samples = weighted_minhash(vectors, bands * band_samples)
            salted = mix64(samples + np.arange(samples.shape[1], dtype=np.uint64))
            buckets = salted.reshape(-1, bands, band_samples).sum(axis=2).view(np.int64)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "buckets": matrix_to_list_array(buckets)}
            )

    signatures = materialize(
        docs.mapInArrow(compute_signatures, "doc_id long, buckets array<long>")
    )
    members = signatures.select("doc_id", explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    candidate_buckets = id_ranges.where(col("pivot") < col("last")).drop("last")
    return lookup(members, candidate_buckets, ["bucket"], "inner")


def _build_pivot_edges(
    non_pivots: DataFrame, texts: DataFrame, tf_idf: TfIdf, min_similarity: float
) -> DataFrame:
    """Return the (document, bucket pivot) pairs that meet ``min_similarity``."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, columns=["text", "pivot_text"]):
            left = tf_idf.vectors(batch["text"], batch["holders"])
            right = tf_idf.vectors(batch["pivot_text"], batch["pivot_holders"])
            yield batch.select(["doc_id", "pivot"]).filter(
                _paired_weighted_jaccard(left, right) >= min_similarity
            )

    pairs = lookup(
        non_pivots.select("doc_id", "pivot").distinct(), texts, ["doc_id"], "inner"
    )
    pairs = lookup(
        pairs, texts.toDF("pivot", "pivot_text", "pivot_holders"), ["pivot"], "inner"
    )
    return pairs.mapInArrow(verify_pairs, "doc_id long, pivot long")


def _paired_weighted_jaccard(left: ShingleVectors, right: ShingleVectors) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity of ``left`` and ``right``."""
    left_keys, right_keys = (
        offsets_to_row_indices(side.offsets) << 48 | side.shingles
        for side in (left, right)
    )
    match = np.minimum(np.searchsorted(right_keys, left_keys), len(right_keys) - 1)
    min_weights = np.minimum(left.weights, right.weights[match]) * (
        right_keys[match] == left_keys
    )
    intersection = np.add.reduceat(min_weights, left.offsets[:-1])
    return intersection / (left.totals() + right.totals() - intersection)


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``class_size``. A document with no edges is a singleton class."""
    labelled = lookup(df, classes, ["doc_id"]).fillna({"class_size": 1})
    return labelled.withColumn("class_id", coalesce("class_id", "doc_id"))


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    is_multi_class = (F.min("class_id") < F.max("class_id")).alias("differ")
    buckets = (
        members.groupBy("bucket").agg(is_multi_class).where("differ").select("bucket")
    )
    return lookup(members, buckets, ["bucket"], "left_semi").select(
        "bucket", "doc_id", "class_id"
    )


def _prune_unmatchable_texts(
    texts: DataFrame, tf_idf: TfIdf, min_similarity: float
) -> DataFrame:
    """Drop texts with too much weight on unshared shingles to reach ``min_similarity``.

    This eliminates the large buckets formed by texts that only quote the same passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vectors = tf_idf.vectors(batch["text"], batch["holders"])
            row = offsets_to_row_indices(vectors.offsets)
            shares = vectors.weights / vectors.totals()[row]
            yield pa.record_batch(
                {
                    "row": batch["row"].take(row),
                    "shingle": vectors.shingles,
                    "share": shares,
                }
            )

    texts = texts.withColumn("row", xxhash64("doc_id", "text"))
    by_shingle = texts.mapInArrow(
        explode_shingles, "row long, shingle long, share double"
    ).groupBy("shingle")
    stats = by_shingle.agg(
        F.min("row").alias("row"), F.min("share").alias("share"), F.count("*")
    )
    unshared = (
        stats.where(col("count(1)") == 1)
        .groupBy("row")
        .agg(F.sum("share").alias("share"))
    )
    unmatchable = unshared.where(col("share") > 1 - min_similarity).select("row")
    return lookup(texts, unmatchable, ["row"], "left_anti").drop("row")


def _replicate_to_tiles(
    members: DataFrame, texts: DataFrame, tile_bytes: int
) -> DataFrame:
    """Hash-partition each bucket and replicate each text to every tile that includes its ``part``.

    A tile is a pair of parts. The bucket's largest class by bytes gets dedicated parts, which do
    not need to be compared with each other.
    """
    sizes = texts.select("doc_id", (octet_length("text") + _ROW_BYTES).alias("load"))
    members = materialize(lookup(members, sizes, ["doc_id"], "inner"))
    largest_class = F.max(struct("load", "class_id"))
    class_sizes = members.groupBy("bucket", "class_id").agg(F.sum("load").alias("load"))
    layouts = class_sizes.groupBy("bucket").agg(
        largest_class["class_id"].alias("main_class"),
        ceil(largest_class["load"] / tile_bytes).alias("main_parts"),
        ceil((F.sum("load") - largest_class["load"]) / tile_bytes).alias("other_parts"),
    )
    main_parts = col("main_parts")
    other_parts = col("other_parts")
    id_hash = xxhash64("doc_id")
    is_main = col("class_id") == col("main_class")
    part = when(is_main, other_parts + pmod(id_hash, main_parts))
    assignments = lookup(
        members, layouts.where(other_parts > 0), ["bucket"], "inner"
    ).select(
        "bucket",
        "doc_id",
        "class_id",
        part.otherwise(pmod(id_hash, other_parts)).alias("part"),
        when(is_main, other_parts)
        .otherwise(other_parts + main_parts)
        .alias("partners"),
    )
    return (
        lookup(assignments, texts, ["doc_id"], "inner")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .select("bucket", "low", "high", "part", "class_id", "text", "holders")
    )


def _build_tile_edges(
    tiles: DataFrame, tf_idf: TfIdf, min_similarity: float
) -> DataFrame:
    """Return class edges that give the same connectivity as all similar pairs in each tile."""

    def merge_tile_classes(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        vectors = tf_idf.vectors(tile["text"], tile["holders"])
        class_ids = tile["class_id"].to_numpy()
        vocabulary, column_indices = np.unique(vectors.shingles, return_inverse=True)
        totals = vectors.totals()
        merged_ids = class_ids.copy()
        dense = np.zeros(len(vocabulary))
        for row in np.flatnonzero(tile["part"].to_numpy() == key[1].as_py()):
            row_slice = slice(*vectors.offsets[row : row + 2])
            dense[column_indices[row_slice]] = vectors.weights[row_slice]
            min_weights = np.minimum(dense[column_indices], vectors.weights)
            dense[column_indices[row_slice]] = 0
            intersection = np.add.reduceat(min_weights, vectors.offsets[:-1])
            matched_ids = merged_ids[
                intersection / (totals[row] + totals - intersection) >= min_similarity
            ]
            merged_ids[np.isin(merged_ids, matched_ids)] = matched_ids.min()
        return pa.table({"one": class_ids, "other": merged_ids}).filter(
            class_ids != merged_ids
        )

    keys = ["bucket", "low", "high"]
    # An explicit partition count stops AQE from coalescing tiles, which are small but CPU-heavy.
    partitioned = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *keys)
    return (
        partitioned.groupBy(*keys)
        .applyInArrow(merge_tile_classes, "one long, other long")
        .distinct()
    )
