"""Cliques of near-duplicate vectors, whose edges can be counted without pairwise comparison.

By the triangle inequality, all vectors within half the threshold angle of a centroid are
neighbours of each other. Centroids are estimated from a sample and only affect performance:
vectors outside every clique are compared as usual.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.llm.subspaces import (
    batch_by_dimension,
    l2_normalize,
    l2_normalize_arrow,
)
from tallyhouse.operators.joins import lookup

NO_CLIQUE = -1

# Minimum number of sampled vectors per centroid. This also bounds the number of centroids.
_MIN_CLIQUE_SAMPLES = 5


def with_cliques(vectors: DataFrame, sample: pa.Table, threshold: float) -> DataFrame:
    """Add a ``clique`` column with each ``embedding``'s clique id, or :data:`NO_CLIQUE`."""
    centroids_by_dim = {
        dimensions: centroids
        for dimensions, batch in batch_by_dimension(
            sample.combine_chunks().to_batches(), len(sample)
        )
        if len(
            centroids := _find_dense_centroids(
                l2_normalize_arrow(batch["embedding"]), threshold
            )
        )
    }
    if not centroids_by_dim:
        return vectors.withColumn("clique", lit(NO_CLIQUE).cast("long"))
    # The epsilon prevents rounding errors from matching a pair just below the threshold.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimensions, batch in batch_by_dimension(batches):
            clique_ids = np.full(len(batch), NO_CLIQUE)
            if dimensions in centroids_by_dim:
                is_member = (
                    l2_normalize_arrow(batch["embedding"])
                    @ centroids_by_dim[dimensions].T
                    >= min_cosine
                )
                first_match_ids = dimensions << 32 | is_member.argmax(axis=1)
                clique_ids = np.where(is_member.any(axis=1), first_match_ids, NO_CLIQUE)
            yield batch.append_column("clique", pa.array(clique_ids))

    return vectors.mapInArrow(assign_cliques, f"{vectors.schema.toDDL()}, clique long")


def build_clique_edges(vectors: DataFrame) -> DataFrame:
    """Return an edge from each clique member (``first``) to the clique's smallest id (``root``).

    ``links`` is the sum of the other members' ``copies``.
    """
    members = vectors.where(col("clique") != NO_CLIQUE).select(
        "first", "copies", "clique"
    )
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("first").alias("root")
    )
    degree = (col("size") - col("copies")).alias("links")
    return lookup(members, cliques, ["clique"], "inner").select("first", degree, "root")


def _find_dense_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily pick dense neighbourhoods, largest first, and return their unit centroids."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centroids = unit_vectors[:0]
    while (
        cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_CLIQUE_SAMPLES:
        centroids = np.vstack([centroids, unit_vectors[cluster_mask].mean(axis=0)])
        adjacency[:, cluster_mask] = False
    return l2_normalize(centroids)
