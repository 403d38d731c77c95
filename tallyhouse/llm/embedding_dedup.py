"""Near-duplicate detection for embeddings, using an exact subspace pigeonhole similarity join.

Each block from :mod:`tallyhouse.llm.subspaces` is range-joined on a grid whose resolution grows
with the input size. Identical vectors are collapsed into one weighted row, and edges within large
groups of near-duplicates are counted by :mod:`tallyhouse.llm.cliques`. Skewed cells are split into
tiles of bounded size. Each tile returns edge counts and a spanning forest instead of all pairs.
Blocks are joined in passes, so executors never store the replicated rows of all blocks on disk.
"""

import math
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.cliques import NO_CLIQUE, build_clique_edges, with_cliques
from tallyhouse.llm.corpus import find_connected_components, releasing_shuffles
from tallyhouse.llm.subspaces import Subspaces, batch_by_dimension, l2_normalize_arrow
from tallyhouse.operators.joins import lookup
from tallyhouse.runtime import materialize, get_shuffle_partitions

_CELL_KEYS = ["dimensions", "block", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_PAYLOAD_COLUMNS = ["first", "copies", "clique", "embedding"]

# Boolean masks over a tile: rows in their home cell, and the rows to compare them with.
_ComparisonBlock = tuple[np.ndarray, np.ndarray]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_size: int = 8,
    tile_rows: int = 8_192,
    sample_rows: int = 1_024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors match if their double-precision cosine similarity is at least ``threshold``. Each
    connected component is identified by its smallest id, which is the vector kept. ``block_size``,
    ``tile_rows`` and ``sample_rows`` (the clique detection sample size) only affect performance.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements, or
    vectors of different lengths. Duplicate ids are reduced to their greatest valid vector, and
    rows with a null id are dropped. Extra columns are ignored, and empty input gives empty
    output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_embedding = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    with releasing_shuffles(embeddings.sparkSession):
        vectors = materialize(
            vectors.groupBy("vec_id").agg(F.max(valid_embedding).alias("embedding"))
        )
        by_embedding = vectors.dropna().groupBy("embedding")
        distinct = by_embedding.agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies")
        )
        sample = (
            vectors.dropna()
            .orderBy(xxhash64("vec_id"), "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        distinct = materialize(with_cliques(distinct, sample, threshold))
        subspaces_by_dim = {
            dimensions: Subspaces(
                dimensions, threshold, block_size, (count // tile_rows).bit_length()
            )
            for dimensions, count in distinct.groupBy(size("embedding"))
            .count()
            .collect()
        }
        edges_by_pass = _join_in_passes(distinct, subspaces_by_dim, tile_rows)
    edges = reduce(DataFrame.unionByName, edges_by_pass, build_clique_edges(distinct))
    degrees = edges.groupBy("first").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        edges.where("first != root").select("first", "root"), "first"
    )

    joined = lookup(vectors, distinct.where("copies > 1"), ["embedding"]).select(
        "vec_id", coalesce("first", "vec_id").alias("first"), "copies"
    )
    joined = lookup(lookup(joined, degrees, ["first"]), components, ["first"])
    component_id = coalesce("class_id", "first")
    return joined.fillna({"copies": 1, "links": 0}).select(
        "vec_id",
        (col("copies") - 1 + col("links")).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def _join_in_passes(
    vectors: DataFrame, subspaces_by_dim: Mapping[int, Subspaces], tile_rows: int
) -> list[DataFrame]:
    """Run the similarity join in passes and return the materialized edges of each pass.

    A pass covers just enough blocks to give every shuffle partition a cell.
    """
    if not subspaces_by_dim:
        return []
    blocks = range(max(subspaces.blocks for subspaces in subspaces_by_dim.values()))
    max_cells = max(subspaces.cell_count for subspaces in subspaces_by_dim.values())
    blocks_per_pass = math.ceil(
        get_shuffle_partitions(vectors.sparkSession) / max_cells
    )
    partition_plan = materialize(
        _plan_cell_partitions(
            _assign_cells(vectors, subspaces_by_dim, blocks, ["clique"]), tile_rows
        )
    )
    block_ranges = (
        blocks[start : start + blocks_per_pass] for start in blocks[::blocks_per_pass]
    )
    assignments = (
        _assign_cells(vectors, subspaces_by_dim, block_range, _PAYLOAD_COLUMNS)
        for block_range in block_ranges
    )
    return [
        materialize(
            _join_tiles(_replicate_to_tiles(df, partition_plan), subspaces_by_dim)
        )
        for df in assignments
    ]


def _assign_cells(
    vectors: DataFrame,
    subspaces_by_dim: Mapping[int, Subspaces],
    blocks: range,
    payload_cols: list[str],
) -> DataFrame:
    """Replicate each vector's ``payload_cols`` to its home and probed cells in each block."""

    def expand_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimensions, batch in batch_by_dimension(batches):
            subspaces = subspaces_by_dim[dimensions]
            points = subspaces.split(l2_normalize_arrow(batch["embedding"]))
            for block in range(blocks.start, min(blocks.stop, subspaces.blocks)):
                row_indices, cell_ids, is_home = subspaces.cells(points[block])
                cell_columns = (
                    np.full(len(row_indices), dimensions),
                    np.full(len(row_indices), block),
                    cell_ids,
                    is_home,
                )
                columns = [
                    *cell_columns,
                    *(batch[name].take(row_indices) for name in payload_cols),
                ]
                yield pa.record_batch(columns, [*_CELL_KEYS, "at_home", *payload_cols])

    types = (
        dict.fromkeys(_CELL_KEYS, "long")
        | {"at_home": "boolean"}
        | dict(vectors.dtypes)
    )
    schema = ", ".join(
        f"{name} {types[name]}" for name in [*_CELL_KEYS, "at_home", *payload_cols]
    )
    return vectors.mapInArrow(expand_to_cells, schema)


def _plan_cell_partitions(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Compute partition counts for each cell's dominant clique and for its remaining rows.

    Cells that need no splitting are omitted.
    """
    clique_sizes = assignments.groupBy(*_CELL_KEYS, "clique").count()
    is_large_clique = (col("clique") != NO_CLIQUE) & (col("count") > tile_rows)
    largest_clique = F.max(when(is_large_clique, struct("count", "clique")))
    main_rows = coalesce(largest_clique["count"], lit(0))
    rows_per_part = 4 * tile_rows
    partition_plan = clique_sizes.groupBy(*_CELL_KEYS).agg(
        largest_clique["clique"].alias("main_clique"),
        ceil(main_rows / rows_per_part).alias("main_parts"),
        ceil((F.sum("count") - main_rows) / rows_per_part).alias("other_parts"),
    )
    return partition_plan.where("main_parts > 0 OR other_parts > 1")


def _replicate_to_tiles(assignments: DataFrame, partition_plan: DataFrame) -> DataFrame:
    """Hash-partition each cell and replicate each row to every tile that includes its ``part``.

    A tile is a pair of partitions. The dominant clique gets dedicated partitions, which do not
    need to be compared with each other.
    """
    main_parts = col("main_parts")
    other_parts = col("other_parts")
    id_hash = xxhash64("first")
    is_main = col("clique") == col("main_clique")
    main_part_id = when(is_main, other_parts + pmod(id_hash, main_parts))
    num_replicas = when(is_main, other_parts).otherwise(other_parts + main_parts)
    return (
        lookup(assignments, partition_plan, _CELL_KEYS)
        .fillna({"main_parts": 0, "other_parts": 1})
        .where(other_parts > 0)
        .withColumn("part", main_part_id.otherwise(pmod(id_hash, other_parts)))
        .withColumn("partner", explode(sequence(lit(0), num_replicas - 1)))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .drop("main_clique", "main_parts", "other_parts", "partner")
    )


def _join_tiles(
    tiles: DataFrame, subspaces_by_dim: Mapping[int, Subspaces]
) -> DataFrame:
    """Return each matched vector's weighted degree (``links``) and component ``root`` per tile."""

    def join_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        dimensions, block, _, low, high = (value.as_py() for value in key)
        tile = tile.sort_by("first")
        ids, weights, clique_ids, part_ids, is_home = (
            tile[name].to_numpy()
            for name in ("first", "copies", "clique", "part", "at_home")
        )
        unit_vectors = l2_normalize_arrow(tile["embedding"].combine_chunks())
        degrees = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        if low == high:
            comparisons = _comparisons_within(is_home, clique_ids)
        else:
            comparisons = _comparisons_across(is_home, part_ids == low)
        for masks in comparisons:
            for src, dst in subspaces_by_dim[dimensions].links(
                unit_vectors, block, *map(np.flatnonzero, masks)
            ):
                is_non_clique_edge = (clique_ids[src] != clique_ids[dst]) | (
                    clique_ids[src] == NO_CLIQUE
                )
                src = src[is_non_clique_edge]
                dst = dst[is_non_clique_edge]
                np.add.at(degrees, src, weights[dst])
                np.add.at(degrees, dst, weights[src])
                roots = _union_components(roots, src, dst)
        return pa.table({"first": ids, "links": degrees, "root": ids[roots]}).filter(
            degrees > 0
        )

    # An explicit partition count stops Spark from coalescing tiles, which are small but CPU-heavy.
    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    )
    return partitioned.groupBy(*_TILE_KEYS).applyInArrow(
        join_tile, "first long, links long, root long"
    )


def _comparisons_across(
    is_home: np.ndarray, is_left: np.ndarray
) -> list[_ComparisonBlock]:
    """Return comparison blocks covering each pair of an ``is_left`` row and a right row once."""
    return [(is_home & is_left, ~is_left), (is_home & ~is_left, ~is_home & is_left)]


def _comparisons_within(
    is_home: np.ndarray, clique_ids: np.ndarray
) -> list[_ComparisonBlock]:
    """Return comparison blocks covering each row pair once, except within the largest clique."""
    unique_ids, sizes = np.unique(clique_ids, return_counts=True)
    largest_clique = unique_ids[(sizes * (unique_ids != NO_CLIQUE)).argmax()]
    is_outside = (clique_ids != largest_clique) | (clique_ids == NO_CLIQUE)
    return [
        (is_home & is_outside, is_outside),
        *_comparisons_across(is_home, is_outside),
    ]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the ``(src, dst)`` edges, rooting each component at its lowest index."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
