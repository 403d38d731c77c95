from contextlib import closing

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tallyhouse.llm import jobs
from tallyhouse.llm.cliques import NO_CLIQUE, with_cliques
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.subspaces import Subspaces, l2_normalize
from tests.llm.support import connected_components, with_clashing_columns
from tests.support import DuckDBRunner, assert_rows, rows, table

# Noise scales: LOOSE puts a cluster's cosine similarities near 0.95; at TIGHT, half forms a clique.
LOOSE, TIGHT = 0.23, 0.15


def make_embeddings(*records: tuple):
    return with_clashing_columns(
        table("vec_id long, embedding array<double>", *records)
    )


def make_clustered_vectors(dimensions: int, spread: float = LOOSE) -> np.ndarray:
    """Generate clustered vectors. One cluster has a third of the rows, including exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))[
        np.r_[[0] * 100, rng.integers(60, size=200)]
    ]
    vectors = centroids + spread * rng.normal(size=centroids.shape)
    vectors[:20] = vectors[20]
    return vectors


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


@pytest.mark.parametrize(
    "dimensions, block_size, cuts", [(64, 8, 0), (64, 8, 11), (10, 4, 9)]
)
def test_each_edge_is_found_in_exactly_one_cell(dimensions, block_size, cuts):
    unit_vectors = l2_normalize(make_clustered_vectors(dimensions))
    edges = []
    subspaces = Subspaces(dimensions, 0.95, block_size, cuts)
    for block, points in enumerate(subspaces.split(unit_vectors)):
        row_ids, cell_ids, is_primary = subspaces.cells(points)
        for cell_id in np.unique(cell_ids[is_primary]):
            primary_rows = row_ids[(cell_ids == cell_id) & is_primary]
            replica_rows = row_ids[(cell_ids == cell_id) & ~is_primary]
            cell_rows = np.r_[primary_rows, replica_rows]
            join_sides = np.arange(len(primary_rows)), np.arange(len(cell_rows))
            for left, right in subspaces.links(
                unit_vectors[cell_rows], block, *join_sides
            ):
                edges += np.sort([cell_rows[left], cell_rows[right]], axis=0).T.tolist()
    assert (
        sorted(edges)
        == np.argwhere(np.triu(build_adjacency_matrix(unit_vectors))).tolist()
    )


def test_splitting_large_tile_finds_each_edge_exactly_once():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(500, 16)).repeat(6, axis=0)
    unit_vectors = l2_normalize(centroids + LOOSE * rng.normal(size=centroids.shape))
    subspaces = Subspaces(16, 0.95, 4, 0)
    all_rows = np.arange(len(unit_vectors))
    batches = [
        pairs
        for block in range(4)
        for pairs in subspaces.links(unit_vectors, block, all_rows, all_rows)
    ]
    edges = np.sort(np.hstack(batches), axis=0).T.tolist()
    assert (
        sorted(edges)
        == np.argwhere(np.triu(build_adjacency_matrix(unit_vectors))).tolist()
    )


@pytest.mark.parametrize("spread", [LOOSE, TIGHT])
def test_counts_and_components_match_brute_force_when_cells_are_tiled(spread):
    vectors = make_clustered_vectors(32, spread)
    adjacency = build_adjacency_matrix(vectors)
    labels = connected_components(range(300), np.argwhere(adjacency).tolist())
    result_df = find_near_duplicate_vectors(
        make_embeddings(*enumerate(vectors.tolist())), tile_rows=10
    )
    assert_rows(
        result_df,
        [(i, adjacency[i].sum(), labels[i], labels[i] == i) for i in range(300)],
    )


def test_mixed_dimension_float32_vectors_keep_all_edges_across_multiple_passes():
    records, expected = [], []
    for start_id, dimensions in ((0, 5), (300, 20)):
        vectors = make_clustered_vectors(dimensions).astype(np.float32).astype(float)
        records += enumerate(vectors.tolist(), start_id)
        expected += enumerate(
            build_adjacency_matrix(vectors).sum(axis=1).tolist(), start_id
        )
    input_df = table("vec_id long, embedding array<float>", *records)
    assert (
        rows(find_near_duplicate_vectors(input_df, tile_rows=100), "vec_id", "n_links")
        == expected
    )


def test_clique_members_are_pairwise_similar():
    vectors = make_clustered_vectors(32, TIGHT)
    input_df = make_embeddings(*enumerate(vectors.tolist()), (300, [1.0])).select(
        "vec_id", "embedding"
    )
    *assignments, mismatched_dimension_row = rows(
        with_cliques(input_df, input_df.toArrow(), 0.95), "vec_id", "clique"
    )
    clique_ids = np.array(assignments)[:, 1]
    same_clique = np.triu(
        (clique_ids[:, None] == clique_ids) & (clique_ids != NO_CLIQUE), 1
    )
    assert (
        same_clique.sum() > 500 and build_adjacency_matrix(vectors)[same_clique].all()
    )
    assert mismatched_dimension_row == (300, NO_CLIQUE)


def test_counts_billions_of_edges_without_pairwise_comparison(spark):
    noise = [F.hash("id", lit(axis)) / 2**36 for axis in range(7)]
    cluster_df = spark.range(100_000).select(
        col("id").alias("vec_id"), array(lit(1.0), *noise).alias("embedding")
    )
    result_df = (
        find_near_duplicate_vectors(cluster_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert rows(result_df) == [(99_999, 0, 100_000)]


def test_handles_invalid_vectors_and_edge_cases():
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    valid_records = [
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings(*enumerate(invalid_vectors), *valid_records, (None, [1.0, 0.0]))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
    assert_rows(result_df, [*singletons, (20, 1, 20, True), (21, 1, 20, False)])
    assert rows(find_near_duplicate_vectors(make_embeddings())) == []


def test_job_matches_reference_sql(spark, data_dir):
    with closing(DuckDBRunner(data_dir)) as database:
        expected = database.execute(jobs.DUPLICATE_EMBEDDINGS_SQL).fetchall()
    assert_rows(jobs.duplicate_embeddings(spark, data_dir), expected)
