"""Geometry for the pigeonhole similarity join: rotation, coordinate blocks and per-block grids.

Unit vectors with cosine similarity of at least ``t`` are within squared distance ``2 - 2t``. If
their coordinates are split into ``k`` equal blocks, at least one block contributes at most
``1 / k`` of that distance. A random rotation first spreads the variance evenly, so that every
block is selective.
"""

import math
from collections.abc import Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import concat_ranges

# Rotated coordinates are quantized to multiples of 1 / _GRID_SCALE. This makes their dot products
# exact in single precision, so all tasks assign a pair to the same block.
_GRID_SCALE = 1 << 11
# Fixed-point scale for the rotation. The scaled integers are exact in double precision.
_FINE_SCALE = 1 << 24
# Maximum number of left (host) and right (guest) rows per pairwise distance batch.
_HOSTS_AT_ONCE, _GUESTS_AT_ONCE = 256, 2_048


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def l2_normalize_arrow(vectors: pa.Array) -> np.ndarray:
    """Apply :func:`l2_normalize` to an Arrow array of equal-length lists."""
    return l2_normalize(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def batch_by_dimension(
    batches: Iterable[pa.RecordBatch], max_rows: int = 2_048
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split by ``embedding`` length, yielding ``(dimension, batch)`` with up to ``max_rows`` rows."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            group = batch.filter(dimensions == dimension)
            for start in range(0, len(group), max_rows):
                yield dimension, group.slice(start, max_rows)


class Subspaces:
    """Blocks of ``block_size`` rotated coordinates, each bisected ``num_splits`` times into cells."""

    def __init__(
        self, dimensions: int, threshold: float, block_size: int, num_splits: int
    ):
        self.threshold = threshold
        self.block_size = block_size
        self.blocks = math.ceil(dimensions / block_size)
        self.cell_count = 1 << num_splits
        padded_dim = self.blocks * block_size
        basis, _ = np.linalg.qr(
            np.random.RandomState(0).normal(size=(padded_dim, dimensions))
        )
        self._rotation = np.rint(basis.T * _FINE_SCALE)
        # Allow for rounding, which moves two points apart by at most one step per coordinate.
        radius = (
            math.sqrt(2 - 2 * threshold) * _GRID_SCALE
            + 1.01 * math.sqrt(padded_dim)
            + 1
        )
        self.budget = math.ceil(radius**2 / self.blocks)
        distribution = NormalDist(0, _GRID_SCALE / math.sqrt(padded_dim))
        bins_per_axis = (
            1 << len(range(axis, num_splits, block_size))
            for axis in range(min(num_splits, block_size))
        )
        self._borders = [
            np.array(
                [
                    -np.inf,
                    *(distribution.inv_cdf(k / num_bins) for k in range(1, num_bins)),
                    np.inf,
                ]
            )
            for num_bins in bins_per_axis
        ]

    def split(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the rotated, quantized coordinates, indexed by block, vector and axis."""
        rotated = np.rint(
            np.rint(unit_vectors * _FINE_SCALE)
            @ self._rotation
            * (_GRID_SCALE / _FINE_SCALE**2)
        )
        blocks = rotated.reshape(
            len(unit_vectors), self.blocks, self.block_size
        ).swapaxes(0, 1)
        return np.ascontiguousarray(blocks, np.float32)

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign one block's points to grid cells, returning rows, cell ids and home-cell flags.

        Each point is assigned to the cell containing it (its home cell) and replicated to every
        higher-numbered cell within the squared-distance budget. Two points within the budget
        therefore share exactly one cell that is the home cell of at least one of them.
        """
        rows = np.arange(len(points))
        (cell_ids, home_ids), sq_dist = np.zeros((2, len(points)), np.int64), np.zeros(
            len(points)
        )
        radius = math.sqrt(self.budget) + 1
        for axis, bin_edges in enumerate(self._borders):
            coords = points[rows, axis].astype(float)
            first_bin, home_bin, last_bin = (
                np.searchsorted(bin_edges, [coords - radius, coords, coords + radius])
                - 1
            )
            parents = np.repeat(np.arange(len(rows)), last_bin - first_bin + 1)
            bins = concat_ranges(first_bin, last_bin - first_bin + 1)
            nearest = np.clip(coords[parents], bin_edges[bins], bin_edges[bins + 1])
            sq_dist = sq_dist[parents] + (coords[parents] - nearest) ** 2
            in_range = sq_dist <= self.budget + 1
            parents = parents[in_range]
            bins = bins[in_range]
            sq_dist = sq_dist[in_range]
            rows = rows[parents]
            cell_ids = cell_ids[parents] * len(bin_edges) + bins
            home_ids = home_ids[parents] * len(bin_edges) + home_bin[parents]
        mask = cell_ids >= home_ids
        return rows[mask], cell_ids[mask], (cell_ids == home_ids)[mask]

    def links(
        self, unit_vectors: np.ndarray, block: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(left, right)`` row pairs that match in ``block``, except self-pairs.

        Candidates are the pairs within this block's distance budget, and are verified by exact
        cosine similarity. Pairs found by an earlier block are skipped, so the union over all
        blocks has no duplicates, even if a pair's rows appear on both sides.
        """
        points = self.split(unit_vectors)
        for rows, neighbours in self._neighbourhoods(points[block], left, right):
            for columns in _runs(neighbours):
                is_match = self._within_budget(points[block], rows, columns)
                on_both_sides = np.flatnonzero(np.isin(columns, rows))
                is_match[:, on_both_sides] &= rows[:, None] < columns[on_both_sides]
                left_mask = is_match.any(axis=1)
                right_mask = is_match.any(axis=0)
                left_rows = rows[left_mask]
                right_rows = columns[right_mask]
                is_match = is_match[left_mask].compress(right_mask, 1)
                is_match &= (
                    unit_vectors[left_rows] @ unit_vectors[right_rows].T
                    >= self.threshold
                )
                for earlier_points in points[:block]:
                    if is_match.any():
                        is_match &= ~self._within_budget(
                            earlier_points, left_rows, right_rows
                        )
                if is_match.any():
                    matches = np.nonzero(is_match)
                    yield left_rows[matches[0]], right_rows[matches[1]]

    def _neighbourhoods(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bisect ``left`` into small bounding boxes, each with the ``right`` rows within budget.

        A row that appears on both sides is excluded from the boxes after its own.
        """
        if not (len(left) and len(right)):
            return
        left_points, deltas = points[left], points[right]
        deltas -= deltas.clip(left_points.min(axis=0), left_points.max(axis=0))
        right = right[np.einsum("ij,ij->i", deltas, deltas) <= self.budget]
        if len(left) <= _HOSTS_AT_ONCE:
            yield left, right
            return
        low, high = np.array_split(
            left[left_points[:, left_points.var(axis=0).argmax()].argsort()], 2
        )
        yield from self._neighbourhoods(points, low, right)
        yield from self._neighbourhoods(points, high, right[~np.isin(right, low)])

    def _within_budget(
        self, points: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        left, right = points[rows], points[columns]
        scores = 2 * left @ right.T
        scores -= (right * right).sum(axis=1)
        return scores >= ((left * left).sum(axis=1) - self.budget)[:, None]


def _runs(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _GUESTS_AT_ONCE]
        for start in range(0, len(rows), _GUESTS_AT_ONCE)
    )
