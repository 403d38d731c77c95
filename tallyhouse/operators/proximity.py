"""Distance-based spatial joins."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from tallyhouse.functions.geo import (
    earth_radius,
    haversine_distance,
    is_valid_coordinate,
    unit_vector,
)
from tallyhouse.operators.joins import tiled_join

_AXES = ("_cell_x", "_cell_y", "_cell_z")
# Pads the search radius by a few millimetres so that floating-point error cannot drop a match.
_CELL_SIZE_EPSILON = 1e-9


def join_within_distance(
    centres: DataFrame,
    centre_coords: tuple[str, str],
    points: DataFrame,
    point_coords: tuple[str, str],
    radius: float,
    unit: str = "km",
) -> DataFrame:
    """Join each centre to every point within ``radius`` and add a ``distance`` column.

    ``centre_coords`` and ``point_coords`` name the latitude and longitude columns. Rows with
    invalid coordinates are skipped. The two tables must not share column names.

    Coordinates are indexed on a 3D grid, so the date line and poles need no special handling.
    Each point maps to one cell, and each centre is replicated to the eight cells its radius can
    overlap. Dense cells are split across tasks.
    """
    if radius < 0:
        raise ValueError("The radius cannot be negative.")
    chord_length = (
        2 * math.sin(min(radius / earth_radius(unit), math.pi) / 2) + _CELL_SIZE_EPSILON
    )
    cell_size = 2 * chord_length

    point_cells = points.where(is_valid_coordinate(*point_coords)).withColumns(
        {
            axis: floor(value / cell_size)
            for axis, value in zip(_AXES, unit_vector(*point_coords))
        }
    )
    centre_cells = centres.where(is_valid_coordinate(*centre_coords))
    for axis, value in zip(_AXES, unit_vector(*centre_coords)):
        cells = sequence(
            floor((value - chord_length) / cell_size),
            floor((value + chord_length) / cell_size),
        )
        centre_cells = centre_cells.withColumn(axis, explode(cells))

    return (
        tiled_join(centre_cells, point_cells, _AXES)
        .drop(*_AXES)
        .withColumn("distance", haversine_distance(*centre_coords, *point_coords, unit))
        .where(col("distance") <= radius)
    )
