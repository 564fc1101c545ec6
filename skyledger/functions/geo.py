"""Great-circle distances and a spatial grid index for proximity search.

The grid uses 3D Cartesian cells, so the poles and the antimeridian need no special handling. Chord
length never exceeds great-circle distance, so points within a given great-circle distance are also
within that distance along each axis.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ["x", "y", "z"]
# A cell's three indices are packed into 21 bits each, which is enough for cells of this size and larger.
MIN_CELL_KM = 0.01


def has_valid_coordinates() -> Column:
    """Return true where ``lat`` and ``lon`` are within their valid ranges."""
    return F.expr("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")


def distance_km(other: str) -> Column:
    """Return the haversine distance from ``lat`` and ``lon`` to the coordinates in the struct column ``other``."""
    haversine = f"""
        pow(sin(radians({other}.lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians({other}.lat)) * pow(sin(radians({other}.lon - lon) / 2), 2)"""
    return F.expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1)))")


def with_cartesian_position(points_df: DataFrame) -> DataFrame:
    """Add Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in kilometres."""
    return points_df.selectExpr(
        "*",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(lat)) AS z",
    )


def _cell_sql(cell_size_km: float | str, offsets: tuple[float, ...]) -> str:
    return " + ".join(
        f"shiftleft(floor({axis} / ({cell_size_km}) + {offset}D) + {2**20}, {21 * index})"
        for index, (axis, offset) in enumerate(zip(AXES, offsets))
    )


def grid_cell(cell_size_km: float | str) -> Column:
    """Return the ID of the grid cell containing a position. The cell size is a number or a SQL expression."""
    return F.expr(_cell_sql(cell_size_km, (0.0, 0.0, 0.0)))


def surrounding_cells(cell_size_km: float | str) -> Column:
    """Return the IDs of the eight cells covering all points less than half a cell width from a position."""
    cells = [
        _cell_sql(cell_size_km, offsets) for offsets in product((-0.5, 0.5), repeat=3)
    ]
    return F.expr(f"array_distinct(array({', '.join(cells)}))")
