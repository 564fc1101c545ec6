"""Proximity searches implemented as equi-joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    MIN_CELL_KM,
    distance_km,
    grid_cell,
    surrounding_cells,
    with_cartesian_position,
)
from skyledger.operators.graph import connected_components
from skyledger.schemas import POINT
from skyledger.session import materialize

# Cells with more targets than this are salted to spread the join across tasks.
SLICE_ROWS = 256
# Slightly more than twice the radius, so rounding cannot drop a pair exactly on the search boundary.
_CELL_SIDE = f"greatest(radius_km * 2.000001, {MIN_CELL_KM})"


def within(points_df: DataFrame, targets_df: DataFrame, radius_km: float) -> DataFrame:
    """Join each row of ``points_df`` to every target at most ``radius_km`` away.

    Adds the target's columns as the struct ``near``, followed by ``distance_km``.
    """
    return _join_within_point_radius(
        points_df.withColumn("radius_km", F.lit(float(radius_km))),
        targets_df,
        [radius_km],
    )


def _assign_grid_cells(df: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Replicate each row per search radius and add its ``cell`` in the grid sized for that radius."""
    return (
        with_cartesian_position(df)
        .withColumn("radius_km", F.explode(F.lit([float(radius) for radius in radii])))
        .withColumn("cell", grid_cell(_CELL_SIDE))
    )


def _join_within_point_radius(
    points_df: DataFrame, targets_df: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Join like ``within``, using each point's own ``radius_km``, which must be one of ``radii``."""
    cell_key = ["radius_km", "cell"]
    target_cells_df = _assign_grid_cells(targets_df, radii).select(
        *cell_key, F.struct(*targets_df.columns).alias("near")
    )
    salt_counts_df = target_cells_df.groupBy(*cell_key).agg(
        F.ceil(F.count("*") / SLICE_ROWS).alias("slices")
    )
    salted_targets_df = target_cells_df.join(salt_counts_df, cell_key).selectExpr(
        *cell_key, "near", "pmod(xxhash64(near.lat, near.lon), slices) AS slice"
    )
    # Repartition explicitly: points are small but expensive to process, so Spark would otherwise use too few tasks.
    num_partitions = points_df.sparkSession.sparkContext.defaultParallelism
    probes_df = (
        with_cartesian_position(
            points_df.repartition(num_partitions, F.xxhash64(*POINT))
        )
        .select(
            *points_df.columns, F.explode(surrounding_cells(_CELL_SIDE)).alias("cell")
        )
        .join(salt_counts_df, cell_key)
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    )
    return (
        probes_df.join(salted_targets_df, [*cell_key, "slice"])
        .select(*points_df.columns, "near", distance_km("near").alias("distance_km"))
        .filter("distance_km <= radius_km")
        .drop("radius_km")
    )


def find_nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    radius_km: float,
    tolerance_km: float = 1e-6,
) -> DataFrame:
    """Return the nearest site for each distinct point with one in range, breaking ties by ascending name.

    Any site in the same small cell as a point gives an upper bound on its search radius. Points in dense
    areas therefore search only a few metres, and only isolated points search the full radius.
    """
    sites_df = sites_df.groupBy(*POINT).agg(
        F.min("location_name").alias("location_name")
    )
    short_radii = [radius_km / 4**level for level in range(6, 0, -1)]
    cell_sites_df = (
        _assign_grid_cells(sites_df, short_radii)
        .groupBy("radius_km", "cell")
        .agg(F.min(F.struct(*POINT)).alias("near"))
    )
    bounds_df = (
        _assign_grid_cells(points_df.select(POINT), short_radii)
        .join(cell_sites_df, ["radius_km", "cell"], "left")
        .groupBy(*POINT)
        .agg(
            F.min(
                F.when(F.col("near").isNotNull(), distance_km("near") + tolerance_km)
            ).alias("bound_km")
        )
    )
    covering_radii = [
        F.when(F.col("bound_km") <= radius, radius) for radius in short_radii
    ]
    query_points_df = bounds_df.withColumn(
        "radius_km", F.coalesce(*covering_radii, F.lit(float(radius_km)))
    )

    point_window = Window.partitionBy(*POINT)
    is_nearest = F.col("distance_km") <= F.col("least_km") + tolerance_km
    return (
        _join_within_point_radius(query_points_df, sites_df, [*short_radii, radius_km])
        .filter("bound_km IS NULL OR distance_km <= bound_km")
        .select(
            *POINT,
            "near.location_name",
            "distance_km",
            F.min("distance_km").over(point_window).alias("least_km"),
        )
        .withColumn(
            "winner",
            F.min(F.when(is_nearest, F.col("location_name"))).over(point_window),
        )
        .filter("location_name = winner")
        .drop("least_km", "winner")
    )


def _summarize_clusters(members_df: DataFrame) -> DataFrame:
    """Return the ``size``, one member's coordinates and the bounding box of each cluster (``clump``)."""
    return (
        members_df.groupBy("clump")
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct(*POINT)).alias("anchor"),
            *[F.min(axis).alias(f"{axis}_low") for axis in AXES],
            *[F.max(axis).alias(f"{axis}_high") for axis in AXES],
        )
        .select("*", "anchor.*")
        .drop("anchor")
    )


def with_representative_point(df: DataFrame, radius_km: float) -> DataFrame:
    """Add ``stand_in``: the coordinates of a representative with the same points of ``df`` within the radius.

    Searching only from representatives is exact and avoids pairwise comparisons within dense clusters.
    Points in a small, dense cell differ only in their *boundary* neighbours, about one radius away. Points with
    the same boundary neighbours share a representative. Points outside dense cells represent themselves.
    """
    members_df = with_cartesian_position(df.select(POINT).distinct()).withColumn(
        "clump", grid_cell(radius_km / 4)
    )
    squared_diagonal_sql = " + ".join(
        f"pow({axis}_high - {axis}_low, 2)" for axis in AXES
    )
    dense_cells_df = materialize(
        _summarize_clusters(members_df)
        .filter(F.col("size") > SLICE_ROWS)
        .selectExpr(
            "clump",
            *POINT,
            f"ceil(size / {SLICE_ROWS}) AS slices",
            f"sqrt({squared_diagonal_sql}) AS width_km",
        )
    )
    if dense_cells_df.isEmpty():
        return df.withColumn("stand_in", F.struct(*POINT))

    boundary_df = (
        within(members_df.select(POINT), dense_cells_df, 1.5 * radius_km)
        .filter(
            F.abs(F.col("distance_km") - radius_km) <= F.col("near.width_km") * 1.01
        )
        .selectExpr(
            "near.clump",
            "explode(sequence(0, near.slices - 1)) AS slice",
            "struct(lat, lon) AS on_rim",
        )
    )
    neighbour_hash = F.when(
        F.col("on_rim").isNotNull() & (distance_km("on_rim") <= radius_km),
        F.xxhash64("on_rim"),
    )
    fingerprints_df = materialize(
        members_df.join(dense_cells_df.select("clump", "slices"), "clump")
        .withColumn("slice", F.pmod(F.xxhash64(*POINT), "slices"))
        .join(boundary_df, ["clump", "slice"], "left")
        .groupBy("clump", *POINT)
        .agg(
            F.xxhash64(
                "clump", F.count(neighbour_hash), F.bit_xor(neighbour_hash)
            ).alias("view")
        )
    )
    representatives_df = materialize(
        fingerprints_df.groupBy("view").agg(F.min(F.struct(*POINT)).alias("stand_in"))
    )
    assignments_df = fingerprints_df.join(representatives_df, "view").select(
        *POINT, "stand_in"
    )
    return df.join(assignments_df, POINT, "left").withColumn(
        "stand_in", F.coalesce("stand_in", F.struct(*POINT))
    )


def label_connected_points(points_df: DataFrame, link_km: float) -> DataFrame:
    """Add a connected component ID (``chain``), linking distinct points at most ``link_km`` apart.

    The cell diagonal is within that distance, so all points in a cell are connected without comparison.
    One edge is enough to connect two cells, so the semi join stops at the first match.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    side_km = chord_km / math.sqrt(3.000001)
    if side_km < MIN_CELL_KM:
        raise ValueError(f"link_km must be at least {2 * MIN_CELL_KM}.")
    members_df = with_cartesian_position(points_df).withColumn(
        "clump", grid_cell(side_km)
    )
    squared_bbox_distance_sql = " + ".join(
        f"pow(greatest(near.{axis}_low - {axis}, {axis} - near.{axis}_high, 0), 2)"
        for axis in AXES
    )
    candidates_df = (
        with_cartesian_position(
            within(
                members_df.select(*POINT, "clump"),
                _summarize_clusters(members_df),
                2 * link_km,
            )
        )
        .filter(
            f"clump < near.clump AND sqrt({squared_bbox_distance_sql}) <= {link_km * 1.000001}D"
        )
        .selectExpr(*POINT, "clump AS a", "near.clump AS b")
    )
    targets_df = members_df.select(F.col("clump"), F.struct(*POINT).alias("other"))
    edges_df = candidates_df.join(
        targets_df, F.expr("b = clump") & (distance_km("other") <= link_km), "left_semi"
    )
    components_df = connected_components(edges_df).toDF("clump", "chain")
    return members_df.join(components_df, "clump", "left").selectExpr(
        *points_df.columns, "coalesce(chain, clump) AS chain"
    )
