"""K-nearest-neighbor search over locations' annual temperature profiles, without an all-pairs comparison.

Each profile is assigned to the Voronoi *cell* of its nearest pivot, which is searched first (Lu et al., 2012). The
k-th distance found becomes the search radius: other cells are searched only if their boundary is within it. Results
are exact at any scale; how many cells are pruned depends on the intrinsic dimensionality of the profiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import is_finite, drop_missing
from skyledger.operators.ranking import top_rows
from skyledger.session import materialize, add_package_to_worker_path, step_scope

# Approximate limit on the number of pairwise distances a task computes at once.
_MAX_CHUNK_ELEMENTS = 2**21


def build_monthly_profiles(daily: DataFrame) -> DataFrame:
    """Build a ``profile`` array of monthly mean temperatures for each location with data for all twelve months."""
    monthly_means_sql = ", ".join(
        f"avg(temp_mean) FILTER (WHERE month = {month})" for month in range(1, 13)
    )
    return (
        drop_missing(daily, "location_name", "temp_mean")
        .withColumn("month", F.month("obs_date"))
        .groupBy("location_name")
        .agg(F.expr(f"array({monthly_means_sql}) AS profile"))
        .where(F.forall("profile", is_finite))
    )


def find_nearest_profiles(
    profiles: DataFrame, k: int = 5, bucket_rows: int = 20_000
) -> DataFrame:
    """Find each location's ``k`` nearest neighbors by profile, ranked in ``place`` with ties broken by name.

    Uses about sqrt(n) pivots for n profiles. Cells with more than ``bucket_rows`` profiles are split into
    buckets. Every bucket is searched, so ``bucket_rows`` never affects the result.
    """
    spark = profiles.sparkSession
    add_package_to_worker_path(spark)
    with step_scope(spark) as retain:
        profiles = materialize(profiles)
        pivot_candidates = (
            profiles.select("profile").distinct().orderBy(F.xxhash64("profile"))
        )
        pivots = spark.sparkContext.broadcast(
            np.array(pivot_candidates.take(math.isqrt(profiles.count()) + 1))
        )

        @F.pandas_udf("array<int>")
        def find_cells(points: pd.Series, radii: pd.Series) -> pd.Series:
            return pd.Series(
                _find_candidate_cells(
                    np.stack(points), radii.to_numpy(), pivots.value[:, 0]
                )
            )

        queries = materialize(
            profiles.withColumn("cell", find_cells("profile", F.lit(0.0))[0])
        )
        # Among identical profiles, only the first k + 1 by name can be a nearest neighbor of any location.
        candidates = materialize(
            top_rows(queries, ["profile"], ["location_name"], k + 1).drop("place")
        )
        local_neighbors = materialize(
            _select_k_nearest(_search_buckets(queries, candidates, k, bucket_rows), k)
        )

        kth_distances = local_neighbors.where(F.col("place") == k).select(
            "location_name", "distance"
        )
        cells_in_radius = find_cells("profile", F.coalesce("distance", F.lit(math.inf)))
        probes = queries.join(kth_distances, "location_name", "left").withColumn(
            "other", F.explode_outer(cells_in_radius)
        )
        probes = materialize(
            probes.where("other != cell").selectExpr(
                "location_name", "profile", "other AS cell"
            )
        )
        return retain(
            _select_k_nearest(
                local_neighbors.drop("place").union(
                    _search_buckets(probes, candidates, k, bucket_rows)
                ),
                k,
            )
        )


def _select_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    nearest = top_rows(pairs, ["location_name"], ["distance", "similar_name"], k)
    return nearest.select("location_name", "place", "similar_name", "distance")


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum((x[:, None] - y) ** 2 for x, y in zip(left.T, right.T))


def _split_row_indices(num_rows: int, num_columns: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(num_rows), 1 + num_rows * num_columns // _MAX_CHUNK_ELEMENTS
    )


def _find_candidate_cells(
    points: np.ndarray, radii: np.ndarray, pivots: np.ndarray
) -> Iterator[list[int]]:
    """Yield each point's own cell, then the cells whose boundary with it (the pivots' bisector) is within its radius."""
    for chunk in _split_row_indices(len(points), len(pivots)):
        sq_distances = _squared_distances(points[chunk], pivots)
        own_cells = sq_distances.argmin(axis=1)
        pivot_distances = np.sqrt(_squared_distances(pivots[own_cells], pivots)) + 1e-12
        boundary_distances = (
            sq_distances * (1 - 1e-9) - sq_distances.min(axis=1, keepdims=True)
        ) / (2 * pivot_distances)
        for own_cell, is_pruned in zip(
            own_cells.tolist(), boundary_distances > radii[chunk, None]
        ):
            yield [
                own_cell,
                *(
                    cell
                    for cell in np.flatnonzero(~is_pruned).tolist()
                    if cell != own_cell
                ),
            ]


def _search_buckets(
    queries: DataFrame, candidates: DataFrame, k: int, bucket_rows: int
) -> DataFrame:
    """Find each query's nearest neighbors in every bucket of its ``cell``. Queries are likewise split into batches."""

    def count_splits(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / bucket_rows).alias(f"{salt_col}s")
        )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(split_counts, "cell").withColumn(
            salt_col, F.pmod(F.xxhash64("location_name"), f"{salt_col}s")
        )
        replicated = salted.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {replica_col}s - 1))")
        )
        # Alias the columns to avoid ambiguous references, since both cogroup sides derive from ``split_counts``.
        return replicated.select(
            *(F.col(name).alias(name) for name in ["location_name", "profile", *keys])
        )

    def search_bucket(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        candidate_pdf = candidate_pdf.sort_values("location_name")
        results = []
        query_points = np.stack(query_pdf["profile"])
        candidate_points = np.stack(candidate_pdf["profile"])
        for chunk in _split_row_indices(len(query_points), len(candidate_points)):
            distances = np.sqrt(
                _squared_distances(query_points[chunk], candidate_points)
            )
            nearest_indices = distances.argsort(axis=1, kind="stable")[:, : k + 1]
            pairs = {
                "location_name": query_pdf["location_name"]
                .to_numpy()[chunk]
                .repeat(nearest_indices.shape[1]),
                "similar_name": candidate_pdf["location_name"].to_numpy()[
                    nearest_indices.ravel()
                ],
                "distance": np.take_along_axis(
                    distances, nearest_indices, axis=1
                ).ravel(),
            }
            results.append(pd.DataFrame(pairs))
        return pd.concat(results)

    keys = ["cell", "batch", "bucket"]
    split_counts = count_splits(queries, "batch").join(
        count_splits(candidates, "bucket"), "cell"
    )
    cogrouped = (
        salt_and_replicate(queries, "batch", "bucket")
        .groupBy(keys)
        .cogroup(salt_and_replicate(candidates, "bucket", "batch").groupBy(keys))
    )
    pairs = cogrouped.applyInPandas(
        search_bucket, "location_name string, similar_name string, distance double"
    )
    return pairs.where("location_name != similar_name")
