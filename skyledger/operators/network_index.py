"""A daily temperature index that stays stable when warm or cold locations join or leave the network.

Each daily mean is modelled as a location effect plus a date effect (two-way fixed effects), fitted by least squares.
Eliminating the location effects leaves one equation per date, solved by the conjugate gradient method. Each iteration
runs one Spark aggregation over the locations; only vectors with one entry per date are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import is_finite
from skyledger.operators.climate import observed_daily_means
from skyledger.session import materialize

_ROUNDING_TOLERANCE = 1e-13


def compute_temp_index(hourly: DataFrame, tolerance_c: float = 1e-4) -> DataFrame:
    """Return each date's unadjusted mean and fitted effect. Effects average 0 over dates connected by shared locations.

    Infinite temperatures are excluded because a single one would make every date effect non-finite.
    """
    spark = hourly.sparkSession
    location_mean = F.avg("temp_mean").over(Window.partitionBy("location_name"))
    daily_means = observed_daily_means(hourly.filter(is_finite("temp_c")))
    anomalies = materialize(
        daily_means.withColumn("departure", F.col("temp_mean") - location_mean)
    )
    date_stats = (
        anomalies.groupBy("obs_date")
        .agg(
            F.count("*").alias("locations"),
            F.avg("temp_mean").alias("plain_mean"),
            F.sum("departure").alias("departure"),
        )
        .toArrow()
        .sort_by("obs_date")
    )
    date_stats = date_stats.append_column(
        "position", pa.array(range(len(date_stats)), pa.int32())
    )

    # Locations that reported on the same dates contribute identical coefficients, so group and count them.
    date_patterns = (
        anomalies.join(
            F.broadcast(
                spark.createDataFrame(date_stats.select(["obs_date", "position"]))
            ),
            "obs_date",
        )
        .groupBy("location_name")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .groupBy("positions")
        .count()
    )
    date_patterns = materialize(date_patterns)
    location_counts = date_stats["locations"].to_numpy()
    # With n dates, every positive eigenvalue of the system is at least 2 / n^2, so the residual bounds the error.
    residual_limit = max(
        2 * tolerance_c / max(len(date_stats), 1) ** 2,
        _ROUNDING_TOLERANCE * float(location_counts.sum()),
    )
    effects = _solve_conjugate_gradient(
        lambda vector: location_counts * vector
        - _sum_location_means_by_date(date_patterns, vector),
        date_stats["departure"].to_numpy(),
        residual_limit,
    )
    return spark.createDataFrame(
        date_stats.append_column("day_effect", pa.array(effects))
    ).selectExpr("obs_date AS event_date", "locations", "plain_mean", "day_effect")


def _sum_location_means_by_date(
    date_patterns: DataFrame, vector: np.ndarray
) -> np.ndarray:
    """Average ``vector`` over each location's dates, then sum those averages by date."""
    values = F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")
    pattern_sum = F.aggregate(
        "positions", F.lit(0.0), lambda acc, position: acc + values[position]
    )
    date_sums = (
        date_patterns.select(
            "positions",
            (pattern_sum * F.col("count") / F.size("positions")).alias("share"),
        )
        .select(F.explode("positions").alias("position"), "share")
        .groupBy("position")
        .agg(F.sum("share"))
        .collect()
    )
    return np.array([value for _, value in sorted(date_sums)])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, residual_limit: float
) -> np.ndarray:
    """Solve from a zero initial guess, giving the minimum-norm solution (zero mean on each connected component)."""
    solution, residual = np.zeros(len(rhs)), rhs
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    while np.linalg.norm(residual) > residual_limit and len(steps) < len(rhs):
        direction = residual
        for prev_direction, prev_product in steps:
            direction = direction - prev_direction * (direction @ prev_product) / (
                prev_direction @ prev_product
            )
        product = matvec(direction)
        step_size = (direction @ residual) / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        steps.append((direction, product))
    return solution
