"""Per-point temperature statistics after iterative sigma clipping.

Each iteration removes values too far from the mean of the remaining values, until no more are removed.
Sensors report few distinct values, so readings are first aggregated into a histogram, and each iteration
reads only the remaining bins of points that have not converged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import is_finite
from skyledger.schemas import POINT
from skyledger.session import (
    materialize,
    read_step_tables,
    drop_step_tables,
    step_scope,
)

# Prevents rounding error from clipping values in a near-constant series.
_CLIP_TOLERANCE = 1e-6


def sigma_clipped_summary(hourly: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each point's temperatures after removing outliers."""
    readings = hourly.select(*POINT, "temp_c").filter(
        is_finite("temp_c") & is_finite("lat") & is_finite("lon")
    )
    with step_scope(hourly.sparkSession) as keep_result:
        histogram = materialize(
            readings.groupBy(*POINT, "temp_c").agg(F.count("*").alias("copies"))
        )
        summaries = []
        while True:
            summaries.append(materialize(_summarise_histogram(histogram, sigmas)))
            unconverged = summaries[-1].filter(
                "greatest(max_temp - avg_temp, avg_temp - min_temp) > reach"
            )
            if unconverged.isEmpty():
                break
            inliers = histogram.join(unconverged, POINT).filter(
                "abs(temp_c - avg_temp) <= reach"
            )
            histogram, previous_histogram = (
                materialize(inliers.select(histogram.columns)),
                histogram,
            )
            drop_step_tables(previous_histogram)

        summaries_by_point = read_step_tables(summaries).groupBy(*POINT)
        final_summary = F.min(F.struct("kept", "avg_temp", "min_temp", "max_temp"))
        return keep_result(
            summaries_by_point.agg(
                final_summary["kept"].alias("kept"),
                (F.max("kept") - final_summary["kept"]).alias("removed"),
                (F.count("*") - 1).cast("int").alias("rounds"),
                *(
                    final_summary[name].alias(name)
                    for name in ("avg_temp", "min_temp", "max_temp")
                ),
            )
        )


def _summarise_histogram(histogram: DataFrame, sigmas: float) -> DataFrame:
    """Compute per-point statistics and ``reach``, the maximum distance from the mean allowed in the next iteration."""
    means = histogram.groupBy(*POINT).agg(
        F.expr("sum(temp_c * copies) / sum(copies) AS avg_temp")
    )
    stddev = F.expr("sqrt(sum(copies * pow(temp_c - avg_temp, 2)) / sum(copies))")
    return (
        histogram.join(means, POINT)
        .groupBy(*POINT, "avg_temp")
        .agg(
            F.sum("copies").alias("kept"),
            F.min("temp_c").alias("min_temp"),
            F.max("temp_c").alias("max_temp"),
            (stddev * sigmas + _CLIP_TOLERANCE).alias("reach"),
        )
    )
