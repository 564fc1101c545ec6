"""Climate statistics over each location's daily history.

The input is first deduplicated to the latest row per location and date, so a window partitioned by
location holds at most one row per calendar day.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import date_of
from skyledger.functions.values import drop_missing
from skyledger.operators.daily import DATE_KEY
from skyledger.operators.hourly import HOUR_KEY
from skyledger.operators.ranking import get_latest_value
from skyledger.operators.skew import per_location

_NEGLIGIBLE_WEIGHT = 1e-100


def observed_daily_means(hourly: DataFrame) -> DataFrame:
    """Compute ``temp_mean`` for each location and ``obs_date`` with a temperature, without deduplicating."""
    return (
        drop_missing(hourly, *HOUR_KEY, "temp_c")
        .groupBy("location_name", date_of("obs_ts_utc").alias("obs_date"))
        .agg(F.avg("temp_c").alias("temp_mean"))
    )


@per_location
def monthly_normals(daily: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute the mean and standard deviation of daily means per location and calendar ``month``.

    Both are null if there are fewer than ``min_days`` days of data.
    """
    has_variance = F.min("temp_mean") < F.max("temp_mean")
    has_enough_days = F.count("*") >= min_days
    return (
        get_latest_value(daily, DATE_KEY, "temp_mean")
        .groupBy("location_name", F.month("obs_date").alias("month"))
        .agg(
            F.count("*").alias("normal_days"),
            F.when(has_enough_days, F.avg("temp_mean")).alias("normal_temp"),
            F.when(has_enough_days & has_variance, F.stddev_samp("temp_mean")).alias(
                "deviation"
            ),
        )
    )


def compute_anomalies(
    daily: DataFrame, hourly: DataFrame, normals_before: date, min_days: int = 20
) -> DataFrame:
    """Compare recent daily means with each location's normal for the calendar month."""
    normals = monthly_normals(
        daily.filter(F.col("obs_date") < normals_before), min_days
    )
    return (
        observed_daily_means(hourly)
        .withColumn("month", F.month("obs_date"))
        .join(normals, ["location_name", "month"], "left")
        .selectExpr(
            *DATE_KEY,
            "temp_mean",
            "coalesce(normal_days, 0) AS normal_days",
            "normal_temp",
            "temp_mean - normal_temp AS anomaly",
            "try_divide(temp_mean - normal_temp, deviation) AS z_score",
        )
    )


@per_location
def warm_spells(daily: DataFrame, percentile: int = 90, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive dates whose maximum temperature exceeds the location's percentile threshold."""
    location_window = Window.partitionBy("location_name")
    threshold_rank = F.ceil(F.count("*").over(location_window) * percentile / 100)
    is_threshold_row = (
        F.row_number().over(location_window.orderBy("temp_max")) == threshold_rank
    )
    hot_days = (
        get_latest_value(daily, DATE_KEY, "temp_max")
        .withColumn("threshold", F.when(is_threshold_row, F.col("temp_max")))
        .withColumn("threshold", F.max("threshold").over(location_window))
        .filter("temp_max > threshold")
    )
    return (
        hot_days.withColumn(
            "spell",
            F.unix_date("obs_date")
            - F.row_number().over(location_window.orderBy("obs_date")),
        )
        .groupBy("location_name", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("temp_max").alias("peak_temp"),
            F.max("threshold").alias("threshold"),
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


@per_location
def degree_days(daily: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute monthly heating and cooling degree days per location, with year-to-date totals and prior-year heating."""
    temp_diff = F.col("temp_mean") - base_c
    monthly_totals = (
        get_latest_value(daily, DATE_KEY, "temp_mean")
        .groupBy("location_name", F.trunc("obs_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            F.sum(F.greatest(F.lit(0.0), -temp_diff)).alias("heating"),
            F.sum(F.greatest(F.lit(0.0), temp_diff)).alias("cooling"),
        )
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("location_name").orderBy(month_index).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("location_name", F.year("month_start")).orderBy(
        "month_start"
    )
    # Apply the window with the coarser partitioning first so the year-to-date window reuses its shuffle.
    return monthly_totals.withColumn(
        "heating_year_before", F.max("heating").over(prior_year_window)
    ).select(
        *monthly_totals.columns,
        F.sum("heating").over(ytd_window).alias("heating_ytd"),
        F.sum("cooling").over(ytd_window).alias("cooling_ytd"),
        "heating_year_before",
    )


@per_location
def smoothed_temps(daily: DataFrame, daily_decay: float = 0.75) -> DataFrame:
    """Apply exponential smoothing with a decay factor of ``daily_decay`` per day, including across gaps.

    The recurrence unrolls to a running sum of terms that decay with age. Scaling them to a common date
    turns this into a window sum. The scaling would overflow on a long series, so it is reset in each
    fixed-length ``era``. An era is long enough for its carryover to decay far below rounding error.
    """
    if not 0 < daily_decay < 1:
        raise ValueError("daily_decay must lie strictly between 0 and 1.")
    era_days = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, daily_decay))
    decay, day = F.lit(daily_decay), F.col("day")
    location_window = Window.partitionBy("location_name").orderBy("day")
    era_window = Window.partitionBy("location_name", "era").orderBy("day")
    preceding_window = location_window.rowsBetween(Window.unboundedPreceding, -1)

    weight = 1 - F.coalesce(
        F.pow(decay, day - F.lag("day").over(location_window)), F.lit(0.0)
    )
    scale = F.pow(decay, day - F.col("era") * era_days)
    era_end = F.when(F.col("ends_era"), F.struct("day", "own_part"))
    carryover = F.col("heritage.own_part") * F.pow(decay, day - F.col("heritage.day"))
    return (
        get_latest_value(daily, DATE_KEY, "temp_mean")
        .withColumn("day", F.unix_date("obs_date"))
        .withColumn("era", F.floor(day / era_days))
        .withColumns(
            {
                "term": weight * F.col("temp_mean"),
                "ends_era": F.lead("era").over(location_window) != F.col("era"),
            }
        )
        .withColumn("own_part", F.sum(F.col("term") / scale).over(era_window) * scale)
        .withColumn(
            "heritage", F.last(era_end, ignorenulls=True).over(preceding_window)
        )
        .select(
            *DATE_KEY,
            "temp_mean",
            (F.col("own_part") + F.coalesce(carryover, F.lit(0.0))).alias(
                "smoothed_temp"
            ),
        )
    )
