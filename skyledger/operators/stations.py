"""Station reporting diagnostics: position changes, clock offsets and load delays."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km, has_valid_coordinates
from skyledger.functions.times import date_of
from skyledger.functions.values import drop_missing
from skyledger.operators.daily import DATE_KEY
from skyledger.operators.hourly import HOUR_KEY
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.operators.series import is_out_of_range
from skyledger.schemas import POINT

# Approximate hour of the daily temperature peak over land, in local solar time.
WARMEST_SOLAR_HOUR = 15.0


def positions(hourly: DataFrame) -> DataFrame:
    """Return the periods in which each location reported from one point, with the distance from the previous point.

    The marts are keyed by point, so each move splits a location's series in them. Each date is assigned to the
    point with the most rows on that date.
    """
    daily_counts = (
        drop_missing(hourly.filter(has_valid_coordinates()), *HOUR_KEY)
        .groupBy("location_name", date_of("obs_ts_utc").alias("obs_date"), *POINT)
        .count()
    )
    window = Window.partitionBy("location_name").orderBy("obs_date")
    return (
        get_top_row_per_group(daily_counts, DATE_KEY, ["count", *POINT])
        .withColumn("before", F.lag(F.struct(*POINT)).over(window))
        .withColumn(
            "moved_km",
            F.when(F.col("before") != F.struct(*POINT), distance_km("before")),
        )
        .withColumn("moves", F.count("moved_km").over(window))
        .groupBy("location_name", "moves", *POINT)
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").alias("days"),
            F.max("moved_km").alias("moved_km"),
        )
        .drop("moves")
    )


def estimate_clock_offsets(hourly: DataFrame, min_swing_c: float = 0.1) -> DataFrame:
    """Estimate how many hours each location's timestamps are ahead of UTC from its daily temperature peak.

    Payload timestamps are stored as received, so local times can be mislabeled as UTC. A sine wave is fitted to the
    mean temperature by hour of day, and its peak is compared with solar time at that longitude. If the daily
    swing is below ``min_swing_c``, there is no meaningful peak and the offset is null.
    """
    angle = F.col("hour") * math.tau / 24
    coefficients = (
        drop_missing(
            hourly.filter(has_valid_coordinates() & ~is_out_of_range("temp_c")),
            *HOUR_KEY,
        )
        .groupBy("location_name", *POINT, F.hour("obs_ts_utc").alias("hour"))
        .agg(F.avg("temp_c").alias("mean"))
        .groupBy("location_name", *POINT)
        .agg(
            F.count("*").alias("hours"),
            F.avg(2 * F.col("mean") * F.sin(angle)).alias("sine"),
            F.avg(2 * F.col("mean") * F.cos(angle)).alias("cosine"),
        )
        .filter("hours = 24")
    )
    swing = 2 * F.hypot("sine", "cosine")
    peak_solar_hour = F.atan2("sine", "cosine") * 24 / math.tau + F.col("lon") / 15
    offset = F.pmod(peak_solar_hour - WARMEST_SOLAR_HOUR + 12, 24) - 12
    return coefficients.select(
        "location_name",
        *POINT,
        swing.alias("daily_swing"),
        F.when(swing >= min_swing_c, offset).alias("offset_hours"),
    )


def compute_load_delays(hourly: DataFrame) -> DataFrame:
    """Count each date's observations by days until first load, with the cumulative fraction loaded.

    This shows how long to wait for late-arriving data before treating a day's figures as final.
    """
    arrivals = (
        drop_missing(hourly, *HOUR_KEY)
        .groupBy(*HOUR_KEY)
        .agg(F.min("load_ts_utc").alias("arrived"))
    )
    days_late = F.datediff(date_of("arrived"), date_of("obs_ts_utc"))
    cumulative_window = Window.partitionBy("obs_date").orderBy("days_late")
    date_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        arrivals.groupBy(
            date_of("obs_ts_utc").alias("obs_date"), days_late.alias("days_late")
        )
        .agg(F.count("*").alias("observations"))
        .withColumn(
            "complete_share",
            F.sum("observations").over(cumulative_window)
            / F.sum("observations").over(date_window),
        )
    )
