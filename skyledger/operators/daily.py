"""Hourly-to-daily rollups, plus upserts and reconciliation for the daily table."""

from __future__ import annotations

import zoneinfo
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import date_of, timestamp_ntz_literal
from skyledger.functions.values import first_match, nan_to_null, drop_missing
from skyledger.operators.hourly import HOUR_KEY, current_hours
from skyledger.operators.joins import lookup_join
from skyledger.operators.skew import per_location
from skyledger.schemas import POINT

DATE_KEY = ["location_name", "obs_date"]
# Hourly columns required for the daily aggregates.
READING_COLUMNS = [*HOUR_KEY, "temp_c", "wind_speed_ms", "precip_mm", "load_ts_utc"]


def _obs_date() -> Column:
    return date_of("obs_ts_utc").alias("obs_date")


def _aggregate_hours(hours: DataFrame, *keys: Column | str) -> DataFrame:
    return hours.groupBy(*keys).agg(
        F.count("*").alias("readings"),
        F.max("temp_c").alias("temp_max"),
        F.min("temp_c").alias("temp_min"),
        F.avg("temp_c").alias("temp_mean"),
        F.coalesce(F.sum("precip_mm"), F.lit(0.0)).alias("precip_total"),
        F.avg("wind_speed_ms").alias("wind_speed_avg"),
    )


def _to_daily_schema(days: DataFrame, run_ts: datetime) -> DataFrame:
    return days.withColumn("load_ts_utc", timestamp_ntz_literal(run_ts)).select(
        schemas.DAILY.names
    )


def daily_rollup(hourly: DataFrame, run_ts: datetime) -> DataFrame:
    """Aggregate all complete hourly rows into daily table rows, without deduplicating.

    Coordinates are part of the grouping key, so a location that moved during a day has two rows for that date.
    """
    complete_rows = drop_missing(hourly, *HOUR_KEY, *POINT)
    return _to_daily_schema(
        _aggregate_hours(complete_rows, "location_name", _obs_date(), *POINT), run_ts
    )


def current_readings(hourly: DataFrame) -> DataFrame:
    """Return corrected hourly rows with only the columns required for the daily aggregates."""
    return current_hours(hourly.select(READING_COLUMNS))


@per_location
def day_figures(hourly: DataFrame) -> DataFrame:
    """Aggregate and count corrected readings per location and date, ignoring coordinates."""
    return _aggregate_hours(current_readings(hourly), "location_name", _obs_date())


def build_corrected_daily(hourly: DataFrame, run_ts: datetime) -> DataFrame:
    """Build one daily table row per location and date from corrected hourly readings."""
    return _to_daily_schema(day_figures(hourly), run_ts)


def upsert_days(existing: DataFrame, days: DataFrame) -> DataFrame:
    """Upsert ``days``, replacing all rows with the same location and date, and record the outcome in ``action``."""
    existing_keys = existing.select(
        *DATE_KEY, F.lit("updated").alias("action")
    ).distinct()
    upserted = days.join(existing_keys, DATE_KEY, "left").fillna({"action": "inserted"})
    unchanged = lookup_join(nan_to_null(existing), days, DATE_KEY, "left_anti")
    return upserted.unionByName(unchanged.withColumn("action", F.lit("kept")))


@cache
def _iana_zones() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


def _is_valid_timezone(name: Column) -> Column:
    """Check for an IANA time zone name that Spark supports. Spark alone also accepts offsets and abbreviations."""
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), name
    ).isNotNull()
    return F.array_contains(F.split(F.lit(_iana_zones()), ","), name) & is_supported


@per_location
def local_days(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate readings by each site's local date, falling back to UTC if its time zone is missing or invalid."""
    zones = sites.filter(_is_valid_timezone(F.col("tz_name"))).select(
        "location_name", "tz_name"
    )
    readings = current_readings(hourly).join(zones, "location_name", "left")
    zone = F.coalesce("tz_name", F.lit("UTC"))
    local_date = date_of(F.convert_timezone(F.lit("UTC"), zone, "obs_ts_utc"))
    return _aggregate_hours(
        readings,
        "location_name",
        local_date.alias("local_date"),
        zone.alias("zone_used"),
    )


def reconcile(
    daily: DataFrame, hourly: DataFrame, tolerance: float = 1.0001
) -> DataFrame:
    """Compare daily and hourly temperatures per location on the dates present in both tables."""
    daily = drop_missing(daily, *DATE_KEY)
    hourly = drop_missing(hourly, *HOUR_KEY).select(
        "location_name", _obs_date(), "temp_c"
    )
    # At most one row per calendar date, so it is safe to broadcast.
    shared_dates = F.broadcast(
        daily.select("obs_date")
        .distinct()
        .join(hourly.select("obs_date").distinct(), "obs_date")
    )
    combined = daily.withColumn("from_daily", F.lit(True)).unionByName(
        hourly, allowMissingColumns=True
    )

    agg_funcs = {"max": F.max, "min": F.min, "mean": F.avg}
    comparison = (
        combined.join(shared_dates, "obs_date", "left_semi")
        .groupBy(*DATE_KEY)
        .agg(
            F.count("from_daily").alias("daily_rows"),
            F.count_if(F.col("from_daily").isNull()).alias("hourly_rows"),
            *[
                agg_func(f"temp_{name}").alias(f"daily_{name}")
                for name, agg_func in agg_funcs.items()
            ],
            *[
                agg_func("temp_c").alias(f"hourly_{name}")
                for name, agg_func in agg_funcs.items()
            ],
        )
        .withColumns(
            {
                f"{name}_diff": F.expr(f"daily_{name} - hourly_{name}")
                for name in agg_funcs
            }
        )
    )

    def has_mismatch(name: str) -> Column:
        null_mismatch = (
            F.col(f"daily_{name}").isNull() != F.col(f"hourly_{name}").isNull()
        )
        return null_mismatch | (F.abs(f"{name}_diff") > tolerance)

    status_conditions = {
        "daily_missing": F.col("daily_rows") == 0,
        "hourly_missing": F.col("hourly_rows") == 0,
        "daily_repeated": F.col("daily_rows") > 1,
        "differs": has_mismatch("max") | has_mismatch("min") | has_mismatch("mean"),
    }
    return comparison.select(
        *DATE_KEY,
        "daily_rows",
        "hourly_rows",
        *[f"{name}_diff" for name in agg_funcs],
        first_match(status_conditions, "agrees").alias("status"),
    )
