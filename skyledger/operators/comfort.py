"""Thermal comfort metrics derived from temperature, humidity and wind speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import date_of
from skyledger.operators.hourly import HOUR_KEY, current_hours
from skyledger.operators.series import is_out_of_range
from skyledger.operators.skew import per_location
from skyledger.schemas import MEASURES

# Magnus formula constants for vapour pressure over water. Units: hPa, dimensionless and degrees Celsius.
_PRESSURE_AT_ZERO = 6.105
_SLOPE = 17.27
_OFFSET = 237.7


def vapour_pressure() -> Column:
    """Return the water vapour pressure in hPa."""
    saturation_pressure = _PRESSURE_AT_ZERO * F.exp(
        _SLOPE * F.col("temp_c") / (_OFFSET + F.col("temp_c"))
    )
    return saturation_pressure * F.col("rel_humidity_pct") / 100


def dew_point() -> Column:
    """Return the dew point in degrees Celsius, or null at zero humidity."""
    log_pressure_ratio = F.log(vapour_pressure() / _PRESSURE_AT_ZERO)
    return _OFFSET * log_pressure_ratio / (_SLOPE - log_pressure_ratio)


def apparent_temperature() -> Column:
    """Return the apparent temperature in the shade, following Steadman (1994)."""
    return F.col("temp_c") + 0.33 * vapour_pressure() - 0.7 * F.col("wind_speed_ms") - 4


@per_location
def comfort_days(
    hourly: DataFrame, hot_c: float = 32.0, cold_c: float = -13.0
) -> DataFrame:
    """Compute the apparent temperature range and the number of hot and cold readings per location and date.

    Corrections are applied first. Readings with a missing or out-of-range temperature, humidity or wind
    speed are dropped.
    """
    is_invalid = (
        is_out_of_range("temp_c")
        | is_out_of_range("rel_humidity_pct")
        | is_out_of_range("wind_speed_ms")
    )
    return (
        current_hours(hourly.select(*HOUR_KEY, *MEASURES, "load_ts_utc"))
        .filter(~is_invalid)
        .withColumn("felt", apparent_temperature())
        .groupBy("location_name", date_of("obs_ts_utc").alias("obs_date"))
        .agg(
            F.count("*").alias("readings"),
            F.min("felt").alias("felt_min"),
            F.max("felt").alias("felt_max"),
            F.max(dew_point()).alias("dew_point_max"),
            F.count_if(F.col("felt") >= hot_c).alias("hot_readings"),
            F.count_if(F.col("felt") <= cold_c).alias("cold_readings"),
        )
    )
