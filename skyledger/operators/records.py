"""Union observations and forecasts into a single table of records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import date_of, timestamp_ntz_literal
from skyledger.functions.values import all_not_null, first_match, nan_to_null
from skyledger.schemas import POINT

OBSERVED = "OBS"
FORECAST = "FCST"

_EVENT_KEY = ["event_ts_utc", *POINT]


def to_observation_records(hourly_df: DataFrame) -> DataFrame:
    """Convert hourly rows to observation records."""
    return nan_to_null(hourly_df).select(
        F.col("obs_ts_utc").alias("event_ts_utc"),
        *POINT,
        "temp_c",
        F.lit(None).cast("double").alias("pred_temp_c"),
        F.lit(OBSERVED).alias("record_type"),
        "load_ts_utc",
    )


def union_records(hourly_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Union observations and forecasts, preserving each record's load and issue timestamps."""
    forecast_records_df = nan_to_null(forecasts_df).select(
        F.col("forecast_ts_utc").alias("event_ts_utc"),
        *POINT,
        "pred_temp_c",
        F.lit(FORECAST).alias("record_type"),
        "load_ts_utc",
        "issued_ts_utc",
    )
    return to_observation_records(hourly_df).unionByName(
        forecast_records_df, allowMissingColumns=True
    )


def with_load_timestamp(records_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Set ``load_ts_utc`` to ``run_ts`` and select the final table's columns."""
    return records_df.withColumn("load_ts_utc", timestamp_ntz_literal(run_ts)).select(
        schemas.FINAL.names
    )


def has_event_key() -> Column:
    """Check whether a record has an event timestamp and both coordinates."""
    return all_not_null(*_EVENT_KEY)


def placed(records_df: DataFrame) -> DataFrame:
    """Return the records that have an event timestamp and both coordinates."""
    return records_df.filter(has_event_key())


def get_incomplete_records(records_df: DataFrame) -> DataFrame:
    """Return the records missing an event timestamp or a coordinate, with the rejection ``reason``."""
    reason = first_match({"no_time": F.col("event_ts_utc").isNull()}, "no_coordinates")
    return records_df.filter(~has_event_key()).select(
        *schemas.FINAL.names, reason.alias("reason")
    )


def build_staging_model(records_df: DataFrame) -> DataFrame:
    """Build the staging model from the final table's columns plus ``event_date``, without filtering rows."""
    timestamp_col, *other_cols = schemas.FINAL.names
    return records_df.select(
        timestamp_col, date_of(timestamp_col).alias("event_date"), *other_cols
    )


def filter_date_range(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Keep rows whose ``event_date`` is in the inclusive range. A bound of None leaves that side unbounded."""
    df = df.filter(F.col("event_date").isNotNull())
    if start:
        df = df.filter(F.col("event_date") >= start)
    if end:
        df = df.filter(F.col("event_date") <= end)
    return df
