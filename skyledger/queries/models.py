"""Model training jobs. Each persists its fitted parameters and returns the scored rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import (
    blend,
    climate_groups,
    correction,
    homogenize,
    intervals,
    next_day,
    rain,
    seasonal_curve,
    sensor_anomalies,
)
from skyledger.queries.common import RUN_TS, create_scratch_warehouse
from skyledger.sources.inputs import read_input, read_inputs

# Train/test split: forecast error models train on target times before this cutoff and are evaluated on later data.
FORECAST_CUTOFF = datetime(2026, 3, 17)


def learn_forecast_correction(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return test-period forecasts, bias-corrected using each model's errors before ``cutoff``."""
    forecasts, hourly = read_inputs(spark, data_dir, "forecasts", "hourly_obs")
    return correction.train(
        create_scratch_warehouse(spark, data_dir), forecasts, hourly, cutoff
    )


def learn_forecast_intervals(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return test-period forecasts with 80% prediction intervals."""
    forecasts, hourly = read_inputs(spark, data_dir, "forecasts", "hourly_obs")
    return intervals.train(
        create_scratch_warehouse(spark, data_dir), forecasts, hourly, cutoff
    )


def learn_model_blend(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return the blended forecast and unweighted ensemble mean per point and target time in the test period."""
    forecasts, hourly = read_inputs(spark, data_dir, "forecasts", "hourly_obs")
    return blend.train(
        create_scratch_warehouse(spark, data_dir), forecasts, hourly, cutoff
    )


def learn_next_day_temps(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 24),
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Generate in-house hourly forecasts for each midnight from ``cutoff`` on and add them to the forecast table."""
    return next_day.train(
        create_scratch_warehouse(spark, data_dir),
        read_input(spark, data_dir, "hourly_obs"),
        cutoff,
        run_ts,
    )


def learn_rain_probability(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Return the day-ahead rain probability and observed outcome for each date from ``cutoff`` on."""
    return rain.train(
        create_scratch_warehouse(spark, data_dir),
        read_input(spark, data_dir, "daily_archive"),
        cutoff,
    )


def learn_climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's climate features and cluster assignment, using at most six clusters."""
    return climate_groups.train(
        create_scratch_warehouse(spark, data_dir),
        read_input(spark, data_dir, "daily_archive"),
    )


def learn_seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's annual temperature cycle and linear trend."""
    return seasonal_curve.train(
        create_scratch_warehouse(spark, data_dir),
        read_input(spark, data_dir, "daily_archive"),
    )


def learn_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly observations that are anomalous for their location, most anomalous first."""
    return sensor_anomalies.train(
        create_scratch_warehouse(spark, data_dir),
        read_input(spark, data_dir, "hourly_obs"),
    )


def homogenize_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean temperatures adjusted for level shifts detected by comparison with neighbouring sites."""
    return homogenize.train(
        create_scratch_warehouse(spark, data_dir),
        *read_inputs(spark, data_dir, "daily_archive", "sites"),
    )
