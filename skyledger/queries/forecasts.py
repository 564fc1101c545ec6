"""Forecast consensus and verification queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import forecasts, verification
from skyledger.sources.inputs import read_input, read_inputs


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest forecast per point and target time, with the change since the previous issue."""
    return forecasts.latest_forecasts(read_input(spark, data_dir, "forecasts"))


def day_ahead_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multi-model consensus and spread, using only forecasts available a day before the target time."""
    return forecasts.day_ahead_consensus(read_input(spark, data_dir, "forecasts"))


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and error of each model version by lead time in days."""
    return verification.compute_accuracy_by_lead(
        *read_inputs(spark, data_dir, "forecasts", "hourly_obs")
    )


def forecast_skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model against a persistence baseline: the last temperature observed before the issue time."""
    return verification.compute_skill_vs_persistence(
        *read_inputs(spark, data_dir, "forecasts", "hourly_obs")
    )


def best_model_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the lowest short-range error at each point."""
    return verification.best_model_per_point(
        *read_inputs(spark, data_dir, "forecasts", "hourly_obs")
    )


def approx_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of points and point-hours each model covers per day, week and month."""
    return forecasts.estimate_coverage(read_input(spark, data_dir, "forecasts"))


def frost_forecast_scores(
    spark: SparkSession, data_dir: str, below_c: float = 0.0
) -> DataFrame:
    """Count each model's frost forecast hits, misses and false alarms by lead time in days."""
    return verification.compute_frost_scores(
        *read_inputs(spark, data_dir, "forecasts", "hourly_obs"), below_c
    )


def consensus_error_by_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-ahead consensus error by spread, to show whether it grows when the models disagree."""
    return verification.compute_error_by_spread(
        *read_inputs(spark, data_dir, "forecasts", "hourly_obs")
    )


def nearest_site_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error against the nearest site's observations, so gridded forecasts are also scored."""
    return verification.compute_accuracy_at_nearest_site(
        *read_inputs(spark, data_dir, "forecasts", "hourly_obs", "sites")
    )
