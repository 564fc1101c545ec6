"""Climate statistics over the long-term daily history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, extremes, network_index, similarity
from skyledger.sources.inputs import read_input, read_inputs


def temp_anomaly_vs_normal(
    spark: SparkSession, data_dir: str, normals_before: date = date(2026, 1, 1)
) -> DataFrame:
    """Compare recent daily temperatures with each location's climate normal for the time of year."""
    return climate.compute_anomalies(
        *read_inputs(spark, data_dir, "daily_archive", "hourly_obs"), normals_before
    )


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive unusually hot days for each location."""
    return climate.warm_spells(read_input(spark, data_dir, "daily_archive"))


def degree_days(spark: SparkSession, data_dir: str, base_c: float = 18.0) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days."""
    return climate.degree_days(read_input(spark, data_dir, "daily_archive"), base_c)


def daily_extremes_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest, coldest and wettest locations for each day."""
    return extremes.rank_daily_extremes(read_input(spark, data_dir, "daily_archive"))


def smoothed_daily_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each location's full daily temperature history."""
    return climate.smoothed_temps(read_input(spark, data_dir, "daily_archive"))


def network_temp_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily temperature index that stays continuous when locations join or leave the network."""
    return network_index.compute_temp_index(read_input(spark, data_dir, "hourly_obs"))


def similar_climate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbours by annual temperature profile."""
    return similarity.find_nearest_profiles(
        similarity.build_monthly_profiles(read_input(spark, data_dir, "daily_archive"))
    )


def broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that broke a location's heat, cold or rainfall record for the calendar month."""
    return extremes.broken_records(read_input(spark, data_dir, "daily_archive"))


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frost days, summer days, the longest dry spell and other standard indices per location and year."""
    return extremes.yearly_indices(read_input(spark, data_dir, "daily_archive"))
