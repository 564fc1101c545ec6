"""Spatial queries on neighbouring points and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import places
from skyledger.queries.common import read_records
from skyledger.sources.inputs import read_input, read_inputs


def forecast_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each forecast point to its nearest site within 25 km."""
    return places.match_forecast_points(
        *read_inputs(spark, data_dir, "forecasts", "sites")
    )


def neighbour_temp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each point's daily mean temperature with its neighbours within 30 km to detect faulty points."""
    return places.compare_with_neighbours(read_input(spark, data_dir, "hourly_obs"))


def merge_nearby_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points into places: connected components whose edges link points at most 1 km apart."""
    return places.cluster_points(read_records(spark, data_dir))


def fill_days_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily mean temperatures by propagating values from neighbouring sites that reported."""
    return places.fill_from_neighbours(
        *read_inputs(spark, data_dir, "sites", "hourly_obs")
    )
