"""Chart data for the dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import dashboards, marts
from skyledger.operators.records import filter_date_range
from skyledger.plans.dashboards import query_dashboard
from skyledger.plans.marts import rebuild_final, rebuild_marts
from skyledger.queries.common import (
    RUN_TS,
    read_staged_observations,
    read_staged_records,
    create_scratch_warehouse,
)
from skyledger.sources.inputs import read_input
from skyledger.sources.tables import FINAL, FORECAST, HOURLY

# Default date range for the dashboards.
START, END = date(2026, 3, 1), date(2026, 3, 28)


def staged_records_in_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 3, 9),
    end: date = date(2026, 3, 15),
) -> DataFrame:
    """Return the staged records in a date range, for drilling down from a chart."""
    return filter_date_range(read_staged_records(spark, data_dir), start, end)


def dashboard_trend_series(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Compute the daily mean temperature and its moving average across all points."""
    totals = marts.aggregate_records(
        filter_date_range(read_staged_records(spark, data_dir), None, end)
    )
    return dashboards.trend_series(marts.temp_trends(totals), start, end)


def dashboard_range_series(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Compute the minimum and maximum temperature and the observation count per date."""
    return dashboards.range_series(
        marts.aggregate_records(read_staged_records(spark, data_dir), ["event_date"]),
        start,
        end,
    )


def dashboard_summary_kpis(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Compute the summary KPIs: mean, minimum and maximum observed temperature."""
    return dashboards.summary_kpis(
        read_staged_observations(spark, data_dir), start, end
    )


def dashboards_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final table and the marts, then query them for each saved filter's time series and KPIs."""
    warehouse = create_scratch_warehouse(spark, data_dir, HOURLY, FORECAST)
    rebuild_final(warehouse, RUN_TS)
    rebuild_marts(warehouse, warehouse.read(FINAL))
    return query_dashboard(
        warehouse.reopen(), read_input(spark, data_dir, "dashboard_filters")
    )


def dashboard_filter_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary KPIs for each filter requested by dashboard users."""
    totals = marts.aggregate_records(read_staged_observations(spark, data_dir))
    return dashboards.compute_filter_kpis(
        read_input(spark, data_dir, "dashboard_filters"), totals
    )


def temp_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of observed and forecast temperatures for each point."""
    return dashboards.temp_distribution(read_staged_records(spark, data_dir))


def approx_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily temperature percentiles across all points."""
    return dashboards.temp_quantiles(read_staged_records(spark, data_dir))


def sampled_dashboard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 50 observations per point."""
    return dashboards.preview_sample(read_input(spark, data_dir, "hourly_obs"))


def dashboard_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperatures for map tiles of 1, 5 and 30 degrees."""
    return dashboards.build_temperature_map(
        marts.aggregate_records(read_staged_observations(spark, data_dir))
    )
