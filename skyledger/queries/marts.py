"""Build and validate the final table and the marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators import marts, records, validation
from skyledger.plans.incremental import merge_delivery
from skyledger.plans.marts import (
    MARTS,
    rebuild_final,
    rebuild_marts,
    dry_run_not_null_checks,
)
from skyledger.queries.common import (
    RUN_TS,
    compute_daily_totals,
    read_records,
    read_staged_observations,
    read_staged_records,
    create_scratch_warehouse,
)
from skyledger.schemas import POINT
from skyledger.sources.inputs import read_inputs
from skyledger.sources.tables import (
    DAILY_SUMMARY,
    FINAL,
    FORECAST,
    HOURLY,
    LOCATION_SUMMARY,
    TEMP_TRENDS,
)


def build_final_table(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Union observations and forecasts into the final table and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, HOURLY, FORECAST)
    rebuild_final(warehouse, run_ts)
    return warehouse.read(FINAL)


def validate_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five load checks. Use ``validation.enforce_checks`` to raise an error naming the failing table."""
    input_dfs = read_inputs(
        spark, data_dir, "raw_payloads", "hourly_obs", "daily_archive"
    )
    return validation.build_load_report(*input_dfs, read_records(spark, data_dir))


def build_marts(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Publish the staging view, write the three marts, and return an overview of their metrics per point."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rebuild_marts(
        warehouse, records.with_load_timestamp(read_records(spark, data_dir), run_ts)
    )
    return marts.build_mart_overview(*[warehouse.read(table) for table, _ in MARTS])


def models_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 13 not-null checks on staging and the marts. Use ``validation.enforce_checks`` to raise on failure."""
    return dry_run_not_null_checks(read_staged_records(spark, data_dir))


def daily_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of temperatures and record counts per date and point."""
    return create_scratch_warehouse(spark, data_dir).replace(
        DAILY_SUMMARY, marts.daily_summary(compute_daily_totals(spark, data_dir))
    )


def daily_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean actual and forecast temperatures and their difference per date and point, without writing a mart."""
    return marts.compute_daily_means(compute_daily_totals(spark, data_dir))


def temp_trends_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of daily means, forecast error and seven-row moving average."""
    return create_scratch_warehouse(spark, data_dir).replace(
        TEMP_TRENDS, marts.temp_trends(compute_daily_totals(spark, data_dir))
    )


def location_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of all-time temperatures and record counts per point."""
    totals = marts.aggregate_records(read_staged_records(spark, data_dir), POINT)
    return create_scratch_warehouse(spark, data_dir).replace(
        LOCATION_SUMMARY, marts.location_summary(totals)
    )


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, first_build: datetime = datetime(2026, 3, 28)
) -> DataFrame:
    """Build the daily summary as of ``first_build``, merge the remaining records, and return it with merge actions."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    all_records = read_records(spark, data_dir)
    in_initial_load = (
        F.col("load_ts_utc") < timestamp_ntz_literal(first_build)
    ).eqNullSafe(True)
    merge_delivery(
        warehouse, all_records.filter(in_initial_load), f"loaded before {first_build}"
    )
    merge_delivery(
        warehouse, all_records.filter(~in_initial_load), f"loaded from {first_build} on"
    )
    return warehouse.read_with_actions(DAILY_SUMMARY)


def calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages of observed temperature over 7 and 30 calendar days, including rows for missing days."""
    return marts.calendar_trends(
        marts.aggregate_records(read_staged_observations(spark, data_dir))
    )


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly summaries per point and across all points."""
    return marts.period_summary(compute_daily_totals(spark, data_dir))
