"""Maintain and query the hourly and daily observation tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import EmptyLoadError
from skyledger.functions.values import nan_to_null
from skyledger.operators import clipping, comfort, daily, series, stations
from skyledger.plans import transform
from skyledger.plans.quarantine import make_run_id
from skyledger.queries.common import RUN_TS, create_scratch_warehouse
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.tables import DAILY, HOURLY, RAW

log = logging.getLogger(__name__)


def daily_rollup(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Roll all hourly observations up into the daily table and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, HOURLY)
    try:
        transform.refresh_daily(warehouse, run_ts)
    except EmptyLoadError as error:
        log.error("Load failed: %s", error)
    return warehouse.read(DAILY)


def hourly_upsert_from_raw(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Backfill the hourly table from all stored payloads and return it with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, HOURLY)
    transform.backfill_hourly(warehouse, make_run_id(run_ts))
    return nan_to_null(warehouse.read_with_actions(HOURLY))


def daily_archive_upsert(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Upsert rollups of the corrected hourly data into the daily archive and return it with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir, HOURLY, DAILY)
    transform.extend_daily(warehouse, run_ts)
    return nan_to_null(warehouse.read_with_actions(DAILY))


def reconcile_daily_with_hourly(
    spark: SparkSession, data_dir: str, allowance: float = 1.0001
) -> DataFrame:
    """Reconcile the daily and hourly tables, flagging missing days and differences above ``allowance`` degrees."""
    return daily.reconcile(
        *read_inputs(spark, data_dir, "daily_archive", "hourly_obs"), allowance
    )


def local_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly observations by each site's local calendar day."""
    return daily.local_days(*read_inputs(spark, data_dir, "hourly_obs", "sites"))


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps to backfill in each location's hourly temperature series."""
    return series.find_gaps(read_input(spark, data_dir, "hourly_obs"))


def hourly_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's temperatures to a complete hourly grid and interpolate short gaps."""
    return series.fill_gaps(read_input(spark, data_dir, "hourly_obs"))


def hourly_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range values, temperature spikes and stuck sensors."""
    return series.compute_quality_flags(read_input(spark, data_dir, "hourly_obs"))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hours with precipitation into rain events and return each event's total and peak."""
    return series.rain_events(read_input(spark, data_dir, "hourly_obs"))


def clipped_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperatures per point, using sigma clipping to exclude sensor spikes."""
    return clipping.sigma_clipped_summary(read_input(spark, data_dir, "hourly_obs"))


def felt_temperature_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily apparent temperature and dew point statistics per location, accounting for humidity and wind."""
    return comfort.comfort_days(read_input(spark, data_dir, "hourly_obs"))


def location_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's coordinate history, to explain series that the marts split across points."""
    return stations.positions(read_input(spark, data_dir, "hourly_obs"))


def clock_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's clock offset to detect local timestamps stored without conversion to UTC."""
    return stations.estimate_clock_offsets(read_input(spark, data_dir, "hourly_obs"))


def observation_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load delays for each observation date and its cumulative completeness after each day."""
    return stations.compute_load_delays(read_input(spark, data_dir, "hourly_obs"))
