"""Queries that replay input tables through the streaming jobs in batches, stopping the stream after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.common import create_scratch_warehouse
from skyledger.session import new_shared_path
from skyledger.sources.folders import Folder
from skyledger.sources.tables import FORECAST, HOURLY, RAW, TEMP_TRENDS, Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import forecasts, observations, payloads
from skyledger.streaming.catalog import Job
from skyledger.streaming.replay import replay


def _replay_stream(
    spark: SparkSession, data_dir: str, job: Job, *starting_tables: Table
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, *starting_tables)
    source_dir = Folder(spark, new_shared_path(spark, "inbox"))
    try:
        replay(job, warehouse, data_dir, source_dir.root)
    finally:
        source_dir.remove()
    return warehouse


def stream_ingest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of landed responses into the raw table and return the table."""
    return _replay_stream(spark, data_dir, payloads.merge_responses, RAW).read(RAW)


def stream_hourly_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values per location and hour from a stream of raw payloads."""
    warehouse = _replay_stream(spark, data_dir, payloads.unpack_payloads)
    return warehouse.read(HOURLY).withColumnRenamed("load_ts_utc", "ingest_ts_utc")


def stream_ingest_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for locations with an ingest gap of more than 26 hours."""
    return _replay_stream(spark, data_dir, payloads.alert_silences).read(
        payloads.INGEST_GAPS
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table, updated incrementally from a stream of hourly rows and late-arriving corrections."""
    return _replay_stream(spark, data_dir, observations.roll_up_days).read(
        observations.LIVE_DAILY
    )


def stream_temp_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends mart, updated incrementally from the observation and forecast streams."""
    return _replay_stream(spark, data_dir, observations.update_trends).read(TEMP_TRENDS)


def stream_sliding_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's mean, minimum and maximum temperature over sliding 24-hour windows."""
    return _replay_stream(spark, data_dir, observations.publish_sliding_kpis).read(
        observations.SLIDING_KPIS
    )


def stream_observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of observed temperatures from the stream of loads."""
    return _replay_stream(spark, data_dir, observations.track_observations).read(
        observations.OBSERVATION_HISTORY
    )


def stream_forecast_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid forecasts into the forecast table and return it, with one row per issued forecast."""
    return _replay_stream(spark, data_dir, forecasts.take_in_forecasts).read(FORECAST)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short-range forecast errors, computed as soon as both the forecast and the observation have arrived."""
    return _replay_stream(spark, data_dir, forecasts.score_forecasts).read(
        forecasts.FORECAST_ERRORS
    )
