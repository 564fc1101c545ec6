"""Queries that set up the tables and run the daily job."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.errors import EmptyLoadError, UnsoundPayloadError, ValidationError
from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators.validation import count_table_rows
from skyledger.plans import setup
from skyledger.plans.daily_run import run_daily
from skyledger.plans.quarantine import summarize_quarantine
from skyledger.queries.common import RUN_TS, SEED_INPUTS, create_scratch_warehouse
from skyledger.sources.inputs import input_path
from skyledger.sources.landing import read_landed
from skyledger.sources.tables import (
    DAILY,
    DAILY_SUMMARY,
    FINAL,
    FORECAST,
    HISTORY,
    HOURLY,
    LOCATION_SUMMARY,
    RAW,
    TEMP_TRENDS,
)
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def setup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inputs against the declared schemas, recreate the tables over them and list their columns."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for table in (RAW, HOURLY, DAILY, FORECAST):
        setup.register_existing_table(
            warehouse, table, input_path(data_dir, SEED_INPUTS[table.name])
        )
    setup.create_tables(warehouse)
    return setup.list_columns(warehouse)


def _run_daily_in_scratch_warehouse(
    spark: SparkSession, data_dir: str, run_ts: datetime
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, FORECAST, HISTORY)
    run_daily(
        warehouse, read_landed(spark, input_path(data_dir, "landed_payloads")), run_ts
    )
    return warehouse


def daily_run(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run the full daily job on the landed responses and return the resulting trends mart."""
    return _run_daily_in_scratch_warehouse(spark, data_dir, run_ts).read(TEMP_TRENDS)


def daily_run_newest_payload(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run the daily job on the single latest payload and return its daily summary.

    If the run fails, the failure is logged and no rows are returned.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, FORECAST, HISTORY)
    _run_and_log_failure(
        warehouse,
        read_landed(spark, input_path(data_dir, "landed_payloads")),
        run_ts,
        "newest_payload",
    )
    return warehouse.read(DAILY_SUMMARY)


def daily_run_next_day(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run the daily job on the data available a day earlier, then on the rest, and return the history of both runs."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, FORECAST)
    first_run_ts = run_ts - timedelta(days=1)
    landed = read_landed(spark, input_path(data_dir, "landed_payloads"))
    fetched_before_first_run = F.col("fetched_ts_utc") < timestamp_ntz_literal(
        first_run_ts
    )
    warehouse.replace(
        FORECAST,
        warehouse.read(FORECAST).filter(
            F.col("load_ts_utc") < timestamp_ntz_literal(first_run_ts)
        ),
    )
    _run_and_log_failure(
        warehouse, landed.filter(fetched_before_first_run), first_run_ts
    )

    next_day_warehouse = warehouse.reopen()
    next_day_warehouse.adopt(FORECAST, input_path(data_dir, "forecasts"))
    _run_and_log_failure(
        next_day_warehouse, landed.filter(~fetched_before_first_run), run_ts
    )
    return next_day_warehouse.read(HISTORY)


def _run_and_log_failure(
    warehouse: Warehouse,
    landed: DataFrame,
    run_ts: datetime,
    hours: str = "each_location",
) -> None:
    try:
        run_daily(warehouse, landed, run_ts, hours=hours)
    except (EmptyLoadError, UnsoundPayloadError, ValidationError) as error:
        log.error("The run at %s failed: %s", run_ts, error)


def daily_run_rejects(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run the full daily job and count the rejected rows by quarantine table and reason."""
    return summarize_quarantine(
        _run_daily_in_scratch_warehouse(spark, data_dir, run_ts)
    ).drop("load_id")


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Stop the daily job after the hourly step, resume it from persisted state and count each table's rows.

    The completed job is then rerun, which is a no-op.
    """
    landed = read_landed(spark, input_path(data_dir, "landed_payloads"))
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, FORECAST, HISTORY)
    run_daily(warehouse, landed, run_ts, last_step="hourly")

    reopened_warehouse = warehouse.reopen()
    run_daily(reopened_warehouse, landed, run_ts)
    run_daily(reopened_warehouse, landed, run_ts)
    output_tables = [
        RAW,
        HOURLY,
        DAILY,
        FINAL,
        DAILY_SUMMARY,
        TEMP_TRENDS,
        LOCATION_SUMMARY,
    ]
    return count_table_rows(
        {table.name: reopened_warehouse.read(table) for table in output_tables}
    )
