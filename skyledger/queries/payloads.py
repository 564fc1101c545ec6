"""Queries that ingest, validate and flatten the provider's payloads."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import EmptyLoadError, UnsoundPayloadError
from skyledger.functions.times import DAY
from skyledger.operators import payloads, raw
from skyledger.operators.ingest import validate_responses, deduplicate_responses
from skyledger.plans import ingest, transform
from skyledger.plans.quarantine import make_run_id
from skyledger.queries.common import RUN_TS, create_scratch_warehouse
from skyledger.session import spread
from skyledger.sources.inputs import input_path, read_input, read_inputs
from skyledger.sources.landing import read_landed
from skyledger.sources.tables import DAILY, FORECAST, HOURLY, RAW

log = logging.getLogger(__name__)


def _read_raw_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "raw_payloads"))


def stage_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest and return the rows it would stage, each with its source file ID."""
    staged_df = deduplicate_responses(
        validate_responses(read_landed(spark, input_path(data_dir, "landed_payloads")))
    )
    return staged_df.select(
        "file_id", "ingest_ts_utc", "location_name", "lat", "lon", "response_json"
    )


def ingest_landed_payloads(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Upsert the landed responses into the raw table and return it with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    ingest.ingest_responses(
        warehouse,
        read_landed(spark, input_path(data_dir, "landed_payloads")),
        make_run_id(run_ts),
    )
    return warehouse.read_with_actions(RAW)


def newest_raw_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row per location, which is the input to the next transform."""
    return raw.get_latest_payload_per_location(
        read_input(spark, data_dir, "raw_payloads")
    ).select(RAW.schema.names)


def transform_newest_payload(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Load the hourly and daily tables from the single latest payload and return the hourly rows.

    If the payload is missing or invalid, the failure is logged and no rows are returned.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    try:
        transform.unpack_newest_payload(warehouse, run_ts)
        transform.refresh_daily(warehouse, run_ts)
    except (EmptyLoadError, UnsoundPayloadError) as error:
        log.error("Load failed: %s", error)
    return warehouse.read(HOURLY)


def transform_each_location(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Load the hourly and daily tables from each location's latest payload and return the daily rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    try:
        transform.unpack_each_location(warehouse, run_ts)
        transform.refresh_daily(warehouse, run_ts)
    except EmptyLoadError as error:
        log.error("Load failed: %s", error)
    return warehouse.read(DAILY)


def check_payloads(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Validate the structure of every raw payload, quarantine invalid ones and return the validation results."""
    return transform.check_raw(
        create_scratch_warehouse(spark, data_dir, RAW), make_run_id(run_ts)
    )


def flatten_all_payloads(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Flatten the raw table into hourly rows, keeping every version. Invalid payloads are quarantined."""
    return transform.flatten_raw(
        create_scratch_warehouse(spark, data_dir, RAW), make_run_id(run_ts)
    )


def convert_to_utc_and_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the hourly rows of all valid payloads to UTC, Celsius, metres per second and millimetres."""
    return payloads.normalize_payload_hours(
        payloads.parse_payloads(_read_raw_for_parsing(spark, data_dir))
    )


def payload_hours_as_forecasts(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Store hourly rows timestamped after their fetch time as forecasts and return them."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    transform.add_provider_forecasts(warehouse, run_ts)
    return warehouse.read(FORECAST)


def payload_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose temperature the provider revised between fetches, with the size of the change."""
    return payloads.find_temperature_revisions(_read_raw_for_parsing(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types that the provider sent on each day."""
    return payloads.detect_schema_drift(_read_raw_for_parsing(spark, data_dir))


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys in the raw table."""
    return raw.find_duplicate_keys(read_input(spark, data_dir, "raw_payloads"))


def raw_drop_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate payloads written by reruns and report the bytes saved per duplicate group."""
    return ingest.drop_reruns(create_scratch_warehouse(spark, data_dir, RAW))


def ingest_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = RUN_TS - DAY
) -> DataFrame:
    """Report each location's latest ingest and missed days, including sites with no data and unlisted locations."""
    return raw.check_freshness(
        *read_inputs(spark, data_dir, "raw_payloads", "sites"), checked_at
    )
