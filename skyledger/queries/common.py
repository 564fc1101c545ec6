"""Shared helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import records
from skyledger.operators.marts import aggregate_records
from skyledger.session import new_shared_path
from skyledger.sources.inputs import input_path, read_input, read_inputs
from skyledger.sources.tables import DAILY, FORECAST, HISTORY, HOURLY, RAW, SITES, Table
from skyledger.sources.warehouse import Warehouse

# Default run timestamp, fixed so that query results are deterministic.
RUN_TS = datetime(2026, 4, 1)

# Maps each stored table to the input dataset that seeds it.
SEED_INPUTS: Mapping[str, str] = {
    SITES.name: "sites",
    RAW.name: "raw_payloads",
    HOURLY.name: "hourly_obs",
    DAILY.name: "daily_archive",
    FORECAST.name: "forecasts",
    HISTORY.name: "final_history",
}


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared directory, seeding ``tables`` from their inputs in ``data_dir``."""
    warehouse = Warehouse(spark, new_shared_path(spark, "warehouse"))
    with warehouse.transaction():
        for table in tables:
            warehouse.adopt(table, input_path(data_dir, SEED_INPUTS[table.name]))
    return warehouse


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all observations and forecasts in ``data_dir``, preserving their load timestamps."""
    return records.union_records(
        *read_inputs(spark, data_dir, "hourly_obs", "forecasts")
    )


def read_staged_records(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Build the staging model from all observations and forecasts in ``data_dir``."""
    return records.build_staging_model(
        records.with_load_timestamp(read_records(spark, data_dir), run_ts)
    )


def read_staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model from observations only."""
    return records.build_staging_model(
        records.to_observation_records(read_input(spark, data_dir, "hourly_obs"))
    )


def compute_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all observations and forecasts into totals per date and point."""
    return aggregate_records(read_staged_records(spark, data_dir))
