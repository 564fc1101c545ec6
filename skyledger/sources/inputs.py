"""Readers for input tables, each stored in the data directory as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.session import configure_task_sizes

INPUT_SCHEMAS = {
    "landed_payloads": schemas.LANDED_PAYLOADS,
    "raw_payloads": schemas.RAW,
    "hourly_obs": schemas.HOURLY,
    "daily_archive": schemas.DAILY,
    "forecasts": schemas.FORECAST,
    "final_history": schemas.HISTORY,
    "sites": schemas.SITES,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    configure_task_sizes(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession, input_dir: str, name: str, batch_bytes: int = 2**38
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories, using the input table's schema.

    A backlog is processed in micro-batches of about ``batch_bytes``.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(input_dir)
