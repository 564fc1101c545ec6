"""Readers for fetched API responses awaiting ingestion in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas

# Fail fast on a malformed envelope record: it indicates a fetcher bug rather than bad provider data.
LANDING_FORMATS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "multiLine": "true", "escape": '"'},
}


def read_landed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landing files with one record per response, containing the request metadata and response body.

    The CSV reader parses empty strings as null. Ingestion rejects empty and null bodies or coordinates alike.
    """
    return spark.read.load(
        path, file_format, schemas.LANDED_PAYLOADS, **LANDING_FORMATS[file_format]
    )


def attach_response_bodies(fetch_log_df: DataFrame, folder: str) -> DataFrame:
    """Build landed rows by joining the fetch log to the ``<file_id>.json`` responses anywhere under ``folder``.

    Each file is read as a single record. A fetch with no matching file gets a null body, which ingestion rejects.
    """
    files_df = fetch_log_df.sparkSession.read.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    bodies_df = files_df.select(
        F.regexp_extract("_metadata.file_name", r"^(\d+)\.json$", 1)
        .try_cast("long")
        .alias("file_id"),
        F.col("value").alias("response_text"),
    )
    return fetch_log_df.join(bodies_df, "file_id", "left").select(
        schemas.LANDED_PAYLOADS.names
    )
