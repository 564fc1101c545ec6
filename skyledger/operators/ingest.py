"""Validate and deduplicate landed responses, and merge them into the raw table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json_text import is_json
from skyledger.functions.times import SECOND, floor_time
from skyledger.functions.values import first_match, with_non_inlined_column
from skyledger.operators.joins import join_null_safe
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.session import materialize

RAW_KEY = ["location_name", "ingest_ts_utc"]
# Responses with a null location name never match, even each other, so their key includes the file ID.
RESPONSE_KEY = [*RAW_KEY, "nameless_id"]

_UPDATE_COLUMNS = ["lat", "lon", "response_json"]
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def _parse_coordinate(column_name: str) -> Column:
    return F.when(
        F.col(column_name).rlike(_DECIMAL_PATTERN),
        F.col(column_name).try_cast("double"),
    )


def validate_responses(landed: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid responses."""
    reasons = {
        "no_body": F.coalesce(F.octet_length("response_text"), F.lit(0)) == 0,
        "bad_json": ~is_json("response_text"),
        "bad_lat": _parse_coordinate("lat_text").isNull(),
        "bad_lon": _parse_coordinate("lon_text").isNull(),
    }
    return with_non_inlined_column(landed, "reason", first_match(reasons))


def deduplicate_responses(validated: DataFrame) -> DataFrame:
    """Return the most recently landed valid response per key, as a raw row with its ``file_id``."""
    accepted = validated.filter(F.col("reason").isNull()).select(
        "file_id",
        F.when(F.col("location_name").isNull(), F.col("file_id")).alias("nameless_id"),
        floor_time("fetched_ts_utc", SECOND).alias("ingest_ts_utc"),
        "location_name",
        _parse_coordinate("lat_text").alias("lat"),
        _parse_coordinate("lon_text").alias("lon"),
        F.col("response_text").alias("response_json"),
    )
    null_string = F.lit(None).cast("string")
    return get_top_row_per_group(accepted, RESPONSE_KEY, ["file_id"]).withColumns(
        {"ingest_id": null_string, "api_url": null_string}
    )


def filter_newer_responses(responses: DataFrame, merged_files: DataFrame) -> DataFrame:
    """Keep deduplicated responses whose key is new or whose ``file_id`` exceeds the one already merged for it."""
    merged = merged_files.withColumnRenamed("file_id", "merged_id")
    joined = join_null_safe(responses, merged, RESPONSE_KEY, "left")
    return joined.filter("merged_id IS NULL OR file_id > merged_id").drop("merged_id")


def merge_raw(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """Upsert ``stage``, which must have unique keys, into ``raw`` and label each row with its merge ``action``.

    Matched rows have only their JSON and coordinates updated. Duplicate raw rows are preserved.
    Matching uses only the key columns. As long as the matched keys are small enough to broadcast, the
    JSON payloads of unchanged and inserted rows are not shuffled.
    """
    matched_keys = materialize(
        stage.select(RAW_KEY).join(raw.select(RAW_KEY).distinct(), RAW_KEY)
    )
    updates = stage.join(matched_keys, RAW_KEY, "left_semi").select(
        *RAW_KEY, *_UPDATE_COLUMNS
    )
    rows_by_action = {
        "kept": raw.join(matched_keys, RAW_KEY, "left_anti"),
        "updated": raw.join(matched_keys, RAW_KEY, "left_semi")
        .drop(*_UPDATE_COLUMNS)
        .join(updates, RAW_KEY),
        "inserted": stage.join(matched_keys, RAW_KEY, "left_anti"),
    }
    labelled = [
        df.select(*schemas.RAW.names, F.lit(action).alias("action"))
        for action, df in rows_by_action.items()
    ]
    return reduce(DataFrame.union, labelled)
