"""Deduplication, change detection and upserts for the hourly table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.values import first_match, nan_to_null, drop_missing
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import get_top_row_per_group

HOUR_KEY = ["location_name", "obs_ts_utc"]

# For each location and time, keep the row with the highest values in these columns, compared in order.
_DEDUP_ORDER = [
    "load_ts_utc",
    "temp_c",
    "wind_speed_ms",
    "precip_mm",
    "rel_humidity_pct",
    "lat",
    "lon",
]


def current_hours(
    hourly: DataFrame, time: Sequence[str] = ("obs_ts_utc",)
) -> DataFrame:
    """Return the most recently loaded row per location and time, intact even if its measures are null.

    Callers may omit columns they do not need; omitted columns are not used as tie-breakers.
    ``time`` may name other columns that identify the time, so a later window ordered by them can reuse the sort.
    """
    order_columns = [name for name in _DEDUP_ORDER if name in hourly.columns]
    return get_top_row_per_group(
        drop_missing(hourly, *HOUR_KEY), ["location_name", *time], order_columns
    )


def detect_hourly_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that are missing from ``stored`` or were loaded after every stored row with their key.

    The ``action`` column labels these as 'inserted' and 'updated', respectively.
    """
    stored_loads = stored.groupBy(*HOUR_KEY).agg(
        F.max("load_ts_utc").alias("stored_load")
    )
    actions = {
        "inserted": F.col("stored_load").isNull(),
        "updated": F.col("load_ts_utc") > F.col("stored_load"),
    }
    return (
        current_hours(incoming)
        .join(stored_loads.hint("merge"), HOUR_KEY, "left")
        .select(*schemas.HOURLY.names, first_match(actions).alias("action"))
        .filter(F.col("action").isNotNull())
    )


def upsert_hours(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of ``detect_hourly_changes``, replacing all stored rows with matching keys."""
    updates = changes.filter(F.col("action") == "updated")
    unchanged = lookup_join(nan_to_null(stored), updates, HOUR_KEY, "left_anti")
    return changes.unionByName(unchanged.withColumn("action", F.lit("kept")))
