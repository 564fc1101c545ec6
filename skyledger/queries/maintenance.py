"""Maintenance jobs that span multiple warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.archive import (
    LIVE_RETENTION,
    archive_expired,
    build_archive_report,
)
from skyledger.plans.names import unify_names
from skyledger.queries.common import RUN_TS, create_scratch_warehouse
from skyledger.sources.tables import DAILY, HISTORY, HOURLY, RAW, SITES


def archive_expired_rows(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUN_TS - LIVE_RETENTION
) -> DataFrame:
    """Archive expired payloads and closed history versions, and return live and archived row counts per date."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, HISTORY)
    archive_expired(warehouse, cutoff)
    return build_archive_report(warehouse)


def unify_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize location names across all tables and report the resulting key collisions."""
    return unify_names(
        create_scratch_warehouse(spark, data_dir, SITES, RAW, HOURLY, DAILY)
    )
