"""Archival of raw and history rows that daily runs no longer need, to prevent unbounded table growth."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import date_of, timestamp_ntz_literal
from skyledger.operators.joins import join_null_safe
from skyledger.session import materialize, side_by_side, step_scope
from skyledger.sources.tables import HISTORY, HISTORY_ARCHIVE, RAW, RAW_ARCHIVE, Table
from skyledger.sources.warehouse import Warehouse

# Default retention period, subtracted from the run time to get the cutoff.
LIVE_RETENTION = timedelta(days=3)


def archive_expired(warehouse: Warehouse, cutoff: datetime) -> None:
    """Move payloads ingested before ``cutoff``, and versions closed at or before it, to their archive tables.

    Each location's latest payloads are retained regardless of age. All four tables are updated atomically, so a failed
    or rerun job neither loses nor duplicates rows. Only date partitions containing expired rows are rewritten.
    """
    with step_scope(warehouse.spark), warehouse.transaction(), side_by_side(
        warehouse.spark
    ) as submit:
        latest_ingests = materialize(
            warehouse.read(RAW)
            .groupBy("location_name")
            .agg(F.max("ingest_ts_utc").alias("newest"))
        )

        def flag_expired_payloads(raw: DataFrame) -> DataFrame:
            is_expired = (F.col("ingest_ts_utc") < timestamp_ntz_literal(cutoff)) & (
                F.col("ingest_ts_utc") < F.col("newest")
            )
            return join_null_safe(raw, latest_ingests, ["location_name"]).withColumn(
                "expired", is_expired
            )

        def flag_expired_versions(history: DataFrame) -> DataFrame:
            return history.withColumn(
                "expired", F.col("valid_to") <= timestamp_ntz_literal(cutoff)
            )

        submit(_move_expired_rows, warehouse, RAW, RAW_ARCHIVE, flag_expired_payloads)
        submit(
            _move_expired_rows,
            warehouse,
            HISTORY,
            HISTORY_ARCHIVE,
            flag_expired_versions,
        )


def build_archive_report(warehouse: Warehouse) -> DataFrame:
    """Count live and archived rows by table and by ingest date (raw) or ``valid_from`` date (history)."""
    table_specs = {
        "raw": (RAW, RAW_ARCHIVE, "ingest_ts_utc"),
        "history": (HISTORY, HISTORY_ARCHIVE, "valid_from"),
    }
    dfs = [
        warehouse.read(table).select(F.lit(name), date_of(ts_col), F.lit(table is live))
        for name, (live, archive, ts_col) in table_specs.items()
        for table in (live, archive)
    ]
    grouped = (
        reduce(DataFrame.union, dfs)
        .toDF("table_name", "row_date", "live")
        .groupBy("table_name", "row_date")
    )
    return grouped.agg(
        F.count_if("live").alias("live_rows"),
        F.count_if(~F.col("live")).alias("archived_rows"),
    )


def _move_expired_rows(
    warehouse: Warehouse,
    live: Table,
    archive: Table,
    mark: Callable[[DataFrame], DataFrame],
) -> None:
    if partitions := live.partitions_of(mark(warehouse.read(live)).filter("expired")):
        flagged = mark(warehouse.read(live, partitions))
        warehouse.append(
            archive, flagged.filter("expired").select(live.schema.names), partitions
        )
        warehouse.replace(
            live,
            flagged.filter("expired IS NOT TRUE").select(live.schema.names),
            partitions,
        )
