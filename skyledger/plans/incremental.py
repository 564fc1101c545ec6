"""Incremental refresh of the daily summary mart, without rescanning processed records.

The mart's intermediate totals are stored alongside it, each tagged with the ``origin`` of its records: a source table
partition or a delivery. A checkpoint tracks which writes and deliveries have been processed, so each record is counted
exactly once, regardless of its load timestamp or how late it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import date_of
from skyledger.operators import marts
from skyledger.operators.joins import join_null_safe
from skyledger.operators.records import OBSERVED, union_records
from skyledger.session import materialize, step_scope
from skyledger.sources.tables import (
    DAILY_SUMMARY,
    DEFAULT_PARTITION,
    FORECAST,
    HOURLY,
    Table,
)
from skyledger.sources.warehouse import Warehouse

SUMMARY_TOTALS = Table(
    "summary_totals",
    schemas.columns(schemas.DAILY_TOTALS, origin=schemas.STRING),
    DAILY_SUMMARY.partition_by,
)
PROCESSED_DELIVERIES_KEY = "daily_summary.deliveries"


def refresh_summary(warehouse: Warehouse) -> None:
    """Merge changes made to the hourly and forecast tables since the last refresh into the summary.

    Appended rows are added to the existing totals. Totals for rewritten partitions are recomputed.
    """
    with step_scope(warehouse.spark), warehouse.transaction():
        hourly = warehouse.as_stored(HOURLY)
        forecast = warehouse.as_stored(FORECAST)
        hourly_changes, is_stale_hourly = _consume_changes(warehouse, hourly)
        forecast_changes, is_stale_forecast = _consume_changes(warehouse, forecast)
        origin = F.when(
            F.col("record_type") == OBSERVED, _source_partition_id(hourly)
        ).otherwise(_source_partition_id(forecast))
        records = union_records(hourly_changes, forecast_changes).withColumn(
            "obs_ts_utc", F.col("event_ts_utc")
        )
        _apply_incremental_update(
            warehouse, records, origin, is_stale_hourly | is_stale_forecast
        )


def merge_delivery(warehouse: Warehouse, records: DataFrame, delivery_id: str) -> None:
    """Merge records from outside the stored tables into the summary, unless ``delivery_id`` was already processed."""
    with step_scope(warehouse.spark), warehouse.transaction():
        processed_ids = warehouse.mark(PROCESSED_DELIVERIES_KEY, [])
        if delivery_id not in processed_ids:
            _apply_incremental_update(
                warehouse, records, F.lit("delivered"), F.lit(False)
            )
            warehouse.set_mark(PROCESSED_DELIVERIES_KEY, [*processed_ids, delivery_id])


def _source_partition_id(table: Table) -> Column:
    return F.concat(
        F.lit(f"{table.name}/"),
        F.coalesce(table.partition.cast("string"), F.lit(DEFAULT_PARTITION)),
    )


def _consume_changes(warehouse: Warehouse, table: Table) -> tuple[DataFrame, Column]:
    """Return the unprocessed rows and a predicate matching stale totals, and advance the table's checkpoint."""
    checkpoint_key = f"daily_summary.{table.name}"
    files = warehouse.files(table)
    previous_adopted, processed = warehouse.mark(checkpoint_key, [None, {}])
    warehouse.set_mark(checkpoint_key, [files.adopted, files.folders])
    if previous_adopted != files.adopted:
        return warehouse.read(table), F.col("origin").startswith(f"{table.name}/")

    append_only = [
        name
        for name, folders in files.folders.items()
        if name in processed and set(processed[name]) <= set(folders)
    ]
    rewritten = sorted({*processed, *files.folders} - set(append_only))
    new_folders = [
        folder
        for name in append_only
        for folder in files.folders[name]
        if folder not in processed[name]
    ]
    changed_rows = warehouse.read(table, rewritten).union(
        warehouse.read_folders(table, new_folders)
    )
    return changed_rows, F.col("origin").isin(
        [f"{table.name}/{name}" for name in rewritten]
    )


def _apply_incremental_update(
    warehouse: Warehouse, records: DataFrame, origin: Column, is_stale: Column
) -> None:
    """Recompute and upsert only the mart rows affected by new or stale totals.

    Other rows in the affected weekly partitions are copied unchanged, and other partitions are not rewritten. The
    ``action`` column records whether each written row was 'inserted', 'updated' or 'kept'.
    """
    dated_records = records.withColumn("event_date", date_of("event_ts_utc"))
    new_totals = materialize(
        marts.aggregate_records(dated_records, [*marts.DAY_KEY, origin.alias("origin")])
    )
    changed_keys = new_totals.select(marts.DAY_KEY).union(
        warehouse.read(SUMMARY_TOTALS).filter(is_stale).select(marts.DAY_KEY)
    )
    affected_keys = materialize(changed_keys.distinct())
    partitions = DAILY_SUMMARY.partitions_of(affected_keys)

    def split_by_affected_keys(df: DataFrame) -> list[DataFrame]:
        return [
            join_null_safe(df, affected_keys, marts.DAY_KEY, how)
            for how in ("left_semi", "left_anti")
        ]

    existing_totals, unaffected_totals = split_by_affected_keys(
        warehouse.read(SUMMARY_TOTALS, partitions).filter(~is_stale)
    )
    totals = materialize(
        marts.sum_totals(
            existing_totals.unionByName(new_totals).groupBy(*marts.DAY_KEY, "origin")
        )
    )
    warehouse.replace(
        SUMMARY_TOTALS,
        unaffected_totals.unionByName(totals),
        partitions,
        clustered=True,
    )

    existing_rows, unaffected_rows = split_by_affected_keys(
        warehouse.read(DAILY_SUMMARY, partitions)
    )
    recomputed_rows = marts.daily_summary(
        marts.sum_totals(totals.groupBy(*marts.DAY_KEY))
    )
    updated_keys = existing_rows.select(
        *marts.DAY_KEY, F.lit("updated").alias("action")
    )
    upserted_rows = join_null_safe(
        recomputed_rows, updated_keys, marts.DAY_KEY, "left"
    ).fillna("inserted", "action")
    unchanged_rows = unaffected_rows.withColumn("action", F.lit("kept"))
    warehouse.replace(
        DAILY_SUMMARY,
        unchanged_rows.unionByName(upserted_rows),
        partitions,
        clustered=True,
    )
