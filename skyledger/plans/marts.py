"""Build and validate the final table and the marts."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import all_not_null
from skyledger.operators import marts, records, validation
from skyledger.plans.quarantine import quarantining, make_run_id
from skyledger.schemas import POINT
from skyledger.session import cached, materialize, side_by_side
from skyledger.sources.tables import (
    DAILY,
    DAILY_SUMMARY,
    DEFAULT_PARTITION,
    FINAL,
    FORECAST,
    HOURLY,
    LOCATION_SUMMARY,
    RAW,
    REJECTED_RECORDS,
    TEMP_TRENDS,
)
from skyledger.sources.warehouse import Warehouse

STAGING_VIEW = "staging"

MARTS = [
    (DAILY_SUMMARY, marts.daily_summary),
    (TEMP_TRENDS, marts.temp_trends),
    (LOCATION_SUMMARY, marts.location_summary),
]


def read_stored_records(warehouse: Warehouse) -> DataFrame:
    """Union the hourly and forecast tables into records, preserving their load and issue timestamps."""
    return records.union_records(warehouse.read(HOURLY), warehouse.read(FORECAST))


def rebuild_final(
    warehouse: Warehouse, run_ts: datetime, *, quarantine_unplaced: bool = False
) -> None:
    """Overwrite the final table with the union of the hourly and forecast tables, even if the result is empty.

    Records missing a timestamp or coordinates fail the downstream not-null checks unless they are quarantined here.
    """
    final_df = records.with_load_timestamp(read_stored_records(warehouse), run_ts)
    # Both sources are already sorted by time, so the largest table can be written without a shuffle.
    if quarantine_unplaced:
        with warehouse.transaction():
            # Route incomplete records to the default partition so that only that partition needs to be reread.
            warehouse.replace(
                FINAL,
                warehouse.draft(
                    FINAL, final_df, F.when(records.has_event_key(), FINAL.partition)
                ),
            )
            default_partition_df = warehouse.read(FINAL, [DEFAULT_PARTITION])
            with quarantining(
                warehouse,
                REJECTED_RECORDS,
                records.get_incomplete_records(default_partition_df),
                make_run_id(run_ts),
            ):
                warehouse.replace(
                    FINAL, records.placed(default_partition_df), [DEFAULT_PARTITION]
                )
    else:
        warehouse.replace(FINAL, final_df, clustered=True)


def cached_totals(final: DataFrame) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the totals of ``final`` per date and point."""
    return cached(
        marts.aggregate_records(records.build_staging_model(final)), for_joins=False
    )


def rebuild_marts(
    warehouse: Warehouse, final: DataFrame, totals: DataFrame | None = None
) -> None:
    """Register the staging view over ``final`` and overwrite the three marts in one transaction.

    Scans ``final`` once, or not at all if the caller passes ``totals`` from ``cached_totals``.
    """
    records.build_staging_model(final).createOrReplaceTempView(STAGING_VIEW)
    totals_context = cached_totals(final) if totals is None else nullcontext(totals)
    with totals_context as totals, warehouse.transaction():
        with side_by_side(warehouse.spark) as submit:
            for table, build in MARTS:
                submit(warehouse.replace, table, build(totals))


def load_report(warehouse: Warehouse, totals: DataFrame | None = None) -> DataFrame:
    """Check that the raw, hourly, daily and final tables are non-empty, and count duplicate raw keys.

    Passing ``totals`` avoids rescanning the final table.
    """
    final = (
        warehouse.read(FINAL)
        if totals is None
        else totals.selectExpr("obs_count + forecast_count AS copies")
    )
    return validation.build_load_report(
        *[warehouse.read(table) for table in (RAW, HOURLY, DAILY)], final
    )


def dry_run_not_null_checks(staged: DataFrame) -> DataFrame:
    """Run the not-null checks on staged records and the marts they would produce, in a single scan."""
    # A timestamp is null if and only if its date is null, so any timestamp can represent its group.
    extra_aggs = [
        F.max("event_ts_utc").alias("event_ts_utc"),
        F.count("*").alias("copies"),
    ]
    groups = materialize(
        marts.aggregate_records(
            _filter_incomplete_records(staged),
            [*marts.DAY_KEY, "record_type"],
            *extra_aggs,
        )
    )
    totals = marts.sum_totals(groups.groupBy(*marts.DAY_KEY))
    return validation.build_not_null_report(
        {STAGING_VIEW: groups, **{table.name: build(totals) for table, build in MARTS}}
    )


def not_null_report(warehouse: Warehouse) -> DataFrame:
    """Run the not-null checks on the staging view and the stored marts."""
    stored_marts = {table.name: warehouse.read(table) for table, _ in MARTS}
    # Parquet can skip files without nulls, but Spark does not push down predicates involving TIMESTAMP_NTZ columns.
    # Read records with a null timestamp from the default partition instead.
    undated = warehouse.read(FINAL, [DEFAULT_PARTITION])
    dated = warehouse.read(FINAL).filter(all_not_null("event_ts_utc"))
    incomplete = undated.union(
        _filter_incomplete_records(dated, [*POINT, "record_type"])
    )
    return validation.build_not_null_report(
        {STAGING_VIEW: records.build_staging_model(incomplete), **stored_marts}
    )


def _filter_incomplete_records(
    final: DataFrame, required: Sequence[str] = ("event_ts_utc", *POINT, "record_type")
) -> DataFrame:
    """Return records with a null in any ``required`` column. Only these can fail a staging or mart check."""
    return final.filter(~all_not_null(*required))
