"""Write and query the SCD Type 2 history of the final table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import history
from skyledger.operators.records import with_load_timestamp
from skyledger.plans.history import compact_history, snapshot_changes, snapshot_final
from skyledger.queries.common import RUN_TS, read_records, create_scratch_warehouse
from skyledger.sources.inputs import read_input
from skyledger.sources.tables import HISTORY

EARLIER = datetime(2026, 3, 29, 12)
LATER = datetime(2026, 3, 31, 12)


def snapshot_final_table(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Snapshot the rebuilt final table, including the load timestamp in change detection, and return the history."""
    warehouse = create_scratch_warehouse(spark, data_dir, HISTORY)
    snapshot_final(
        warehouse, with_load_timestamp(read_records(spark, data_dir), run_ts), run_ts
    )
    return warehouse.read(HISTORY)


def snapshot_value_changes(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    checked: Sequence[str] = history.VALUES,
) -> DataFrame:
    """Snapshot only changes to the ``checked`` columns, close versions of deleted keys, and return the history."""
    warehouse = create_scratch_warehouse(spark, data_dir, HISTORY)
    snapshot_changes(warehouse, read_records(spark, data_dir), run_ts, checked)
    return warehouse.read(HISTORY)


def snapshot_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot keys that would be null or duplicated across rows of the final table."""
    return history.find_key_collisions(read_records(spark, data_dir))


def snapshot_as_of(
    spark: SparkSession, data_dir: str, at: datetime = EARLIER
) -> DataFrame:
    """Reconstruct the final table from its history as of the timestamp ``at``."""
    return history.as_of(read_input(spark, data_dir, "final_history"), at)


def snapshot_restated_days(
    spark: SparkSession,
    data_dir: str,
    before: datetime = EARLIER,
    after: datetime = LATER,
) -> DataFrame:
    """Compare daily mean temperatures for the days restated between ``before`` and ``after``."""
    return history.find_restated_days(
        read_input(spark, data_dir, "final_history"), before, after
    )


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history keys with inconsistent validity intervals."""
    return history.audit_history(read_input(spark, data_dir, "final_history"))


def snapshot_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge versions that differ only in load timestamp, write the compacted history and return its intervals."""
    return compact_history(create_scratch_warehouse(spark, data_dir, HISTORY)).drop(
        "load_ts_utc", "scd_id", "updated_at"
    )
