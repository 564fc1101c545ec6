"""Jobs that maintain the change history table (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.times import as_utc
from skyledger.operators import history
from skyledger.plans.quarantine import quarantining, make_run_id, write_with_quarantine
from skyledger.session import cached, uncoalesced_shuffles
from skyledger.sources.tables import DEFAULT_PARTITION, HISTORY, REJECTED_VERSIONS
from skyledger.sources.warehouse import Warehouse


def snapshot_final(
    warehouse: Warehouse,
    final: DataFrame,
    run_ts: datetime,
    check_cols: Sequence[str] = history.VALUES_AND_LOAD_TIME,
    summary: DataFrame | None = None,
) -> None:
    """Snapshot the final table into the history table, which is created on the first run.

    Identical rows are deduplicated. Rows with an incomplete key, or that conflict with another row for the same key,
    are quarantined and leave that key's history unchanged. Versions of keys missing from ``final`` stay open.
    Passing the daily ``summary`` of ``final`` avoids an extra scan.
    """
    partitions = _get_affected_partitions(run_ts)
    load_id = make_run_id(run_ts)
    with cached(warehouse.read(HISTORY, partitions), for_joins=False) as versions:
        snapshot = history.build_snapshot(
            versions, final, run_ts, check_cols, summary=summary
        )
        with uncoalesced_shuffles(warehouse.spark):
            accepted, rejected = write_with_quarantine(
                warehouse, HISTORY, snapshot, load_id
            )
    with quarantining(warehouse, REJECTED_VERSIONS, rejected, load_id):
        warehouse.replace(HISTORY, accepted, partitions)


def snapshot_changes(
    warehouse: Warehouse,
    records: DataFrame,
    run_ts: datetime,
    check_cols: Sequence[str] = history.VALUES,
) -> None:
    """Snapshot value changes only, keeping the latest record per key and closing the versions of deleted keys."""
    partitions = _get_affected_partitions(run_ts)
    snapshot = history.build_snapshot(
        warehouse.read(HISTORY, partitions),
        records,
        run_ts,
        check_cols,
        changes_only=True,
    )
    warehouse.replace(HISTORY, snapshot.drop("reason"), partitions)


def compact_history(warehouse: Warehouse) -> DataFrame:
    """Compact the history table in place and return the result with each row's ``versions`` count."""
    with warehouse.transaction():
        return warehouse.replace(HISTORY, history.compact(warehouse.read(HISTORY)))


def _get_affected_partitions(run_ts: datetime) -> list[str]:
    """Return the partitions of open versions and of versions closed on the run date. Snapshots skip older ones."""
    return [DEFAULT_PARTITION, as_utc(run_ts).date().isoformat()]
