"""Registry of maintenance jobs that run between daily runs. Each takes the warehouse and a run timestamp."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from skyledger.plans import archive, history, incremental, ingest, names, transform
from skyledger.plans.marts import read_stored_records
from skyledger.plans.quarantine import clear_quarantines, make_run_id
from skyledger.sources.warehouse import Warehouse

MAINTENANCE_JOBS: dict[str, Callable[[Warehouse, datetime], object]] = {
    "check_raw": lambda warehouse, run_ts: transform.check_raw(
        warehouse, make_run_id(run_ts, "check")
    ),
    "drop_reruns": lambda warehouse, _: ingest.drop_reruns(warehouse),
    "backfill_hourly": lambda warehouse, run_ts: transform.backfill_hourly(
        warehouse, make_run_id(run_ts, "backfill")
    ),
    "deduplicate_hourly": lambda warehouse, _: transform.deduplicate_hourly(warehouse),
    "extend_daily": transform.extend_daily,
    "add_provider_forecasts": transform.add_provider_forecasts,
    "refresh_summary": lambda warehouse, _: incremental.refresh_summary(warehouse),
    "snapshot_changes": lambda warehouse, run_ts: history.snapshot_changes(
        warehouse, read_stored_records(warehouse), run_ts
    ),
    "compact_history": lambda warehouse, _: history.compact_history(warehouse),
    "archive_expired": lambda warehouse, run_ts: archive.archive_expired(
        warehouse, run_ts - archive.LIVE_RETENTION
    ),
    "unify_names": lambda warehouse, _: names.unify_names(warehouse),
    "clear_quarantines": lambda warehouse, _: clear_quarantines(warehouse),
}
