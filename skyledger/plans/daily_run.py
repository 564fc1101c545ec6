"""The daily pipeline, from landed responses to marts and change history."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame

from skyledger.operators.validation import enforce_checks
from skyledger.plans import history, ingest, marts, transform
from skyledger.plans.quarantine import make_run_id
from skyledger.session import step_scope
from skyledger.sources.tables import DAILY_SUMMARY, FINAL, HOURLY, RAW_STAGE
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = [
    "ingest",
    "hourly",
    "daily",
    "final",
    "validate",
    "marts",
    "not_null",
    "history",
]
# Sources of a run's hourly data. The latest payload per location, or the latest overall, overwrites the hourly
# and daily tables. The run's staged payloads are upserted, which preserves earlier data and reads no older payloads.
HOUR_SOURCES = ["each_location", "newest_payload", "staged"]
# Key of the progress marker that stores the latest run ID and its completed steps.
PROGRESS_KEY = "daily_run.progress"


def get_completed_steps(warehouse: Warehouse, run_ts: datetime) -> list[str]:
    """Return the steps that the run at ``run_ts`` can skip.

    Returns all steps once a later run has started, since resuming would stamp that run's rows with an earlier time.
    """
    latest_run_id, steps = warehouse.mark(PROGRESS_KEY) or ("", [])
    if latest_run_id > make_run_id(run_ts):
        log.warning(
            "%s has been overtaken by %s, so it has nothing left to do",
            make_run_id(run_ts),
            latest_run_id,
        )
        return STEPS
    return steps if latest_run_id == make_run_id(run_ts) else []


def run_daily(
    warehouse: Warehouse,
    landed: DataFrame,
    run_ts: datetime,
    *,
    hours: str = HOUR_SOURCES[0],
    changes_only: bool = False,
    last_step: str = STEPS[-1],
) -> list[str]:
    """Run the pending steps for ``run_ts`` up to and including ``last_step``, and return their names.

    Each step commits its tables and its progress marker in one transaction. A failed step therefore leaves
    no partial writes and stops the run, and calling again resumes from that step.
    ``hours`` is one of ``HOUR_SOURCES``. With ``changes_only``, a new load time alone does not create a new version.
    """
    if hours not in HOUR_SOURCES:
        raise ValueError(f"hours must be one of {HOUR_SOURCES}.")
    # Aggregate the final table lazily on first use, and cache the totals until the run ends.
    exit_stack = ExitStack()
    get_totals = cache(
        lambda: exit_stack.enter_context(marts.cached_totals(warehouse.read(FINAL)))
    )
    actions: dict[str, Callable[[], object]] = {
        "ingest": lambda: ingest.ingest_responses(
            warehouse, landed, make_run_id(run_ts)
        ),
        "hourly": lambda: _load_hours(warehouse, run_ts, hours),
        "daily": lambda: _load_days(warehouse, run_ts, hours),
        "final": lambda: marts.rebuild_final(
            warehouse, run_ts, quarantine_unplaced=True
        ),
        "validate": lambda: enforce_checks(marts.load_report(warehouse, get_totals())),
        "marts": lambda: marts.rebuild_marts(
            warehouse, warehouse.read(FINAL), get_totals()
        ),
        "not_null": lambda: enforce_checks(marts.not_null_report(warehouse)),
        "history": lambda: _record_history(warehouse, run_ts, changes_only),
    }
    completed_steps = get_completed_steps(warehouse, run_ts)
    pending_steps = [
        step
        for step in STEPS[: STEPS.index(last_step) + 1]
        if step not in completed_steps
    ]
    with exit_stack:
        for step in pending_steps:
            log.info("%s: starting step %s", make_run_id(run_ts), step)
            with step_scope(warehouse.spark), warehouse.transaction():
                actions[step]()
                warehouse.set_mark(
                    PROGRESS_KEY, [make_run_id(run_ts), STEPS[: STEPS.index(step) + 1]]
                )
    return pending_steps


def _load_hours(warehouse: Warehouse, run_ts: datetime, source: str) -> None:
    if source == "each_location":
        transform.unpack_each_location(warehouse, run_ts)
    elif source == "newest_payload":
        transform.unpack_newest_payload(warehouse, run_ts)
    else:
        transform.backfill_hourly(warehouse, make_run_id(run_ts), RAW_STAGE)


def _load_days(warehouse: Warehouse, run_ts: datetime, source: str) -> None:
    if source == "staged":
        transform.extend_daily(warehouse, run_ts, warehouse.last_written(HOURLY))
    else:
        transform.refresh_daily(warehouse, run_ts)


def _record_history(warehouse: Warehouse, run_ts: datetime, changes_only: bool) -> None:
    if changes_only:
        history.snapshot_changes(
            warehouse, marts.read_stored_records(warehouse), run_ts
        )
    else:
        history.snapshot_final(
            warehouse,
            warehouse.read(FINAL),
            run_ts,
            summary=warehouse.read(DAILY_SUMMARY),
        )
