"""Test the daily job: failure handling, resuming and runs on consecutive days."""

import pytest

from skyledger import LoadError, ValidationError, Warehouse
from skyledger.operators import daily
from skyledger.plans import marts
from skyledger.plans.daily_run import STEPS, get_completed_steps, run_daily
from skyledger.plans.setup import create_tables
from skyledger.sources.tables import DAILY, FORECAST, HISTORY, HOURLY, RAW, TEMP_TRENDS
from tests.rows import RUN_TS, at, forecast, make_df, landed, payload, values

RESPONSES = [
    landed(1),
    landed(2, location_name=None),
    landed(3, location_name="Birch", response_text="{}"),
    landed(4, location_name="Cedar", lat_text="north"),
    landed(
        5,
        location_name="Elm",
        lat_text="9",
        fetched_ts_utc=at(1),
        response_text=payload([3]),
    ),
]


def collect_tables(warehouse):
    return {table.name: values(warehouse.read(table)) for table in warehouse.tables()}


def test_run_resumed_after_failure_matches_uninterrupted_run(
    spark, warehouse, tmp_path, monkeypatch
):
    responses_df = make_df(spark, RESPONSES)
    reference_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    for target in (warehouse, reference_warehouse):
        target.replace(
            FORECAST,
            make_df(
                spark, [forecast(), forecast(pred_temp_c=12.0), forecast(lat=None)]
            ),
        )
    assert run_daily(reference_warehouse, responses_df, RUN_TS) == STEPS

    original_rollup = daily.daily_rollup
    with monkeypatch.context() as patch, pytest.raises(LoadError):
        patch.setattr(
            daily,
            "daily_rollup",
            lambda *args: original_rollup(*args).filter("raise_error('boom') IS NULL"),
        )
        run_daily(warehouse, responses_df, RUN_TS)
    assert get_completed_steps(warehouse, RUN_TS) == ["ingest", "hourly"]
    assert [warehouse.read(table).count() for table in (RAW, HOURLY, DAILY)] == [
        4,
        3,
        0,
    ]

    assert run_daily(warehouse.reopen(), responses_df, RUN_TS) == STEPS[2:]
    assert collect_tables(warehouse) == collect_tables(reference_warehouse)

    version_before = warehouse.version()
    assert run_daily(warehouse, responses_df, RUN_TS) == []
    assert warehouse.version() == version_before


def test_next_run_overwrites_hourly_rows_and_records_history(spark, warehouse):
    next_run_ts = at(days=32)
    run_daily(warehouse, make_df(spark, [landed(1)]), RUN_TS)
    run_daily(
        warehouse,
        make_df(spark, [landed(2, fetched_ts_utc=at(24), response_text=payload([15]))]),
        next_run_ts,
    )
    assert values(warehouse.read(TEMP_TRENDS), "avg_actual_temp") == [15]
    assert values(warehouse.read(HISTORY), "temp_c", "valid_to") == [
        (10, next_run_ts),
        (15, None),
        (20, None),
    ]


def test_incremental_run_retains_old_rows_and_versions_only_changed_values(
    spark, warehouse
):
    next_run_ts, old_ts = at(days=32), at(days=-60)
    first_batch = [
        landed(1),
        landed(2, fetched_ts_utc=old_ts, response_text=payload([1], old_ts)),
    ]
    second_batch = [
        landed(3, fetched_ts_utc=at(24), response_text=payload([10, 30, 50]))
    ]
    for responses, run_ts in [(first_batch, RUN_TS), (second_batch, next_run_ts)]:
        run_daily(
            warehouse,
            make_df(spark, responses),
            run_ts,
            hours="staged",
            changes_only=True,
        )
    assert values(warehouse.read(DAILY), "temp_mean", "load_ts_utc") == [
        (1, RUN_TS),
        (30, next_run_ts),
    ]
    assert values(warehouse.read(HISTORY), "temp_c", "valid_from", "valid_to") == [
        (1, RUN_TS, None),
        (10, RUN_TS, None),
        (20, RUN_TS, next_run_ts),
        (30, next_run_ts, None),
        (50, next_run_ts, None),
    ]


def test_validation_failure_stops_downstream_steps(spark, warehouse, monkeypatch):
    monkeypatch.setattr(marts, "rebuild_final", lambda *_, **__: None)
    with pytest.raises(ValidationError, match="final_rows"):
        run_daily(warehouse, make_df(spark, RESPONSES), RUN_TS, hours="newest_payload")
    assert get_completed_steps(warehouse, RUN_TS) == STEPS[:4]
    assert values(warehouse.read(HOURLY), "location_name") == ["Elm"]
    assert not warehouse.exists(TEMP_TRENDS)


def test_superseded_run_is_not_resumed_until_tables_are_recreated(
    spark, warehouse, caplog
):
    responses_df = make_df(spark, [landed(1)])
    for run_ts in (RUN_TS, at(days=32)):
        run_daily(warehouse, responses_df, run_ts, last_step="ingest")
    assert run_daily(warehouse, responses_df, RUN_TS) == []
    assert "overtaken by run-20260402T000000" in caplog.text

    create_tables(warehouse)
    assert run_daily(warehouse, responses_df, RUN_TS, last_step="ingest") == ["ingest"]
