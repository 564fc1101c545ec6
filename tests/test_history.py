"""Test the slowly changing dimension (SCD) Type 2 history table."""

from skyledger.operators import history, records
from skyledger.plans.history import compact_history, snapshot_changes, snapshot_final
from skyledger.queries.common import create_scratch_warehouse
from skyledger.sources.tables import HISTORY, REJECTED_VERSIONS
from tests.odd_data import RUN_TIMESTAMPS
from tests.rows import at, final, forecast, make_df, obs, values, version

FIRST = at(days=30)
SECOND = at(days=31)
THIRD = at(days=32)
VERSION_COLUMNS = ["event_ts_utc", "valid_from", "valid_to", "temp_c"]


def test_changes_create_versions_and_missing_keys_stay_open(spark, warehouse):
    unchanged, deleted = final(at(0)), final(at(4))
    old_rows = [unchanged, final(at(1)), final(at(2), None), final(at(3)), deleted]
    snapshot_final(warehouse, make_df(spark, old_rows), FIRST)
    new_rows = [
        unchanged,
        unchanged,
        final(at(1), 11.0),
        final(at(2)),
        final(at(3), load_ts_utc=SECOND),
        final(at(5)),
    ]
    for _ in range(2):
        snapshot_final(warehouse, make_df(spark, new_rows), SECOND)
        assert values(warehouse.read(HISTORY), *VERSION_COLUMNS) == [
            (at(0), FIRST, None, 10),
            (at(1), FIRST, SECOND, 10),
            (at(1), SECOND, None, 11),
            (at(2), FIRST, SECOND, None),
            (at(2), SECOND, None, 10),
            (at(3), FIRST, SECOND, 10),
            (at(3), SECOND, None, 10),
            (at(4), FIRST, None, 10),
            (at(5), SECOND, None, 10),
        ]
    assert len(set(values(warehouse.read(HISTORY), "scd_id"))) == 9
    assert history.audit_history(warehouse.read(HISTORY)).isEmpty()

    closed_files = warehouse.read(HISTORY, [str(SECOND.date())]).inputFiles()
    snapshot_final(warehouse, make_df(spark, [final(at(0), 12.0)]), THIRD)
    assert set(closed_files) < set(warehouse.read(HISTORY).inputFiles())


def test_conflicting_and_null_keys_are_quarantined_without_changing_history(
    spark, warehouse
):
    warehouse.replace(HISTORY, make_df(spark, [version(FIRST)]))
    snapshot_final(
        warehouse,
        make_df(spark, [final(temp_c=1.0), final(temp_c=None), final(None)]),
        SECOND,
    )
    assert values(warehouse.read(HISTORY), *VERSION_COLUMNS) == [
        (at(), FIRST, None, 10)
    ]
    assert values(warehouse.read(REJECTED_VERSIONS), "reason") == [
        "conflict",
        "conflict",
        "null_key",
    ]


def test_snapshot_changes_ignores_load_time_prefers_latest_forecast_and_closes_missing_keys(
    spark, warehouse
):
    warehouse.replace(
        HISTORY, make_df(spark, [version(FIRST), version(FIRST, event_ts_utc=at(9))])
    )
    forecasts = [
        forecast(at(1), 30.0),
        forecast(at(1), 20.0, issued_ts_utc=at(), load_ts_utc=None),
    ]
    for run_ts in (SECOND, SECOND, THIRD):
        snapshot_changes(
            warehouse,
            records.union_records(make_df(spark, [obs()]), make_df(spark, forecasts)),
            run_ts,
        )
        assert values(warehouse.read(HISTORY), *VERSION_COLUMNS, "pred_temp_c") == [
            (at(0), FIRST, None, 10, None),
            (at(1), SECOND, None, None, 20),
            (at(9), FIRST, SECOND, 10, None),
        ]


def test_only_tracked_column_changes_create_versions(spark):
    history_df = history.apply_snapshot(
        make_df(spark, [version(FIRST)]),
        make_df(spark, [final(temp_c=99.0)]),
        SECOND,
        ["pred_temp_c", "record_type"],
    )
    assert values(history_df, *VERSION_COLUMNS) == [(at(), FIRST, None, 10)]


def test_compaction_preserves_point_in_time_values(spark, odd_dir):
    def collect_point_in_time_values(warehouse):
        versions = warehouse.read(HISTORY).replace(float("nan"), None).collect()
        return {
            (as_of_ts, *[row[name] for name in history.KEY + history.VALUES])
            for row in versions
            for as_of_ts in RUN_TIMESTAMPS
            if row.valid_from <= as_of_ts
            and (row.valid_to is None or as_of_ts < row.valid_to)
        }

    warehouse = create_scratch_warehouse(spark, odd_dir, HISTORY)
    values_before = collect_point_in_time_values(warehouse)
    count_before = warehouse.read(HISTORY).count()
    assert compact_history(warehouse).count() < count_before
    assert collect_point_in_time_values(warehouse) == values_before
