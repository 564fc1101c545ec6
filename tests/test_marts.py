"""Tests for the final table, the marts, their data quality checks and the downstream dashboards."""

import pytest

from skyledger import ValidationError
from skyledger.operators import marts, records
from skyledger.operators.validation import enforce_checks
from skyledger.plans import dashboards
from skyledger.plans.incremental import merge_delivery, refresh_summary
from skyledger.plans.marts import (
    load_report,
    not_null_report,
    rebuild_final,
    rebuild_marts,
    read_stored_records,
)
from skyledger.queries import dashboards_sql
from skyledger.queries.common import create_scratch_warehouse
from skyledger.queries.dashboards import END, START
from skyledger.sources.tables import (
    DAILY_SUMMARY,
    FINAL,
    FORECAST,
    HOURLY,
    RAW,
    REJECTED_RECORDS,
)
from tests.compare import assert_same_rows, count_files_read, run_sql
from tests.rows import NAN, RUN_TS, at, day, final, forecast, make_df, obs, raw, values


def make_stacked_records(spark, hourly_rows, forecast_rows=()):
    return records.union_records(
        make_df(spark, hourly_rows),
        make_df(spark, [forecast(), *forecast_rows]).offset(1),
    )


def compute_moving_averages(records_df):
    trends_df = marts.temp_trends(
        marts.aggregate_records(records.build_staging_model(records_df))
    )
    return dict(values(trends_df, "event_date", "moving_avg_7d_actual"))


def test_moving_average_spans_seven_rows_regardless_of_date_gaps(spark):
    averages = compute_moving_averages(
        make_stacked_records(
            spark, [obs(at(days=10 * mean), float(mean)) for mean in range(1, 9)]
        )
    )
    assert (averages[day(10)], averages[day(80)]) == (1, 5)


def test_moving_average_window_counts_forecast_only_dates_and_sorts_nulls_last(spark):
    records_df = make_stacked_records(
        spark,
        [obs(at(), 4.0), obs(None, 9.0)],
        [forecast(at(days=days)) for days in range(1, 8)],
    )
    averages = compute_moving_averages(records_df)
    assert (averages[day(0)], averages[day(6)], averages[day(7)], averages[None]) == (
        4,
        4,
        None,
        9,
    )


def test_location_mean_is_weighted_by_record_not_by_day(spark):
    records_df = make_stacked_records(
        spark,
        [obs(at(0), 0.0), obs(at(1), 0.0), obs(at(2), None), obs(at(24), 9.0)],
        [forecast()],
    )
    summary_df = marts.location_summary(
        marts.aggregate_records(records.build_staging_model(records_df))
    )
    assert values(summary_df) == [(1.5, 2.5, 5, 3, 11, 0, 9, 4, 1)]


def test_empty_inputs_truncate_final_table_and_fail_row_count_checks(spark, warehouse):
    warehouse.replace(FINAL, make_df(spark, [final()]))
    warehouse.replace(RAW, make_df(spark, [raw(), raw()]))
    rebuild_final(warehouse, RUN_TS)
    assert ("raw_duplicate_keys", 1, True) in values(load_report(warehouse))
    with pytest.raises(
        ValidationError, match="hourly_rows.*daily_rows.*final_rows"
    ) as exc_info:
        enforce_checks(load_report(warehouse))
    assert "raw" not in str(exc_info.value)


def test_records_missing_time_or_coordinates_fail_not_null_checks_unless_quarantined(
    spark, warehouse
):
    warehouse.replace(HOURLY, make_df(spark, [obs(), obs(None), obs(lat=NAN)]))
    rebuild_final(warehouse, RUN_TS)
    rebuild_marts(warehouse, warehouse.read(FINAL))
    with pytest.raises(ValidationError, match="location_summary, column_name=lat"):
        enforce_checks(not_null_report(warehouse))

    rebuild_final(warehouse, RUN_TS, quarantine_unplaced=True)
    rebuild_marts(warehouse, warehouse.read(FINAL))
    assert len(enforce_checks(not_null_report(warehouse))) == 13
    assert values(warehouse.read(REJECTED_RECORDS), "reason") == [
        "no_coordinates",
        "no_time",
    ]
    assert values(spark.table("staging"), "event_date") == [day(0)]


def refresh_and_verify_summary(warehouse):
    """Refresh the summary, assert that it matches a full rebuild, and return the action for each date."""
    refresh_summary(warehouse)
    rebuilt_df = marts.daily_summary(
        marts.aggregate_records(
            records.build_staging_model(read_stored_records(warehouse))
        )
    )
    assert values(warehouse.read(DAILY_SUMMARY)) == values(rebuilt_df)
    return dict(
        values(warehouse.read_with_actions(DAILY_SUMMARY), "event_date", "action")
    )


def test_refresh_counts_late_arriving_rows_once_regardless_of_load_time(
    spark, warehouse
):
    warehouse.replace(
        HOURLY,
        make_df(
            spark, [obs(at(), 1.0), obs(at(-24)), obs(at(days=40), 2.0), obs(None, 3.0)]
        ),
    )
    warehouse.replace(FORECAST, make_df(spark, [forecast(load_ts_utc=at(10))]))
    assert set(refresh_and_verify_summary(warehouse).values()) == {"inserted"}
    april_files = warehouse.read(DAILY_SUMMARY, ["2026-04-06"]).inputFiles()

    late_rows = [
        obs(at(2), 5.0, load_ts_utc=at(7)),
        obs(at(3), load_ts_utc=at(10)),
        obs(at(24), 6.0, load_ts_utc=None),
    ]
    warehouse.append(HOURLY, make_df(spark, late_rows), ["2026-02-23", "2026-03-02"])
    unchanged = dict.fromkeys([None, day(-1), day(40)], "kept")
    assert refresh_and_verify_summary(warehouse) == {
        **unchanged,
        day(0): "updated",
        day(1): "inserted",
    }
    assert set(refresh_and_verify_summary(warehouse).values()) == {"kept"}
    assert (
        warehouse.read(DAILY_SUMMARY, ["2026-04-06"]).inputFiles() == april_files != []
    )


def test_refresh_detects_overwritten_partitions_and_adopted_files(
    spark, warehouse, tmp_path
):
    make_df(spark, [obs(at(), 1.0), obs(at(-24)), obs(at(days=40), 2.0)]).write.parquet(
        f"{tmp_path}/outside"
    )
    warehouse.adopt(HOURLY, f"{tmp_path}/outside")
    refresh_and_verify_summary(warehouse)
    warehouse.replace(HOURLY, make_df(spark, [obs(at(), 8.0)]), ["2026-02-23"])
    assert refresh_and_verify_summary(warehouse) == {day(0): "updated", day(40): "kept"}
    warehouse.create(HOURLY)
    assert refresh_and_verify_summary(warehouse) == {}


def test_merge_delivery_is_idempotent(spark, warehouse):
    for label in ("first", "second", "second"):
        merge_delivery(warehouse, make_stacked_records(spark, [obs()]), label)
    assert values(warehouse.read(DAILY_SUMMARY), "obs_count") == [2]


def test_dashboards_from_stored_marts_match_sql_and_prune_partitions(spark, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir, HOURLY, FORECAST)
    rebuild_final(warehouse, RUN_TS)
    rebuild_marts(warehouse, warehouse.read(FINAL))
    datasets = dashboards.build_datasets(warehouse, START, END)
    assert_same_rows(
        datasets["trend_series"].toArrow(),
        run_sql(dashboards_sql.DASHBOARD_TREND_SERIES, odd_dir),
    )
    assert_same_rows(
        datasets["range_series"].toArrow(),
        run_sql(dashboards_sql.DASHBOARD_RANGE_SERIES, odd_dir),
    )
    assert_same_rows(
        datasets["summary_kpis"].toArrow(),
        run_sql(dashboards_sql.DASHBOARD_SUMMARY_KPIS, odd_dir),
    )

    one_week_df = dashboards.build_datasets(warehouse, day(8), day(14))["records"]
    assert_same_rows(
        one_week_df.toArrow(), run_sql(dashboards_sql.STAGED_RECORDS_IN_RANGE, odd_dir)
    )
    assert count_files_read(one_week_df) == len(
        warehouse.read(FINAL, ["2026-03-09"]).inputFiles()
    )
