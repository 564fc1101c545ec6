"""Check each query against hand-calculated results on small synthetic inputs that cover its edge cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import sqrt

import pytest

from skyledger.queries.catalog import QUERIES
from tests.odd_data import write_data_dir
from tests.rows import (
    NAN,
    daily_archive_row,
    at,
    day,
    forecast,
    landed,
    obs,
    payload,
    raw,
    site,
    values,
    version,
)

EXAMPLES = {}
NOON_29, NOON_31 = at(12, 28), at(12, 30)


def register_example(
    name: str, columns: str, expected_rows: list, **tables: list[dict]
) -> None:
    """Register a query test case. Expected rows hold the given columns, sorted ascending with nulls first."""
    EXAMPLES[name] = tables, columns.split(), expected_rows


def asked(filter_id, start_date=None, end_date=None, lat=None, lon=None):
    return dict(
        filter_id=filter_id,
        asked_ts_utc=at(),
        lat=lat,
        lon=lon,
        start_date=start_date,
        end_date=end_date,
    )


def forecast_with_lead_time(lead_hours, pred_temp_c, target_ts=at(), **overrides):
    issued_ts = target_ts - (at(lead_hours) - at())
    return forecast(
        target_ts,
        pred_temp_c,
        **{"issued_ts_utc": issued_ts, "load_ts_utc": issued_ts, **overrides}
    )


# The first point's moving average includes the day before the range: (4 + 10) / 2.
# The point with a null coordinate is also included.
register_example(
    "dashboard_trend_series",
    "event_date avg_actual_temp moving_avg_7d_actual points",
    [(day(0), 15, 13.5, 2), (day(1), None, 7, 0)],
    hourly_obs=[
        obs(at(-1), 4.0),
        obs(at(0), 8.0),
        obs(at(1), 12.0),
        obs(at(0), 20.0, lat=None),
        obs(at(days=28)),
    ],
    forecasts=[forecast(at(24))],
)
register_example(
    "dashboard_range_series",
    "event_date min_actual_temp max_actual_temp obs_count",
    [(day(0), -3, 99, 3), (day(27), None, None, 0)],
    hourly_obs=[
        obs(at(-0.5)),
        obs(at(0), -3.0),
        obs(at(1), NAN),
        obs(at(23.9), 99.0, lon=None),
        obs(None),
    ],
    forecasts=[forecast(at(23, 27)), forecast(at(0, 28))],
)
register_example(
    "dashboard_summary_kpis",
    "avg_temp min_temp max_temp obs_count",
    [(4, 1, 10, 4)],
    hourly_obs=[
        obs(at(0), 1.0),
        obs(at(0), 1.0),
        obs(at(23, 27), 10.0),
        obs(at(5), None),
        obs(at(0, 28)),
        obs(None),
    ],
)
register_example(
    "dashboard_filter_answers",
    "filter_id obs_count avg_temp min_temp max_temp",
    [
        (1, 3, 3, 1, 6),
        (2, 0, None, None, None),
        (3, 2, 4, 2, 6),
        (4, 2, 1.5, 1, 2),
        (5, 0, None, None, None),
    ],
    hourly_obs=[
        obs(at(0), 1.0),
        obs(at(24), 2.0, lon=7.0),
        obs(at(24), 6.0, lat=None),
        obs(None),
    ],
    dashboard_filters=[
        asked(1),
        asked(2, day(1), day(0)),
        asked(3, day(1), day(1)),
        asked(4, lat=1.5, lon=NAN),
        asked(5, lat=9.0, lon=2.5),
    ],
)
# The daily average weights both points equally, (1 + 7) / 2, while the summary KPI averages all three temperatures.
register_example(
    "dashboards_from_marts",
    "filter_id event_date avg_actual_temp moving_avg_7d_actual obs_count",
    [(1, None, 3, None, 4), (1, day(0), 4, 5, 4), (2, None, None, None, 0)],
    hourly_obs=[
        obs(at(-24), 5.0),
        obs(at(0), 1.0),
        obs(at(1), 1.0),
        obs(at(2), None),
        obs(at(0), 7.0, lat=3.0),
    ],
    dashboard_filters=[asked(1, day(0)), asked(2, day(1), day(0))],
)
register_example(
    "calendar_trends",
    "event_date avg_actual_temp moving_avg_7d days_7d moving_avg_30d days_30d",
    [
        (day(0), 2, 2, 1, 2, 1),
        *[(day(offset), None, 2, 1, 2, 1) for offset in range(1, 7)],
        (day(7), None, None, 0, 2, 1),
        (day(8), 6, 6, 1, 4, 2),
    ],
    hourly_obs=[obs(at(0), 2.0), obs(at(days=8), 6.0), obs(at(days=9), NAN)],
)
# March 1, 2026 is a Sunday.
register_example(
    "period_summary",
    "grain period_start scope lat avg_actual_temp obs_count forecast_count",
    [
        ("month", day(0), "all", None, 3, 3, 1),
        ("month", day(0), "point", 1.5, 1, 2, 1),
        ("month", day(0), "point", 3, 7, 1, 0),
        ("week", day(-6), "all", None, 1, 2, 1),
        ("week", day(-6), "point", 1.5, 1, 2, 1),
        ("week", day(1), "all", None, 7, 1, 0),
        ("week", day(1), "point", 3, 7, 1, 0),
    ],
    hourly_obs=[
        obs(at(0), 1.0),
        obs(at(23), 1.0),
        obs(at(24), 7.0, lat=3.0),
        obs(lat=None),
    ],
    forecasts=[forecast()],
)
register_example(
    "temp_distribution",
    "record_type bin_low readings share cumulative_share",
    [
        ("FCST", 10, 1, 1, 1),
        ("OBS", -2, 1, 0.25, 0.25),
        ("OBS", 0, 2, 0.5, 0.75),
        ("OBS", 2, 1, 0.25, 1),
    ],
    hourly_obs=[obs(None, temp) for temp in (-0.1, 0.0, 1.99, 2.0, NAN, float("inf"))],
    forecasts=[forecast()],
)
register_example(
    "raw_duplicate_keys",
    "location_name row_count variants conflicting",
    [(None, 2, 2, True), ("Alder", 2, 1, False)],
    raw_payloads=[
        raw(),
        raw(ingest_id="other"),
        raw(location_name="alder"),
        raw("[1]", location_name=None),
        raw("[ 1]", location_name=None),
    ],
)
register_example(
    "payload_revisions",
    "obs_ts_utc deliveries changes first_temp last_temp largest_change",
    [(at(0), 4, 2, 10, 9, 4)],
    raw_payloads=[
        raw(payload([temp, 20.0]), ingest_ts_utc=at(hour))
        for hour, temp in [
            (0, 10.0),
            (1, 10.0),
            (2, 12.0),
            (2, 13.0),
            (3, None),
            (4, 9.0),
        ]
    ],
)
register_example(
    "ingest_freshness",
    "location_name missed_days status",
    [
        ("Alder", 6, "fresh"),
        ("Birch", 5, "stale"),
        ("Cedar", 7, "never"),
        ("alder", 7, "unlisted"),
    ],
    sites=[site("Alder"), site("Birch"), site("Cedar")],
    raw_payloads=[
        raw(ingest_ts_utc=at(days=29)),
        raw(location_name="Birch", ingest_ts_utc=at(-1 / 3600, 29)),
        raw(location_name="Birch", ingest_ts_utc=at(days=23)),
        raw(location_name="Cedar", ingest_ts_utc=at(days=30)),
        raw(location_name="alder", ingest_ts_utc=at(-1, 23)),
    ],
)
register_example(
    "reconcile_daily_with_hourly",
    "location_name daily_rows hourly_rows mean_diff status",
    [
        ("A", 1, 1, 1, "agrees"),
        ("B", 1, 1, 1.001, "differs"),
        ("C", 2, 1, 0, "daily_repeated"),
        ("D", 1, 1, None, "differs"),
        ("E", 0, 1, None, "daily_missing"),
        ("F", 1, 0, None, "hourly_missing"),
    ],
    hourly_obs=[*(obs(location_name=name) for name in "ABCDE"), obs(at(24))],
    daily_archive=[
        daily_archive_row(day(0), temp, location_name=name)
        for name, temp in zip("ABCCDF", [11, 11.001, 10, 10, NAN, 10])
    ],
)
register_example(
    "hourly_gaps",
    "gap_start gap_end missing_hours",
    [(at(2), at(2), 1), (at(4), at(29), 26)],
    hourly_obs=[
        obs(at(0)),
        obs(at(1.9)),
        obs(at(2), NAN),
        obs(at(3)),
        obs(at(3)),
        obs(at(30.5)),
        obs(at(40), None),
    ],
)
# A six-hour gap is interpolated, but a seven-hour gap is not.
register_example(
    "hourly_fill_gaps",
    "hour_ts temp_c origin",
    [
        (at(0), 0, "observed"),
        *[(at(hour), 2 * hour, "interpolated") for hour in range(1, 7)],
        (at(7), 14, "observed"),
        *[(at(hour), None, "missing") for hour in range(8, 15)],
        (at(15), 1, "observed"),
    ],
    hourly_obs=[
        obs(at(0), 0.0),
        obs(at(7), 99.0),
        obs(at(7.5), 14.0, load_ts_utc=at(9)),
        obs(at(15), 1.0),
    ],
)
# A jump of exactly 10.05 is not a spike. Five equal readings are not flagged as stuck, nor are six
# interrupted by an off-hour reading. Range bounds are inclusive.
register_example(
    "hourly_quality_flags",
    "obs_ts_utc measure flag",
    [
        (at(3), "temp_c", "spike"),
        *[(at(hour), "temp_c", "stuck") for hour in range(10, 16)],
        (at(31), "rel_humidity_pct", "out_of_range"),
    ],
    hourly_obs=[
        *(
            obs(at(hour), temp)
            for hour, temp in enumerate([0, 10.05, 0, 10.06, 0, *[1] * 5, *[2] * 6])
        ),
        *(obs(at(hour)) for hour in [20, 21, 22, 22.5, 23, 24, 25]),
        obs(at(30), 60.0, rel_humidity_pct=100.0),
        obs(at(31), None, rel_humidity_pct=100.1),
    ],
)
register_example(
    "rain_events",
    "start_ts end_ts wet_readings total_mm peak_mm",
    [(at(20), at(26), 2, 3, 2), (at(32.5), at(32.5), 1, 4, 4)],
    hourly_obs=[
        *(
            obs(at(hour), precip_mm=amount)
            for hour, amount in [(20, 1), (20, 1), (26, 2), (29, 9), (32.5, 4)]
        ),
        obs(at(29), precip_mm=0.0, load_ts_utc=at(40)),
    ],
)
# When the as-of time falls on the boundary between two validity intervals, the later version applies.
register_example(
    "snapshot_as_of",
    "event_ts_utc temp_c valid_versions",
    [(at(0), 2, 1), (at(1), 3, 2)],
    final_history=[
        version(at(), NOON_29, temp_c=1.0),
        version(NOON_29, temp_c=2.0),
        version(at(0), event_ts_utc=at(1), temp_c=9.0),
        version(at(5), event_ts_utc=at(1), temp_c=3.0),
        version(NOON_31, event_ts_utc=at(2)),
        version(at(), lat=NAN),
    ],
)
register_example(
    "snapshot_restated_days",
    "event_date added removed changed mean_before mean_after",
    [(day(0), 1, 1, 1, 5, 6)],
    final_history=[
        version(at(), NOON_31, temp_c=1.0),
        version(NOON_31, temp_c=2.0),
        version(at(), NOON_31, event_ts_utc=at(1), temp_c=4.0),
        version(NOON_31, event_ts_utc=at(2), temp_c=6.0),
        version(at(), event_ts_utc=at(3)),
        version(at(), event_ts_utc=at(24)),
    ],
)
register_example(
    "snapshot_key_collisions",
    "event_ts_utc record_type row_count variants problem",
    [
        (None, "OBS", 1, 1, "null_key"),
        (at(0), "OBS", 2, 1, "copies"),
        (at(1), "FCST", 3, 2, "conflict"),
    ],
    hourly_obs=[obs(None), obs(), obs(location_name="Birch"), obs(at(1))],
    forecasts=[
        forecast(),
        forecast(at(1)),
        forecast(at(1), None),
        forecast(at(1), NAN),
    ],
)
register_example(
    "latest_forecasts",
    "model_name issued_ts_utc pred_temp_c change_c issues",
    [("Gale", at(-12), 11, None, 1), ("gale", at(1), 7, 3, 3)],
    forecasts=[
        forecast_with_lead_time(9, 1.0),
        forecast_with_lead_time(5, 4.0),
        forecast_with_lead_time(5, 8.0, load_ts_utc=None),
        forecast_with_lead_time(-1, 7.0),
        forecast_with_lead_time(-2, NAN),
        forecast(model_name="Gale"),
    ],
)
register_example(
    "forecast_accuracy_by_lead",
    "lead_day forecast_count matched bias mae rmse",
    [(0, 3, 2, 1, 2, sqrt(5)), (1, 1, 1, 0, 0, 0), (2, 1, 0, None, None, None)],
    hourly_obs=[obs(), obs(), obs(temp_c=50.0, load_ts_utc=at(-1))],
    forecasts=[
        *(
            forecast_with_lead_time(lead, temp)
            for lead, temp in [(0, 99.0), (1, 13.0), (23.9, 9.0), (24, 10.0)]
        ),
        *(forecast_with_lead_time(lead, 10.0, at(1)) for lead in (1, 48)),
    ],
)
# A baseline exactly 24 hours old is included; an older one is excluded.
register_example(
    "forecast_skill_vs_persistence",
    "lead_day pairs model_mae baseline_mae skill",
    [(0, 1, 1, 4, 0.75), (2, 1, 2, 0, None)],
    hourly_obs=[obs(), obs(at(-30), 6.0), obs(at(-60))],
    forecasts=[
        forecast_with_lead_time(6, 11.0),
        forecast_with_lead_time(5.9, 30.0),
        forecast_with_lead_time(60, 12.0),
    ],
)
register_example(
    "best_model_per_point",
    "model_name mae pairs candidates",
    [("B", 1, 24, 2)],
    hourly_obs=[obs()],
    forecasts=[
        *[
            forecast_with_lead_time(48, 9.0, model_name="B"),
            forecast_with_lead_time(1, 11.0, model_name="a"),
        ]
        * 24,
        *[forecast_with_lead_time(1, 10.0, model_name="too few")] * 23,
        forecast_with_lead_time(48.1, 10.0, model_name="too few"),
    ],
)
register_example(
    "day_ahead_consensus",
    "models mean_temp median_temp spread",
    [(4, 4, 3, 8)],
    forecasts=[
        forecast_with_lead_time(30, 50.0),
        forecast_with_lead_time(24, 1.0, model_name=" GALE "),
        forecast_with_lead_time(23.9, 60.0),
        forecast_with_lead_time(24, 70.0, model_name="late", load_ts_utc=at(-23)),
        *(
            forecast_with_lead_time(24, temp, model_name=name)
            for name, temp in zip("abc", [2.0, 4.0, 9.0])
        ),
    ],
)
register_example(
    "consensus_error_by_spread",
    "models spread_from targets mae",
    [(2, 0, 1, 0.25), (2, 1, 2, 1.125)],
    hourly_obs=[obs(at(hour)) for hour in range(4)],
    forecasts=[
        forecast_with_lead_time(24, temp, at(hour), model_name=name)
        for hour, temps in enumerate([(10, 10.5), (10, 11), (7.5, 9), (3,), (1, 2)])
        for name, temp in zip("ab", temps)
    ],
)
# Ten days at 9 degrees and ten at 11 give a sample variance of 20 / 19.
register_example(
    "temp_anomaly_vs_normal",
    "obs_date normal_days normal_temp anomaly z_score",
    [(day(-1), 19, None, None, None), (day(0), 20, 10, 2, 2 / sqrt(20 / 19))],
    hourly_obs=[obs(at(-1)), obs(at(0), 12.0)],
    daily_archive=[
        *(
            daily_archive_row(date(2025, 3, day_of_month), 10.0 + (-1) ** day_of_month)
            for day_of_month in range(1, 21)
        ),
        *(
            daily_archive_row(date(2025, 2, day_of_month))
            for day_of_month in range(1, 20)
        ),
        daily_archive_row(day(-2)),
    ],
)
# The threshold is the 72nd of 80 sorted values. Two hot days are too few for a warm spell, and a missing date ends one.
register_example(
    "warm_spells",
    "start_date end_date days peak_temp threshold",
    [(day(80), day(82), 3, 32, 20)],
    daily_archive=[
        *(daily_archive_row(day(offset), 20.0) for offset in range(72)),
        *(
            daily_archive_row(day(offset), 30.0 + offset % 10)
            for offset in (80, 81, 82, 90, 91, 93, 94, 99)
        ),
    ],
)
register_example(
    "degree_days",
    "month_start days heating cooling heating_ytd cooling_ytd heating_year_before",
    [
        (date(2025, 3, 1), 1, 5, 0, 5, 0, None),
        (day(-28), 1, 8, 0, 8, 0, None),
        (day(0), 3, 1, 2, 9, 2, 5),
    ],
    daily_archive=[
        daily_archive_row(date(2025, 3, 9), 13.0),
        *(
            daily_archive_row(day(offset), temp)
            for offset, temp in [(-1, 10), (0, 17), (0, 17), (1, 18), (2, 20), (3, NAN)]
        ),
    ],
)
register_example(
    "daily_extremes_top",
    "category place location_name",
    [
        *[("coldest", rank, name) for rank, name in enumerate("Zabcd", 1)],
        *[("hottest", rank, name) for rank, name in enumerate("eZabc", 1)],
        ("wettest", 1, "e"),
    ],
    daily_archive=[
        *(daily_archive_row(day(0), location_name=name) for name in "abcdZa"),
        daily_archive_row(day(0), 11.0, location_name="e", precip_total=0.1),
    ],
)
# The earliest event arrives last. Windows are start-inclusive and end-exclusive.
register_example(
    "stream_sliding_kpis",
    "window_start obs_count avg_temp min_temp max_temp",
    [
        (at(-18), 2, 2, 2, 2),
        *[(at(hour), 3, 3, 2, 4) for hour in (-12, -6, 0)],
        (at(6), 1, 4, 4, 4),
    ],
    hourly_obs=[
        obs(at(0), 2.0, load_ts_utc=at(days=20)),
        obs(at(5.9), None),
        obs(at(6), 4.0),
    ],
)
register_example(
    "stream_observation_history",
    "version temp_c valid_from valid_to",
    [(1, 5, at(0), at(2)), (2, None, at(2), at(4)), (3, 5, at(4), None)],
    hourly_obs=[
        obs(temp_c=temp, load_ts_utc=at(hour))
        for hour, temp in [(0, 4), (0, 5), (1, 5), (2, None), (3, NAN), (4, 5)]
    ],
)
register_example(
    "stream_forecast_errors",
    "issued_ts_utc pred_temp_c temp_c forecast_error",
    [(at(-24), 9, 8, 1)],
    hourly_obs=[
        obs(),
        obs(temp_c=8.0, load_ts_utc=at(50)),
        obs(temp_c=None, load_ts_utc=at(99)),
    ],
    forecasts=[
        forecast_with_lead_time(24, 20.0),
        forecast_with_lead_time(24, 9.0, load_ts_utc=at(70)),
        forecast_with_lead_time(24.1, 1.0),
        forecast_with_lead_time(0, 1.0),
    ],
)
# Both runs create a version for Alder. Birch's latest payload is invalid in the second run, so its version stays open.
register_example(
    "daily_run_next_day",
    "lat record_type temp_c valid_from valid_to",
    [
        (1.5, "FCST", None, at(days=30), None),
        (1.5, "OBS", 1, at(days=30), at(days=31)),
        (1.5, "OBS", 2, at(days=31), None),
        (3, "OBS", 7, at(days=30), None),
    ],
    raw_payloads=[raw(payload([7.0]), location_name="Birch", lat=3.0)],
    landed_payloads=[
        landed(1, fetched_ts_utc=at(days=29), response_text=payload([1.0])),
        landed(2, fetched_ts_utc=at(days=30), response_text=payload([2.0])),
        landed(
            3, fetched_ts_utc=at(days=30), response_text="{}", location_name="Birch"
        ),
    ],
    forecasts=[forecast(), forecast(pred_temp_c=12.0, load_ts_utc=at(days=30))],
)
register_example(
    "daily_run_newest_payload",
    "event_date",
    [],
    raw_payloads=[raw()],
    landed_payloads=[landed(1, fetched_ts_utc=at(1), location_name=None)],
    forecasts=[forecast()],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected example, keyed by name. Small Spark jobs run best a few at a time."""

    def run_example(name, data_dir):
        tables, columns, _ = EXAMPLES[name]
        return values(QUERIES[name](spark, write_data_dir(tables, data_dir)), *columns)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[name][2]
    ]
    assert results[name].result() == expected
