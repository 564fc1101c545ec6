"""Tests for the station, extremes, comfort and forecast reports, using cases that can be verified by hand."""

import math
from datetime import date

import pytest

from skyledger.operators import (
    comfort,
    dashboards,
    extremes,
    marts,
    records,
    stations,
    verification,
)
from tests.rows import (
    NAN,
    daily_archive_row,
    at,
    day,
    forecast,
    make_df,
    obs,
    site,
    values,
)


def test_positions_track_move_and_return_and_ignore_outliers(spark):
    lats = [0.0, 0.0, 1.0, 0.0]
    hourly_rows = [
        obs(at(hour, day_offset), lat=lat)
        for day_offset, lat in enumerate(lats)
        for hour in (0, 1)
    ]
    positions_df = stations.positions(
        make_df(spark, [*hourly_rows, obs(at(5, 1), lat=50.0), obs(lat=NAN), obs(None)])
    )
    one_degree_km = pytest.approx(math.radians(6371))
    assert values(positions_df, "first_date", "days", "moved_km") == [
        (day(0), 2, None),
        (day(2), 1, one_degree_km),
        (day(3), 1, one_degree_km),
    ]


def test_clock_offset_detects_local_times_stored_as_utc(spark):
    def make_diurnal_cycle(name, warmest_hour, temp_range):
        temps = [
            10 + temp_range / 2 * math.cos((hour - warmest_hour) * math.tau / 24)
            for hour in range(24)
        ]
        return [
            obs(at(hour), temp, location_name=name, lon=135.0)
            for hour, temp in enumerate(temps)
        ]

    hourly_rows = (
        make_diurnal_cycle("In UTC", 6, 8)
        + make_diurnal_cycle("Local", 15, 8)
        + make_diurnal_cycle("Flat", 0, 0)
        + make_diurnal_cycle("Part", 6, 8)[1:]
    )
    offsets_df = stations.estimate_clock_offsets(
        make_df(spark, [*hourly_rows, hourly_rows[0] | {"temp_c": 999.0}])
    )
    offsets = dict(values(offsets_df, "location_name", "offset_hours"))
    assert offsets == pytest.approx({"In UTC": 0, "Local": 9, "Flat": None})


def test_load_delays_ignore_later_corrections(spark):
    load_days_by_hour = {0: [1, 9], 1: [1], 2: [1], 3: [4, 4]}
    hourly_rows = [
        obs(at(hour), load_ts_utc=at(days=load_day))
        for hour in load_days_by_hour
        for load_day in load_days_by_hour[hour]
    ]
    assert values(stations.compute_load_delays(make_df(spark, hourly_rows))) == [
        (day(0), 1, 3, 0.75),
        (day(0), 4, 1, 1),
    ]


def test_broken_records_exclude_ties_and_compare_within_calendar_month(spark):
    temps = {
        date(2024, 3, 1): 20.0,
        date(2024, 3, 2): 20.0,
        date(2024, 7, 1): 35.0,
        date(2025, 3, 1): 21.0,
    }
    result_df = extremes.broken_records(
        make_df(spark, [daily_archive_row(*reading) for reading in temps.items()]),
        min_days=1,
    )
    assert values(result_df) == [
        ("Alder", date(2025, 3, 1), "hottest", 21, 20, date(2024, 3, 1))
    ]


def test_missing_precipitation_ends_dry_spell_and_invalidates_five_day_total(spark):
    precip_totals = [0.0, 0.9, NAN, 0.0, 0.0, 0.0, 1.0, 12.0]
    daily_rows = [
        daily_archive_row(day(offset), -1.0, precip_total=mm)
        for offset, mm in enumerate(precip_totals)
    ]
    (indices,) = extremes.yearly_indices(
        make_df(
            spark,
            [*daily_rows, *daily_rows, daily_archive_row(day(9), precip_total=50.0)],
        )
    ).collect()
    assert (
        indices.days,
        indices.frost_days,
        indices.wet_days,
        indices.heavy_rain_days,
    ) == (9, 8, 3, 2)
    assert (indices.longest_dry_spell, indices.wettest_five_days_mm) == (3, 13)


def test_apparent_temperature_rises_with_humidity_and_falls_with_wind(spark):
    hot_humid_row = obs(at(0), 30.0, rel_humidity_pct=100.0, wind_speed_ms=0.0)
    cold_windy_row = obs(at(1), 0.0, rel_humidity_pct=0.0, wind_speed_ms=20.0)
    invalid_rows = [obs(at(2), rel_humidity_pct=101.0), obs(at(3), wind_speed_ms=None)]
    (summary,) = comfort.comfort_days(
        make_df(spark, [hot_humid_row, cold_windy_row, *invalid_rows])
    ).collect()
    assert summary[2:] == pytest.approx((2, -18, 39.96, 30, 1, 1), abs=0.01)


def test_clustered_points_do_not_bias_tile_mean(spark):
    clustered_rows = [
        obs(temp_c=20.0, lon=-179.5 + step / 100) for step in range(9)
    ] + [obs(temp_c=20.0, lon=180.0)]
    staged_df = records.build_staging_model(
        records.to_observation_records(
            make_df(spark, [*clustered_rows, obs(temp_c=10.0, lon=-176.0)])
        )
    )
    tiles_df = dashboards.build_temperature_map(marts.aggregate_records(staged_df), [5])
    assert values(tiles_df) == [(day(0), 5, 0, -180, 11, pytest.approx(15))]


def test_frost_scores_ignore_true_negatives(spark):
    outcomes = [(-1.0, -2.0), (-1.0, 0.0), (0.0, -2.0), (3.0, -2.0), (5.0, 5.0)]
    forecasts_df = make_df(
        spark,
        [forecast(at(hour), predicted) for hour, (predicted, _) in enumerate(outcomes)],
    )
    hourly_df = make_df(
        spark, [obs(at(hour), observed) for hour, (_, observed) in enumerate(outcomes)]
    )
    assert values(verification.compute_frost_scores(forecasts_df, hourly_df)) == [
        ("gale", 0, 5, 1, 2, 1, 1 / 3, 1 / 2, 1 / 4)
    ]


def test_gridded_forecast_is_scored_at_nearest_site(spark):
    forecasts_df = make_df(
        spark, [forecast(lat=1.6, pred_temp_c=13.0), forecast(lat=3.0)]
    )
    hourly_df = make_df(spark, [obs(), obs(temp_c=0.0, location_name="Birch")])
    sites_df = make_df(spark, [site("Alder"), site("Birch", 1.75)])
    assert values(
        verification.compute_accuracy_at_nearest_site(forecasts_df, hourly_df, sites_df)
    ) == [("gale", 10, 1, 3, 3)]
