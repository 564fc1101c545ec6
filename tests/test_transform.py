"""Tests for transforming raw payloads into the hourly, daily and forecast tables."""

import pytest
from skyledger.operators import daily, payloads
from skyledger.sources.tables import DAILY, FORECAST, HOURLY, RAW
from tests.rows import (
    NAN,
    RUN_TS,
    daily_archive_row,
    at,
    day,
    forecast,
    make_df,
    obs,
    payload,
    raw,
    site,
    values,
)


def timed(*timestamps):
    return payload([1.0] * len(timestamps), hourly={"time": list(timestamps)})


# Synthetic, deliberately malformed payloads mapped to their expected validation status.
EXPECTED_PAYLOAD_STATUSES = {
    payload([None, 1e3]): "ok",
    payload(
        hourly={"cloud_cover": ["any"]}, hourly_units=[1], utc_offset_seconds="late"
    ): "ok",
    timed("2024-02-29T23:59:59", "2026-03-08T02:30"): "ok",
    payload() + " trailing": "no_hourly",
    payload([NAN]): "no_hourly",
    f"[{payload()}]": "no_hourly",
    payload().replace("hourly", "Hourly"): "no_hourly",
    '{"hourly": "{}"}': "no_hourly",
    payload(hourly={"precipitation": None}): "missing_array",
    payload(hourly={"precipitation": "[1, 2]", "wind_speed_10m": []}): "missing_array",
    payload(["x", "y"], hourly={"precipitation": [1]}): "unequal_arrays",
    payload([]): "empty_arrays",
    timed("2026-02-29T00:00"): "bad_time",
    timed("2026-03-01T24:00"): "bad_time",
    timed("2026-03-01T00:00Z"): "bad_time",
    timed("2026-03-01T00:00\n"): "bad_time",
    timed("2026-03-01T00:00,2026-03-01T01:00"): "bad_time",
    timed("2026-03-01T00:00", ""): "bad_time",
    timed("2026-03-01T00:00", None): "bad_time",
    payload(["x"], hourly={"time": [20260301]}): "bad_time",
    payload(["NaN"]): "bad_value",
    payload([1, "2"]): "bad_value",
    payload([[1]]): "bad_value",
}


def test_large_payload_is_processed_without_truncation(spark):
    raw_df = make_df(
        spark,
        [raw(payload([float(hour) for hour in range(40_000)], note="x\\" * 50_000))],
    )
    hourly_df = payloads.explode_payload_hours(payloads.parse_payloads(raw_df))
    assert hourly_df.selectExpr(
        "count_if(temp_c = hour_index)", "max(obs_ts_utc)"
    ).first() == (40_000, at(39_999))
    assert payloads.detect_schema_drift(raw_df).count() == 7


def test_units_and_utc_offset_are_converted_only_when_normalizing(spark):
    units = {"temperature_2m": "°F", "wind_speed_10m": "km/h", "precipitation": "feet"}
    parsed_df = payloads.parse_payloads(
        make_df(
            spark, [raw(payload([212], hourly_units=units, utc_offset_seconds=7200))]
        )
    )
    columns = ["obs_ts_utc", "temp_c", "rel_humidity_pct", "wind_speed_ms", "precip_mm"]
    assert values(payloads.explode_payload_hours(parsed_df), *columns) == [
        (at(), 212, 50, 3.6, 1)
    ]
    assert values(payloads.normalize_payload_hours(parsed_df), *columns) == [
        (at(-2), 100, 50, 1, None)
    ]


def test_daily_rollup_skips_missing_values_and_defaults_precipitation_to_zero(spark):
    hourly_rows = [
        obs(at(hour), temp, precip_mm=None)
        for hour, temp in enumerate([10.0, 20.0, None, NAN])
    ]
    daily_df = daily.daily_rollup(
        make_df(spark, [*hourly_rows, obs(temp_c=99.0, lat=NAN)]), RUN_TS
    )
    assert values(daily_df) == [("Alder", day(0), 20, 10, 15, 0, 2, RUN_TS)]


def test_local_day_has_23_hours_when_dst_starts(spark):
    hourly_rows = [
        obs(at(hour, 7), location_name=name)
        for hour in range(-24, 48)
        for name in ("East", "Offset", "Short")
    ]
    zones = {"East": "America/New_York", "Offset": "-05:00", "Short": "PST"}
    daily_df = daily.local_days(
        make_df(spark, hourly_rows),
        make_df(spark, [site(name, tz_name=tz) for name, tz in zones.items()]),
    )
    assert values(
        daily_df.filter(daily_df.local_date == day(7)),
        "location_name",
        "zone_used",
        "readings",
    ) == [
        ("East", "America/New_York", 23),
        ("Offset", "UTC", 24),
        ("Short", "UTC", 24),
    ]
