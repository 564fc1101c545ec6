"""Builders for small test tables. Each row has sensible defaults, so tests override only the relevant fields."""

import json
from datetime import date, datetime, timedelta

from skyledger import schemas
from skyledger.session import create_local_df

NAN = float("nan")
START_TS = datetime(2026, 3, 1)
RUN_TS = datetime(2026, 4, 1)

_SCHEMAS = [
    schemas.LANDED_PAYLOADS,
    schemas.RAW,
    schemas.HOURLY,
    schemas.DAILY,
    schemas.FORECAST,
    schemas.FINAL,
    schemas.HISTORY,
    schemas.SITES,
    schemas.DASHBOARD_FILTERS,
]


def at(hours: float = 0, days: float = 0) -> datetime:
    return START_TS + timedelta(hours=hours, days=days)


def day(offset: int) -> date:
    return START_TS.date() + timedelta(days=int(offset))


def make_df(spark, rows: list[dict]):
    """Create a DataFrame using the schema whose column names match the first row's keys."""
    schema = next(schema for schema in _SCHEMAS if set(schema.names) == set(rows[0]))
    return create_local_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def values(df, *columns: str) -> list:
    """Collect the given columns (default: all) as tuples, sorted nulls first. Return scalars if only one is given."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def payload(
    temps=(10.0, 20.0),
    first: datetime = START_TS,
    hourly: dict | None = None,
    **extra_fields
) -> str:
    arrays = {
        "time": [
            (first + timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M")
            for hour in range(len(temps))
        ],
        "temperature_2m": list(temps),
        "relative_humidity_2m": [50] * len(temps),
        "wind_speed_10m": [3.6] * len(temps),
        "precipitation": [1.0] * len(temps),
    }
    return json.dumps({"hourly": arrays | (hourly or {}), **extra_fields})


def landed(file_id: int, **overrides) -> dict:
    row = dict(
        file_id=file_id,
        fetched_ts_utc=START_TS,
        location_name="Alder",
        lat_text="1.5",
        lon_text="2.5",
    )
    return (
        row | dict(api_url="https://feed.invalid/", response_text=payload()) | overrides
    )


def raw(response_json: str | None = None, **overrides) -> dict:
    row = dict(
        ingest_id=None,
        ingest_ts_utc=START_TS,
        location_name="Alder",
        lat=1.5,
        lon=2.5,
        api_url=None,
    )
    return (
        row
        | dict(response_json=payload() if response_json is None else response_json)
        | overrides
    )


def obs(time=START_TS, temp_c=10.0, **overrides) -> dict:
    row = dict(
        location_name="Alder",
        obs_ts_utc=time,
        lat=1.5,
        lon=2.5,
        temp_c=temp_c,
        rel_humidity_pct=50.0,
    )
    return (
        row | dict(wind_speed_ms=2.0, precip_mm=0.0, load_ts_utc=START_TS) | overrides
    )


def daily_archive_row(obs_date, temp_mean=10.0, **overrides) -> dict:
    row = dict(
        location_name="Alder",
        obs_date=obs_date,
        temp_max=temp_mean,
        temp_min=temp_mean,
        temp_mean=temp_mean,
    )
    return (
        row
        | dict(precip_total=0.0, wind_speed_avg=2.0, load_ts_utc=START_TS)
        | overrides
    )


def forecast(target_ts=START_TS, pred_temp_c=11.0, **overrides) -> dict:
    issued_ts = (target_ts or START_TS) - timedelta(hours=12)
    row = dict(
        forecast_ts_utc=target_ts,
        issued_ts_utc=issued_ts,
        lat=1.5,
        lon=2.5,
        pred_temp_c=pred_temp_c,
    )
    return (
        row
        | dict(model_name="gale", model_version="1", load_ts_utc=issued_ts)
        | overrides
    )


def final(time=START_TS, temp_c=10.0, **overrides) -> dict:
    row = dict(
        event_ts_utc=time,
        lat=1.5,
        lon=2.5,
        temp_c=temp_c,
        pred_temp_c=None,
        record_type="OBS",
    )
    return row | dict(load_ts_utc=START_TS) | overrides


def version(valid_from, valid_to=None, **overrides) -> dict:
    return (
        final()
        | dict(
            scd_id="v", updated_at=valid_from, valid_from=valid_from, valid_to=valid_to
        )
        | overrides
    )


def site(location_name: str, lat=1.5, lon=2.5, tz_name=None) -> dict:
    return dict(location_name=location_name, lat=lat, lon=lon, tz_name=tz_name)
