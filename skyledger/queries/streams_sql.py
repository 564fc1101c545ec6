"""DuckDB SQL equivalents of the ``streams`` queries, computed in batch over the full input."""

from skyledger.queries.common_sql import (
    ACTUALS,
    CURRENT_HOURS,
    DAILY_AGGREGATES,
    FCST,
    KPIS,
    OBS,
    COMPLETE_RECORDS,
    RECORDS,
    qualify_top_row,
    all_not_null,
    build_trends_query,
)
from skyledger.queries.forecasts_sql import ISSUES
from skyledger.queries.payloads_sql import MERGED_RAW, LATEST_HOURS

STREAM_INGEST_MERGE = f"WITH {MERGED_RAW} SELECT * EXCLUDE (action) FROM merged"

STREAM_HOURLY_FROM_RAW = f"WITH {LATEST_HOURS} FROM newest_hours"

STREAM_INGEST_SILENCES = """
    WITH ingests AS (
        SELECT DISTINCT location_name, ingest_ts_utc AS last_seen FROM raw_payloads WHERE location_name IS NOT NULL),
    waits AS (
        SELECT *, lead(last_seen) OVER (PARTITION BY location_name ORDER BY last_seen) AS resumed_at,
            date_diff('microsecond', last_seen, coalesce(resumed_at, max(last_seen) OVER ())) AS micros
        FROM ingests)
    SELECT location_name, last_seen, resumed_at, micros // 1000000 AS silent_seconds
    FROM waits WHERE micros > 26 * 3600e6"""

STREAM_DAILY_ROLLUP = f"""
    WITH {OBS}, {CURRENT_HOURS}
    SELECT location_name, obs_ts_utc::DATE AS obs_date, {DAILY_AGGREGATES}, count(*) AS readings
    FROM current_hours GROUP BY location_name, obs_date"""

STREAM_TEMP_TRENDS = (
    f"WITH {RECORDS}, {COMPLETE_RECORDS} {build_trends_query('placed')}"
)

STREAM_SLIDING_KPIS = f"""
    WITH {OBS},
    windows AS (
        SELECT *, time_bucket(INTERVAL 6 HOUR, obs_ts_utc) - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM obs WHERE {all_not_null("obs_ts_utc", "lat", "lon")})
    SELECT lat, lon, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS obs_count, {KPIS}
    FROM windows GROUP BY lat, lon, window_start"""

STREAM_OBSERVATION_HISTORY = f"""
    WITH {OBS},
    loads AS (
        SELECT lat, lon, obs_ts_utc, load_ts_utc, max(temp_c) AS temp_c
        FROM obs WHERE {all_not_null("obs_ts_utc", "lat", "lon")} GROUP BY ALL),
    changes AS (
        FROM loads WINDOW in_order AS (PARTITION BY lat, lon, obs_ts_utc ORDER BY load_ts_utc)
        QUALIFY row_number() OVER in_order = 1 OR temp_c IS DISTINCT FROM lag(temp_c) OVER in_order)
    SELECT lat, lon, obs_ts_utc, (row_number() OVER in_order)::INT AS version, temp_c,
        load_ts_utc AS valid_from, lead(load_ts_utc) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY lat, lon, obs_ts_utc ORDER BY load_ts_utc)"""

STREAM_FORECAST_INTAKE = f"""
    WITH {FCST}
    FROM (SELECT * REPLACE (lower(trim(model_name, ' ')) AS model_name) FROM fcst)
    WHERE {all_not_null("lat", "lon", "pred_temp_c")} AND model_name != '' AND issued_ts_utc <= forecast_ts_utc
    {qualify_top_row("forecast_ts_utc, issued_ts_utc, lat, lon, model_name",
                  "load_ts_utc", "pred_temp_c", "model_version")}"""

STREAM_FORECAST_ERRORS = f"""
    WITH {OBS}, {FCST}, {ACTUALS}, {ISSUES}
    SELECT i.lat, i.lon, forecast_ts_utc, model_name, issued_ts_utc, pred_temp_c, temp_c,
        pred_temp_c - temp_c AS forecast_error
    FROM issues i JOIN actuals a ON a.lat = i.lat AND a.lon = i.lon AND obs_ts_utc = forecast_ts_utc
    WHERE issued_ts_utc < forecast_ts_utc AND issued_ts_utc >= forecast_ts_utc - INTERVAL 24 HOUR"""
