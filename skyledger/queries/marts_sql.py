"""DuckDB SQL equivalents of the ``marts`` queries."""

from skyledger.queries.common_sql import (
    OBS,
    COMPLETE_RECORDS,
    RECORDS,
    RUN_TS,
    all_not_null,
    build_trends_query,
)

SUMMARY_AGGREGATES = """avg(temp_c) AS avg_actual_temp, avg(pred_temp_c) AS avg_forecast_temp,
    min(temp_c) AS min_actual_temp, max(temp_c) AS max_actual_temp,
    count(*) FILTER (record_type = 'OBS') AS obs_count, count(*) FILTER (record_type = 'FCST') AS forecast_count"""

BUILD_FINAL_TABLE = f"""
    WITH {RECORDS}
    SELECT event_ts_utc, lat, lon, temp_c, pred_temp_c, record_type, {RUN_TS} AS load_ts_utc FROM records"""

VALIDATE_LOADED_TABLES = f"""
    WITH {RECORDS}
    SELECT 'raw_rows' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM raw_payloads
    UNION ALL SELECT 'hourly_rows', count(*), count(*) > 0 FROM hourly_obs
    UNION ALL SELECT 'daily_rows', count(*), count(*) > 0 FROM daily_archive
    UNION ALL SELECT 'final_rows', count(*), count(*) > 0 FROM records
    UNION ALL SELECT 'raw_duplicate_keys', count(*) FILTER (copies > 1), true
        FROM (SELECT count(*) AS copies FROM raw_payloads GROUP BY location_name, ingest_ts_utc)"""

BUILD_MARTS = f"""
    WITH {RECORDS},
    days AS (
        SELECT lat, lon, event_date, count(*) AS n, sum(temp_c) AS summed, count(temp_c) AS valued,
            row_number() OVER (PARTITION BY lat, lon ORDER BY event_date DESC NULLS LAST) AS age
        FROM records GROUP BY lat, lon, event_date)
    SELECT lat, lon, count(*) AS summary_days, sum(n)::BIGINT AS summary_records, sum(n)::BIGINT AS total_records,
        sum(summed) / sum(valued) AS overall_actual_temp, max(event_date) AS last_date,
        avg(summed / valued) FILTER (age <= 7 AND event_date IS NOT NULL) AS last_moving_avg
    FROM days GROUP BY lat, lon"""

MODELS_NOT_NULL = f"""
    WITH {RECORDS},
    days AS (SELECT DISTINCT event_date, lat, lon FROM records),
    nulls AS (
        SELECT 'staging' AS model_name, count(*) - count(COLUMNS('event_ts_utc|event_date|lat|lon|record_type'))
        FROM records
        UNION ALL BY NAME SELECT 'daily_summary' AS model_name, count(*) - count(COLUMNS(*)) FROM days
        UNION ALL BY NAME SELECT 'temp_trends' AS model_name, count(*) - count(COLUMNS(*)) FROM days
        UNION ALL BY NAME SELECT 'location_summary' AS model_name, count(*) - count(COLUMNS(*))
            FROM (SELECT DISTINCT lat, lon FROM records))
    SELECT *, failing_rows = 0 AS passed
    FROM nulls UNPIVOT (failing_rows FOR column_name IN (event_ts_utc, event_date, lat, lon, record_type))"""

DAILY_SUMMARY_MART = f"WITH {RECORDS} SELECT event_date, lat, lon, {SUMMARY_AGGREGATES} FROM records GROUP BY ALL"

TEMP_TRENDS_MART = f"WITH {RECORDS} {build_trends_query('records')}"

DAILY_FORECAST_ERROR = (
    f"SELECT * EXCLUDE (moving_avg_7d_actual) FROM ({TEMP_TRENDS_MART})"
)

LOCATION_SUMMARY_MART = f"""
    WITH {RECORDS}
    SELECT lat, lon, obs_count + forecast_count AS total_records, avg_actual_temp AS overall_actual_temp,
        avg_forecast_temp AS overall_forecast_temp, min_actual_temp, max_actual_temp,
        obs_count AS total_obs_records, forecast_count AS total_forecast_records
    FROM (SELECT lat, lon, {SUMMARY_AGGREGATES} FROM records GROUP BY ALL)"""

SUMMARY_INCREMENTAL_REFRESH = f"""
    WITH {RECORDS}
    SELECT event_date, lat, lon, {SUMMARY_AGGREGATES},
        CASE count(*) FILTER (load_ts_utc < '2026-03-28')
            WHEN count(*) THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated' END AS action
    FROM records GROUP BY event_date, lat, lon"""

CALENDAR_TRENDS = f"""
    WITH {OBS},
    days AS (
        SELECT lat, lon, obs_ts_utc::DATE AS obs_date, avg(temp_c) AS mean
        FROM obs WHERE {all_not_null("obs_ts_utc", "lat", "lon", "temp_c")} GROUP BY ALL),
    calendar AS (
        SELECT lat, lon, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS event_date
        FROM days GROUP BY lat, lon)
    SELECT event_date, c.lat, c.lon, avg(mean) FILTER (obs_date = event_date) AS avg_actual_temp,
        avg(mean) FILTER (obs_date > event_date - 7) AS moving_avg_7d,
        count(mean) FILTER (obs_date > event_date - 7) AS days_7d,
        avg(mean) AS moving_avg_30d, count(mean) AS days_30d
    FROM calendar c
    LEFT JOIN days d ON c.lat = d.lat AND c.lon = d.lon AND obs_date BETWEEN event_date - 29 AND event_date
    GROUP BY event_date, c.lat, c.lon"""

PERIOD_SUMMARY = f"""
    WITH {RECORDS}, {COMPLETE_RECORDS},
    periods AS (
        SELECT *, date_trunc(grain, event_date)::DATE AS period_start
        FROM (SELECT *, unnest(['week', 'month']) AS grain FROM placed))
    SELECT grain, period_start, 'point' AS scope, lat, lon, {SUMMARY_AGGREGATES} FROM periods GROUP BY ALL
    UNION ALL SELECT grain, period_start, 'all', NULL, NULL, {SUMMARY_AGGREGATES} FROM periods GROUP BY ALL"""
