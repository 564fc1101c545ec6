"""DuckDB SQL equivalents of the ``observations`` queries."""

from skyledger.queries.common_sql import (
    ARCHIVE,
    CURRENT_HOURS,
    DAILY_AGGREGATES,
    OBS,
    VALID_COORDINATES,
    RUN_TS,
    distance_km,
    qualify_top_row,
    newest,
    all_not_null,
)
from skyledger.queries.payloads_sql import LATEST_HOURS

_HOUR_TEMPS = f"""{OBS},
    by_hour AS (SELECT *, date_trunc('hour', obs_ts_utc) AS hour_ts FROM obs),
    temps AS ({newest("by_hour", "temp_c", "location_name", "hour_ts")})"""

DAILY_ROLLUP = f"""
    WITH {OBS}
    SELECT location_name, obs_ts_utc::DATE AS obs_date, {DAILY_AGGREGATES}, {RUN_TS} AS load_ts_utc
    FROM obs WHERE {all_not_null("location_name", "obs_ts_utc", "lat", "lon")}
    GROUP BY location_name, obs_date, lat, lon"""

HOURLY_UPSERT_FROM_RAW = f"""
    WITH {OBS}, {LATEST_HOURS},
    changes AS (
        SELECT n.*, if(max(o.load_ts_utc) IS NULL, 'inserted', 'updated') AS action
        FROM newest_hours n LEFT JOIN obs o USING (location_name, obs_ts_utc)
        GROUP BY ALL HAVING coalesce(n.ingest_ts_utc > max(o.load_ts_utc), true))
    SELECT *, 'kept' AS action FROM obs ANTI JOIN changes USING (location_name, obs_ts_utc)
    UNION ALL FROM changes"""

DAILY_ARCHIVE_UPSERT = f"""
    WITH {OBS}, {ARCHIVE}, {CURRENT_HOURS},
    days AS (
        SELECT location_name, obs_ts_utc::DATE AS obs_date, {DAILY_AGGREGATES}, {RUN_TS} AS load_ts_utc
        FROM current_hours GROUP BY location_name, obs_date)
    SELECT *, 'kept' AS action FROM archive ANTI JOIN days USING (location_name, obs_date)
    UNION ALL SELECT *, 'updated' FROM days SEMI JOIN archive USING (location_name, obs_date)
    UNION ALL SELECT *, 'inserted' FROM days ANTI JOIN archive USING (location_name, obs_date)"""

RECONCILE_DAILY_WITH_HOURLY = f"""
    WITH {OBS}, {ARCHIVE},
    d AS (
        SELECT location_name, obs_date, count(*) AS n, [max(temp_max), min(temp_min), avg(temp_mean)] AS temps
        FROM archive GROUP BY ALL),
    h AS (
        SELECT location_name, obs_ts_utc::DATE AS obs_date, count(*) AS n,
            [max(temp_c), min(temp_c), avg(temp_c)] AS temps
        FROM obs WHERE location_name IS NOT NULL GROUP BY ALL)
    SELECT location_name, obs_date, coalesce(d.n, 0) AS daily_rows, coalesce(h.n, 0) AS hourly_rows,
        d.temps[1] - h.temps[1] AS max_diff, d.temps[2] - h.temps[2] AS min_diff,
        d.temps[3] - h.temps[3] AS mean_diff,
        CASE WHEN d.n IS NULL THEN 'daily_missing' WHEN h.n IS NULL THEN 'hourly_missing'
            WHEN d.n > 1 THEN 'daily_repeated'
            WHEN list_bool_or([(pair[1] IS NULL) != (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 1.0001
                FOR pair IN list_zip(d.temps, h.temps)]) THEN 'differs'
            ELSE 'agrees' END AS status
    FROM d FULL JOIN h USING (location_name, obs_date)
    WHERE obs_date IN (SELECT obs_date FROM d INTERSECT SELECT obs_date FROM h)"""

LOCAL_DAY_ROLLUP = f"""
    WITH {OBS}, {CURRENT_HOURS},
    zones AS (SELECT location_name, tz_name FROM sites WHERE tz_name IN (SELECT name FROM pg_timezone_names())),
    zoned AS (SELECT *, coalesce(tz_name, 'UTC') AS zone_used FROM current_hours LEFT JOIN zones USING (location_name))
    SELECT location_name, timezone(zone_used, timezone('UTC', obs_ts_utc))::DATE AS local_date, zone_used,
        count(*) AS readings, {DAILY_AGGREGATES}
    FROM zoned GROUP BY location_name, local_date, zone_used"""

HOURLY_GAPS = f"""
    WITH {_HOUR_TEMPS},
    steps AS (SELECT *, lead(hour_ts) OVER (PARTITION BY location_name ORDER BY hour_ts) AS next_ts FROM temps)
    SELECT location_name, hour_ts + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
        date_diff('hour', hour_ts, next_ts) - 1 AS missing_hours
    FROM steps WHERE missing_hours > 0"""

HOURLY_FILL_GAPS = f"""
    WITH {_HOUR_TEMPS},
    grid AS (
        SELECT location_name, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
        FROM temps GROUP BY location_name),
    flanked AS (
        SELECT g.*, a.temp_c AS temp_before, b.temp_c AS temp_after,
            date_diff('hour', a.hour_ts, g.hour_ts) AS gone, date_diff('hour', a.hour_ts, b.hour_ts) AS span
        FROM grid g
        ASOF JOIN temps a ON g.location_name = a.location_name AND g.hour_ts >= a.hour_ts
        ASOF JOIN temps b ON g.location_name = b.location_name AND g.hour_ts <= b.hour_ts)
    SELECT location_name, hour_ts,
        CASE WHEN span = 0 THEN temp_before
            WHEN span <= 7 THEN temp_before + (temp_after - temp_before) * gone / span END AS temp_c,
        CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 THEN 'interpolated' ELSE 'missing' END AS origin
    FROM flanked"""

HOURLY_QUALITY_FLAGS = f"""
    WITH {OBS},
    long AS (FROM obs UNPIVOT (reading FOR measure IN (temp_c, rel_humidity_pct, wind_speed_ms, precip_mm))),
    readings AS ({newest("long", "reading", "location_name", "obs_ts_utc", "measure")}),
    temps AS (
        SELECT *, (lag(reading) OVER in_order, lag(obs_ts_utc) OVER in_order + INTERVAL 1 HOUR)
            IS DISTINCT FROM (reading, obs_ts_utc) AS starts_run
        FROM readings WHERE measure = 'temp_c'
        WINDOW in_order AS (PARTITION BY location_name ORDER BY obs_ts_utc)),
    runs AS (SELECT *, sum(starts_run::INT) OVER (PARTITION BY location_name ORDER BY obs_ts_utc) AS run FROM temps)
    SELECT location_name, obs_ts_utc, measure, 'out_of_range' AS flag, reading FROM readings
    WHERE CASE measure WHEN 'temp_c' THEN reading NOT BETWEEN -90 AND 60
        WHEN 'rel_humidity_pct' THEN reading NOT BETWEEN 0 AND 100 ELSE reading < 0 END
    UNION ALL
    SELECT t.location_name, t.obs_ts_utc, t.measure, 'spike', t.reading FROM temps t
    JOIN temps a ON a.location_name = t.location_name AND a.obs_ts_utc = t.obs_ts_utc - INTERVAL 1 HOUR
    JOIN temps b ON b.location_name = t.location_name AND b.obs_ts_utc = t.obs_ts_utc + INTERVAL 1 HOUR
    WHERE t.reading - greatest(a.reading, b.reading) > 10.05 OR least(a.reading, b.reading) - t.reading > 10.05
    UNION ALL
    SELECT location_name, obs_ts_utc, measure, 'stuck', reading FROM runs
    QUALIFY count(*) OVER (PARTITION BY location_name, run) >= 6"""

RAIN_EVENTS = f"""
    WITH {OBS}, amounts AS ({newest("obs", "precip_mm", "location_name", "obs_ts_utc")}),
    wet AS (
        SELECT *, obs_ts_utc - lag(obs_ts_utc) OVER (PARTITION BY location_name ORDER BY obs_ts_utc) AS pause
        FROM amounts WHERE precip_mm > 0),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 6 HOUR)
            OVER (PARTITION BY location_name ORDER BY obs_ts_utc) AS number
        FROM wet)
    SELECT location_name, min(obs_ts_utc) AS start_ts, max(obs_ts_utc) AS end_ts, count(*) AS wet_readings,
        sum(precip_mm) AS total_mm, max(precip_mm) AS peak_mm
    FROM numbered GROUP BY location_name, number"""

FELT_TEMPERATURE_DAYS = f"""
    WITH {OBS}, {CURRENT_HOURS},
    felt AS (
        SELECT *, 17.27 * temp_c / (237.7 + temp_c) AS warmth,
            temp_c + 0.33 * 6.105 * exp(warmth) * rel_humidity_pct / 100 - 0.7 * wind_speed_ms - 4 AS felt,
            warmth + ln(nullif(rel_humidity_pct, 0) / 100) AS moisture
        FROM current_hours
        WHERE temp_c BETWEEN -90 AND 60 AND rel_humidity_pct BETWEEN 0 AND 100 AND wind_speed_ms >= 0)
    SELECT location_name, obs_ts_utc::DATE AS obs_date, count(*) AS readings, min(felt) AS felt_min,
        max(felt) AS felt_max, max(237.7 * moisture / (17.27 - moisture)) AS dew_point_max,
        count(*) FILTER (felt >= 32) AS hot_readings, count(*) FILTER (felt <= -13) AS cold_readings
    FROM felt GROUP BY ALL"""

LOCATION_POSITIONS = f"""
    WITH counted AS (
        SELECT location_name, obs_ts_utc::DATE AS obs_date, lat, lon, count(*) AS n
        FROM hourly_obs WHERE {all_not_null("location_name", "obs_ts_utc")} AND {VALID_COORDINATES} GROUP BY ALL),
    days AS (FROM counted {qualify_top_row("location_name, obs_date", "n", "lat", "lon")}),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY obs_date)
            - row_number() OVER (PARTITION BY location_name, lat, lon ORDER BY obs_date) AS stay
        FROM days),
    stays AS (
        SELECT location_name, lat, lon, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS days
        FROM numbered GROUP BY location_name, lat, lon, stay)
    SELECT s.*, if(b.lat IS NULL, NULL, {distance_km("s", "b")}) AS moved_km
    FROM stays s ASOF LEFT JOIN stays b ON b.location_name = s.location_name AND s.first_date > b.first_date"""

CLOCK_OFFSET_CHECK = f"""
    WITH {OBS},
    hours AS (
        SELECT location_name, lat, lon, radians(15 * hour(obs_ts_utc) + lon - 225) AS from_peak, avg(temp_c) AS mean
        FROM obs WHERE {all_not_null("location_name", "obs_ts_utc")} AND {VALID_COORDINATES} AND temp_c BETWEEN -90 AND 60
        GROUP BY ALL),
    waves AS (
        SELECT location_name, lat, lon, regr_slope(mean, sin(from_peak)) AS s, regr_slope(mean, cos(from_peak)) AS c
        FROM hours GROUP BY ALL HAVING count(*) = 24)
    SELECT location_name, lat, lon, 2 * sqrt(s * s + c * c) AS daily_swing,
        if(daily_swing >= 0.1, degrees(atan2(s, c)) / 15, NULL) AS offset_hours
    FROM waves"""

OBSERVATION_LOAD_DELAYS = f"""
    WITH arrivals AS (
        SELECT obs_ts_utc::DATE AS obs_date, (min(load_ts_utc)::DATE - obs_ts_utc::DATE)::INT AS days_late
        FROM hourly_obs WHERE {all_not_null("location_name", "obs_ts_utc")} GROUP BY location_name, obs_ts_utc),
    ranked AS (SELECT *, cume_dist() OVER (PARTITION BY obs_date ORDER BY days_late) AS share FROM arrivals)
    SELECT obs_date, days_late, count(*) AS observations, max(share) AS complete_share FROM ranked GROUP BY ALL"""
