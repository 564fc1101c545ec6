"""Reference DuckDB SQL for the ``dashboards`` queries."""

from skyledger.queries.common_sql import (
    KPIS,
    OBS,
    VALID_COORDINATES,
    RECORDS,
    RUN_TS,
    all_not_null,
    build_trends_query,
    without_nan,
)

_IN_RANGE = "BETWEEN DATE '2026-03-01' AND DATE '2026-03-28'"

STAGED_RECORDS_IN_RANGE = f"""
    WITH {RECORDS}
    SELECT * EXCLUDE (issued_ts_utc) REPLACE ({RUN_TS} AS load_ts_utc)
    FROM records WHERE event_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'"""

DASHBOARD_TREND_SERIES = f"""
    WITH {RECORDS}, trends AS ({build_trends_query("records")})
    SELECT event_date, avg(t.avg_actual_temp) AS avg_actual_temp,
        avg(t.moving_avg_7d_actual) AS moving_avg_7d_actual, count(t.avg_actual_temp) AS points
    FROM trends t WHERE event_date {_IN_RANGE} GROUP BY event_date"""

DASHBOARD_RANGE_SERIES = f"""
    WITH {RECORDS}
    SELECT event_date, min(temp_c) AS min_actual_temp, max(temp_c) AS max_actual_temp,
        count(*) FILTER (record_type = 'OBS') AS obs_count
    FROM records WHERE event_date {_IN_RANGE} GROUP BY event_date"""

DASHBOARD_SUMMARY_KPIS = f"""
    WITH {OBS} SELECT {KPIS}, count(*) AS obs_count FROM obs WHERE obs_ts_utc::DATE {_IN_RANGE}"""

DASHBOARD_FILTER_ANSWERS = f"""
    WITH {OBS},
    days AS (
        SELECT obs_ts_utc::DATE AS obs_date, lat, lon, count(*) AS n, count(temp_c) AS valued, {KPIS}
        FROM obs WHERE obs_ts_utc IS NOT NULL GROUP BY ALL)
    SELECT filter_id, coalesce(sum(n), 0)::BIGINT AS obs_count, sum(d.avg_temp * valued) / sum(valued) AS avg_temp,
        min(d.min_temp) AS min_temp, max(d.max_temp) AS max_temp
    FROM ({without_nan("dashboard_filters", "lat", "lon")}) f
    LEFT JOIN days d ON coalesce(f.lat = d.lat, f.lat IS NULL) AND coalesce(f.lon = d.lon, f.lon IS NULL)
        AND coalesce(obs_date >= start_date, true) AND coalesce(obs_date <= end_date, true)
    GROUP BY filter_id"""

TEMP_DISTRIBUTION = f"""
    WITH {RECORDS},
    bins AS (
        SELECT lat, lon, record_type, floor(coalesce(temp_c, pred_temp_c) / 2) * 2 + 0 AS bin_low,
            count(*) AS readings
        FROM records WHERE isfinite(coalesce(temp_c, pred_temp_c)) AND isfinite(lat) AND isfinite(lon)
        GROUP BY ALL)
    SELECT *, readings / sum(readings) OVER series AS share,
        sum(readings) OVER (series ORDER BY bin_low) / sum(readings) OVER series AS cumulative_share
    FROM bins WINDOW series AS (PARTITION BY lat, lon, record_type)"""

DASHBOARD_TEMPERATURE_MAP = f"""
    WITH {OBS},
    days AS (
        SELECT obs_ts_utc::DATE AS event_date, lat, lon, avg(temp_c) AS mean
        FROM obs WHERE {all_not_null("obs_ts_utc", "temp_c")} AND {VALID_COORDINATES} GROUP BY ALL),
    cells AS (
        SELECT event_date, if(lat = 90, 89, floor(lat)) AS y, if(lon = 180, -180, floor(lon)) AS x,
            count(*) AS n, avg(mean) AS mean
        FROM days GROUP BY ALL)
    SELECT event_date, tile_degrees, (floor(y / tile_degrees) * tile_degrees)::BIGINT AS south,
        (floor(x / tile_degrees) * tile_degrees)::BIGINT AS west, sum(n)::BIGINT AS points,
        sum(mean * area) / sum(area) AS avg_temp
    FROM (SELECT *, sin(radians(y + 1)) - sin(radians(y)) AS area, unnest([1, 5, 30]) AS tile_degrees FROM cells)
    GROUP BY ALL"""

DASHBOARDS_FROM_MARTS = f"""
    WITH {RECORDS}, filters AS ({without_nan("dashboard_filters", "lat", "lon")}),
    marts AS (
        SELECT event_date, lat, lon, avg(temp_c) AS mean, sum(temp_c) AS summed, count(temp_c) AS valued,
            min(temp_c) AS lowest, max(temp_c) AS highest, count(*) FILTER (record_type = 'OBS') AS observed,
            avg(avg(temp_c)) OVER (PARTITION BY lat, lon ORDER BY event_date ROWS 6 PRECEDING) AS moving
        FROM records WHERE event_date IS NOT NULL GROUP BY event_date, lat, lon),
    matches AS (
        SELECT filter_id, m.* FROM filters f, marts m
        WHERE (f.lat IS NULL OR f.lat = m.lat) AND (f.lon IS NULL OR f.lon = m.lon)
            AND event_date BETWEEN coalesce(start_date, event_date) AND coalesce(end_date, event_date))
    SELECT filter_id, event_date, avg(mean) AS avg_actual_temp, avg(moving) AS moving_avg_7d_actual,
        min(lowest) AS min_actual_temp, max(highest) AS max_actual_temp, sum(observed)::BIGINT AS obs_count
    FROM matches GROUP BY ALL
    UNION ALL
    SELECT filter_id, NULL, sum(summed) / sum(valued), NULL, min(lowest), max(highest),
        coalesce(sum(observed), 0)::BIGINT
    FROM filters LEFT JOIN matches USING (filter_id) GROUP BY filter_id"""
