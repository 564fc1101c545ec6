"""DuckDB SQL equivalents of the ``forecasts`` queries."""

from skyledger.queries.common_sql import (
    ACTUALS,
    FCST,
    OBS,
    qualify_top_row,
    newest,
    all_not_null,
)
from skyledger.queries.places_sql import FORECAST_NEAREST_SITE

ISSUES = f"issues AS ({newest('fcst', 'pred_temp_c', 'lat', 'lon', 'model_name', 'forecast_ts_utc', 'issued_ts_utc')})"

_PAIRS = f"""{OBS}, {FCST}, {ACTUALS},
    pairs AS (
        SELECT f.*, a.temp_c, pred_temp_c - a.temp_c AS miss,
            (date_diff('microsecond', issued_ts_utc, forecast_ts_utc) // 86400000000)::INT AS lead_day
        FROM fcst f LEFT JOIN actuals a ON a.lat = f.lat AND a.lon = f.lon AND a.obs_ts_utc = forecast_ts_utc
        WHERE {all_not_null("f.lat", "f.lon", "pred_temp_c")} AND issued_ts_utc < forecast_ts_utc)"""

LATEST_FORECASTS = f"""
    WITH {FCST}, {ISSUES}
    SELECT lat, lon, model_name, forecast_ts_utc, issued_ts_utc, temps[-1] AS pred_temp_c,
        temps[-1] - temps[-2] AS change_c, len(temps) AS issues
    FROM (
        SELECT lat, lon, model_name, forecast_ts_utc, max(i.issued_ts_utc) AS issued_ts_utc,
            list(pred_temp_c ORDER BY i.issued_ts_utc) AS temps
        FROM issues i GROUP BY ALL)"""

DAY_AHEAD_CONSENSUS = f"""
    WITH {FCST},
    votes AS (
        FROM fcst
        WHERE {all_not_null("lat", "lon", "model_name", "pred_temp_c")}
            AND issued_ts_utc <= forecast_ts_utc - INTERVAL 24 HOUR
            AND load_ts_utc <= forecast_ts_utc - INTERVAL 24 HOUR
        {qualify_top_row("lat, lon, forecast_ts_utc, lower(trim(model_name, ' '))",
                      "issued_ts_utc", "load_ts_utc", "pred_temp_c")})
    SELECT lat, lon, forecast_ts_utc, count(*) AS models, avg(pred_temp_c) AS mean_temp,
        median(pred_temp_c) AS median_temp, max(pred_temp_c) - min(pred_temp_c) AS spread
    FROM votes GROUP BY ALL"""

FORECAST_ACCURACY_BY_LEAD = f"""
    WITH {_PAIRS}
    SELECT model_name, model_version, lead_day, count(*) AS forecast_count, count(miss) AS matched,
        avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM pairs GROUP BY ALL"""

FORECAST_SKILL_VS_PERSISTENCE = f"""
    WITH {_PAIRS}
    SELECT model_name, lead_day, count(*) AS pairs, avg(abs(miss)) AS model_mae,
        avg(abs(b.temp_c - p.temp_c)) AS baseline_mae, 1 - model_mae / nullif(baseline_mae, 0) AS skill
    FROM pairs p ASOF JOIN actuals b ON p.lat = b.lat AND p.lon = b.lon AND p.issued_ts_utc >= b.obs_ts_utc
    WHERE {all_not_null("model_name", "p.temp_c")} AND b.obs_ts_utc >= issued_ts_utc - INTERVAL 24 HOUR
    GROUP BY model_name, lead_day"""

BEST_MODEL_PER_POINT = f"""
    WITH {_PAIRS},
    scores AS (
        SELECT lat, lon, model_name, avg(abs(miss)) AS mae, count(*) AS pairs
        FROM pairs WHERE {all_not_null("model_name", "miss")} AND issued_ts_utc >= forecast_ts_utc - INTERVAL 48 HOUR
        GROUP BY ALL HAVING count(*) >= 24),
    best AS (
        SELECT *, count(*) OVER (PARTITION BY lat, lon) AS candidates FROM scores
        QUALIFY mae <= min(mae) OVER (PARTITION BY lat, lon) + 1e-9)
    FROM best QUALIFY model_name = min(model_name) OVER (PARTITION BY lat, lon)"""

FROST_FORECAST_SCORES = f"""
    WITH {_PAIRS}
    SELECT model_name, lead_day, count(*) AS pairs, count(*) FILTER (pred_temp_c < 0 AND temp_c < 0) AS hits,
        count(*) FILTER (pred_temp_c >= 0 AND temp_c < 0) AS misses,
        count(*) FILTER (pred_temp_c < 0 AND temp_c >= 0) AS false_alarms,
        avg((pred_temp_c < 0)::INT) FILTER (temp_c < 0) AS hit_rate,
        avg((temp_c >= 0)::INT) FILTER (pred_temp_c < 0) AS false_alarm_ratio,
        avg((greatest(pred_temp_c, temp_c) < 0)::INT) FILTER (least(pred_temp_c, temp_c) < 0) AS threat_score
    FROM pairs WHERE {all_not_null("model_name", "temp_c")} GROUP BY model_name, lead_day"""

CONSENSUS_ERROR_BY_SPREAD = f"""
    WITH {OBS}, {ACTUALS}
    SELECT models, floor(spread)::BIGINT AS spread_from, count(*) AS targets, avg(abs(mean_temp - temp_c)) AS mae
    FROM ({DAY_AHEAD_CONSENSUS}) c JOIN actuals a ON a.lat = c.lat AND a.lon = c.lon AND obs_ts_utc = forecast_ts_utc
    WHERE models > 1 GROUP BY ALL"""

NEAREST_SITE_ACCURACY = f"""
    WITH {OBS}, {FCST}, at_sites AS ({newest("obs", "temp_c", "location_name", "obs_ts_utc")})
    SELECT model_name, 5 * floor(distance_km / 5)::BIGINT AS distance_from_km, count(*) AS pairs,
        avg(pred_temp_c - temp_c) AS bias, avg(abs(pred_temp_c - temp_c)) AS mae
    FROM fcst JOIN ({FORECAST_NEAREST_SITE}) n USING (lat, lon)
    JOIN at_sites s ON s.location_name = n.location_name AND obs_ts_utc = forecast_ts_utc
    WHERE {all_not_null("model_name", "pred_temp_c")} AND issued_ts_utc < forecast_ts_utc GROUP BY ALL"""

# Exact counts for the values that ``approx_forecast_coverage`` estimates.
EXACT_COVERAGE = f"""
    WITH {FCST}, rows AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM fcst)
    SELECT model_name, grain, date_trunc(grain, forecast_ts_utc)::DATE AS period_start, count(*) AS forecast_count,
        count(DISTINCT (lat, lon)) AS points, count(DISTINCT (lat, lon, forecast_ts_utc)) AS targets
    FROM rows WHERE {all_not_null("lat", "lon", "model_name", "forecast_ts_utc")} GROUP BY ALL ORDER BY ALL"""
