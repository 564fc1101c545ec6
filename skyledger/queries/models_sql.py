"""DuckDB SQL for the rows scored by ``models``, excluding the model output columns."""

from skyledger.queries.common_sql import (
    ACTUALS,
    ARCHIVE,
    FCST,
    OBS,
    qualify_top_row,
    newest,
    all_not_null,
)
from skyledger.queries.forecasts_sql import ISSUES

LATER_ISSUES = f"""
    WITH {FCST}, {ISSUES}
    SELECT lat, lon, model_name, issued_ts_utc, forecast_ts_utc, pred_temp_c FROM issues
    WHERE issued_ts_utc < forecast_ts_utc AND issued_ts_utc >= '2026-03-17'"""

LATER_CONSENSUS_INPUTS = f"""
    WITH {FCST},
    votes AS (
        FROM fcst WHERE {all_not_null("lat", "lon", "model_name", "pred_temp_c")}
            AND issued_ts_utc <= forecast_ts_utc - INTERVAL 6 HOUR AND forecast_ts_utc >= '2026-03-17'
        {qualify_top_row("lat, lon, forecast_ts_utc, model_name", "issued_ts_utc", "load_ts_utc", "pred_temp_c")})
    SELECT lat, lon, forecast_ts_utc, count(*) AS models, avg(pred_temp_c) AS plain_mean FROM votes GROUP BY ALL"""

NEXT_DAY_CASES = f"""
    WITH {OBS}, {ACTUALS}
    SELECT obs_ts_utc + INTERVAL 1 DAY AS forecast_ts_utc, obs_ts_utc::DATE + INTERVAL 1 DAY AS issued_ts_utc,
        lat, lon, 'inhouse' AS model_name, temp_c AS baseline_temp_c
    FROM actuals WHERE obs_ts_utc::DATE BETWEEN '2026-03-23' AND '2026-03-30'"""

RAIN_DAYS = f"""
    WITH {ARCHIVE}, amounts AS ({newest("archive", "precip_total", "location_name", "obs_date")})
    SELECT location_name, obs_date, precip_total >= 1 AS wet FROM amounts
    WHERE obs_date >= '2025-10-01' AND (location_name, obs_date - 1) IN (SELECT location_name, obs_date FROM amounts)"""
