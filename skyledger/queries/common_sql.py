"""DuckDB SQL fragments shared by the reference queries.

The SQL favours obvious correctness over performance and expects one view per input table.
"""

RUN_TS = "TIMESTAMP '2026-04-01 00:00:00'"


def nan_to_null(column: str) -> str:
    """Return SQL converting NaN to null. DuckDB may optimize ``isnan`` away, as Parquet statistics exclude NaN."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def without_nan(table: str, *columns: str) -> str:
    """Return a query over ``table`` that replaces NaN with null in ``columns``."""
    replacements = ", ".join(f"{nan_to_null(column)} AS {column}" for column in columns)
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def qualify_top_row(keys: str, *order_by: str) -> str:
    """Return a QUALIFY clause that keeps the first row per key, sorted by ``order_by`` descending with nulls last."""
    ordering = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {ordering}) = 1"


def all_not_null(*columns: str) -> str:
    """Return a predicate requiring all ``columns`` to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def newest(source: str, value_col: str, *keys: str) -> str:
    """Return a query for the most recently loaded non-null value per key, excluding keys that contain nulls."""
    keys_sql = ", ".join(keys)
    return f"""SELECT {keys_sql}, {value_col} FROM {source} WHERE {all_not_null(*keys, value_col)}
        {qualify_top_row(keys_sql, "load_ts_utc", value_col)}"""


def distance_km(a: str, b: str) -> str:
    """Return SQL for the great-circle distance between the coordinates of two table aliases."""
    return f"""(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({a}.lat - {b}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({a}.lon - {b}.lon) / 2), 2)))))"""


VALID_COORDINATES = f"{nan_to_null('lat')} BETWEEN -90 AND 90 AND {nan_to_null('lon')} BETWEEN -180 AND 180"

_HOURLY_DOUBLES = [
    "lat",
    "lon",
    "temp_c",
    "rel_humidity_pct",
    "wind_speed_ms",
    "precip_mm",
]
_DAILY_DOUBLES = ["temp_max", "temp_min", "temp_mean", "precip_total", "wind_speed_avg"]

OBS = f"obs AS ({without_nan('hourly_obs', *_HOURLY_DOUBLES)})"
FCST = f"fcst AS ({without_nan('forecasts', 'lat', 'lon', 'pred_temp_c')})"
ARCHIVE = f"archive AS ({without_nan('daily_archive', *_DAILY_DOUBLES)})"
ACTUALS = f"actuals AS ({newest('obs', 'temp_c', 'lat', 'lon', 'obs_ts_utc')})"

UNIONED_RECORDS = """records AS (
    SELECT obs_ts_utc AS event_ts_utc, obs_ts_utc::DATE AS event_date, lat, lon, temp_c,
        NULL::DOUBLE AS pred_temp_c, 'OBS' AS record_type, load_ts_utc, NULL::TIMESTAMP AS issued_ts_utc
    FROM obs
    UNION ALL
    SELECT forecast_ts_utc, forecast_ts_utc::DATE, lat, lon, NULL, pred_temp_c, 'FCST', load_ts_utc,
        issued_ts_utc
    FROM fcst)"""
RECORDS = f"{OBS}, {FCST}, {UNIONED_RECORDS}"
COMPLETE_RECORDS = (
    f"placed AS (FROM records WHERE {all_not_null('event_ts_utc', 'lat', 'lon')})"
)

CURRENT_HOURS = f"""current_hours AS (
    FROM obs WHERE {all_not_null("location_name", "obs_ts_utc")}
    {qualify_top_row("location_name, obs_ts_utc", "load_ts_utc", "temp_c", "wind_speed_ms", "precip_mm",
                  "rel_humidity_pct", "lat", "lon")})"""

DAILY_AGGREGATES = """max(temp_c) AS temp_max, min(temp_c) AS temp_min, avg(temp_c) AS temp_mean,
    coalesce(sum(precip_mm), 0) AS precip_total, avg(wind_speed_ms) AS wind_speed_avg"""

KPIS = "avg(temp_c) AS avg_temp, min(temp_c) AS min_temp, max(temp_c) AS max_temp"


def build_trends_query(source: str) -> str:
    """Return a query that computes the trends mart from the records in ``source``."""
    return f"""
    SELECT event_date, lat, lon, avg(temp_c) AS avg_actual_temp, avg(pred_temp_c) AS avg_forecast_temp,
        avg(pred_temp_c) - avg(temp_c) AS forecast_error,
        avg(avg(temp_c)) OVER (PARTITION BY lat, lon ORDER BY event_date NULLS LAST ROWS 6 PRECEDING)
            AS moving_avg_7d_actual
    FROM {source} GROUP BY event_date, lat, lon"""
