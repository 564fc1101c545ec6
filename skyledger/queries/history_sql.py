"""DuckDB SQL equivalents of the ``history`` queries."""

from skyledger.queries.common_sql import (
    COMPLETE_RECORDS,
    RECORDS,
    RUN_TS,
    qualify_top_row,
    all_not_null,
    nan_to_null,
    without_nan,
)

_KEY = "event_ts_utc, lat, lon, record_type"
_KEY_IS_COMPLETE = all_not_null("event_ts_utc", nan_to_null("lat"), nan_to_null("lon"))
_KEY_TEXT = "event_ts_utc || '-' || lat || '-' || lon || '-' || record_type"
_VERSIONS = f"""versions AS MATERIALIZED (
    SELECT *, coalesce(valid_to, 'infinity') AS valid_until, row_number() OVER () AS id
    FROM ({without_nan("final_history", "lat", "lon", "temp_c", "pred_temp_c")}))"""


def _null_safe_equals(left: str, right: str, columns: str) -> str:
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in columns.split(", ")
    )


def _valid_at(timestamp: str) -> str:
    return f"valid_from <= '{timestamp}' AND valid_until > '{timestamp}'"


def _history_after_run(check_columns: str, close_condition: str) -> str:
    """Build SQL for the history after merging ``source``. ``close_condition`` limits which versions can be closed."""
    value_conditions = [
        f"{nan_to_null('h.' + column)} IS NOT DISTINCT FROM s.{column}"
        for column in check_columns.split(", ")
    ]
    match_condition = " AND ".join(
        [_null_safe_equals("h", "s", _KEY), *value_conditions]
    )
    return f"""
    SELECT * REPLACE (
        CASE WHEN valid_to IS NULL AND {close_condition} AND NOT EXISTS (FROM source s WHERE {match_condition})
            THEN {RUN_TS} ELSE valid_to END AS valid_to)
    FROM final_history h
    UNION ALL BY NAME
    SELECT *, md5({_KEY_TEXT} || '|' || {RUN_TS}) AS scd_id, {RUN_TS} AS updated_at, {RUN_TS} AS valid_from
    FROM source s WHERE NOT EXISTS (FROM final_history h WHERE valid_to IS NULL AND {match_condition})"""


SNAPSHOT_FINAL_TABLE = f"""
    WITH {RECORDS}, {COMPLETE_RECORDS},
    source AS (
        SELECT *, {RUN_TS} AS load_ts_utc FROM (SELECT DISTINCT {_KEY}, temp_c, pred_temp_c FROM placed)
        QUALIFY count(*) OVER (PARTITION BY {_KEY}) = 1)
    {_history_after_run("temp_c, pred_temp_c, load_ts_utc", f"EXISTS (FROM source s WHERE {_null_safe_equals('h', 's', _KEY)})")}"""

SNAPSHOT_VALUE_CHANGES = f"""
    WITH {RECORDS}, {COMPLETE_RECORDS},
    winners AS (FROM placed {qualify_top_row(_KEY, "issued_ts_utc", "load_ts_utc", "temp_c", "pred_temp_c")}),
    source AS (SELECT {_KEY}, temp_c, pred_temp_c, {RUN_TS} AS load_ts_utc FROM winners)
    {_history_after_run("temp_c, pred_temp_c", _KEY_IS_COMPLETE)}"""

SNAPSHOT_KEY_COLLISIONS = f"""
    WITH {RECORDS}
    SELECT {_KEY}, {_KEY_TEXT} AS snapshot_key, count(*) AS row_count,
        count(DISTINCT (temp_c, pred_temp_c)) AS variants,
        CASE WHEN snapshot_key IS NULL THEN 'null_key' WHEN variants > 1 THEN 'conflict' ELSE 'copies' END AS problem
    FROM records GROUP BY {_KEY} HAVING snapshot_key IS NULL OR count(*) > 1"""

SNAPSHOT_AS_OF = f"""
    WITH {_VERSIONS}
    SELECT event_ts_utc, lat, lon, temp_c, pred_temp_c, record_type, valid_from,
        count(*) OVER (PARTITION BY {_KEY}) AS valid_versions
    FROM versions WHERE {_KEY_IS_COMPLETE} AND {_valid_at("2026-03-29 12:00:00")}
    {qualify_top_row(_KEY, "valid_from", "temp_c", "pred_temp_c")}"""

SNAPSHOT_RESTATED_DAYS = f"""
    WITH {_VERSIONS},
    times AS (
        SELECT event_ts_utc, lat, lon,
            first(temp_c ORDER BY valid_from DESC, temp_c DESC NULLS LAST)
                FILTER ({_valid_at("2026-03-29 12:00:00")}) AS was,
            first(temp_c ORDER BY valid_from DESC, temp_c DESC NULLS LAST)
                FILTER ({_valid_at("2026-03-31 12:00:00")}) AS became
        FROM versions WHERE record_type = 'OBS' AND {_KEY_IS_COMPLETE} GROUP BY ALL)
    SELECT event_ts_utc::DATE AS event_date, lat, lon, count(became) FILTER (was IS NULL) AS added,
        count(was) FILTER (became IS NULL) AS removed, count(*) FILTER (was != became) AS changed,
        avg(was) AS mean_before, avg(became) AS mean_after
    FROM times GROUP BY ALL HAVING bool_or(was IS DISTINCT FROM became)"""

SNAPSHOT_AUDIT = f"""
    WITH {_VERSIONS},
    covering AS (FROM versions WHERE valid_from < valid_until),
    marked AS (
        SELECT *,
            EXISTS (FROM covering o WHERE {_null_safe_equals("o", "v", _KEY)} AND o.id != v.id
                AND o.valid_from < v.valid_until AND v.valid_from < o.valid_until) AS shares_time,
            EXISTS (FROM covering o WHERE {_null_safe_equals("o", "v", _KEY)}
                AND o.valid_from < v.valid_from AND v.valid_from <= o.valid_until) AS continues
        FROM versions v),
    counted AS (
        SELECT {_KEY}, count(*) AS versions, count(*) - count(valid_to) AS open_versions,
            count(*) FILTER (valid_until <= valid_from) AS empty_periods,
            count(*) FILTER (valid_from < valid_until AND shares_time) AS overlapping,
            greatest(count(DISTINCT valid_from) FILTER (valid_from < valid_until AND NOT continues) - 1, 0) AS holes
        FROM marked GROUP BY ALL)
    FROM counted WHERE NOT ({_KEY_IS_COMPLETE}) OR open_versions != 1 OR empty_periods + overlapping + holes > 0"""

_STATE_COLUMNS = f"{_KEY}, temp_c, pred_temp_c"

SNAPSHOT_COMPACT = f"""
    WITH {_VERSIONS},
    covering AS (FROM versions WHERE valid_from < valid_until),
    starts AS (
        FROM covering v WHERE NOT EXISTS (FROM covering o WHERE {_null_safe_equals("o", "v", _STATE_COLUMNS)}
            AND o.valid_from < v.valid_from AND v.valid_from <= o.valid_until)),
    stretches AS (
        SELECT *, (SELECT max(s.valid_from) FROM starts s
            WHERE {_null_safe_equals("s", "v", _STATE_COLUMNS)} AND s.valid_from <= v.valid_from) AS stretch
        FROM covering v)
    SELECT event_ts_utc, lat, lon, temp_c, pred_temp_c, record_type, stretch AS valid_from,
        nullif(max(valid_until), 'infinity') AS valid_to, count(*) AS versions
    FROM stretches GROUP BY {_STATE_COLUMNS}, stretch"""
