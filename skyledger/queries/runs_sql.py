"""DuckDB SQL equivalents of the ``runs`` queries."""

from skyledger.queries.common_sql import (
    FCST,
    COMPLETE_RECORDS,
    RUN_TS,
    UNIONED_RECORDS,
    qualify_top_row,
    all_not_null,
    build_trends_query,
    without_nan,
)
from skyledger.queries.marts_sql import BUILD_FINAL_TABLE, SUMMARY_AGGREGATES
from skyledger.queries.payloads_sql import (
    DECIMAL_PATTERN,
    MERGED_RAW,
    build_latest_per_location_cte,
    build_payload_ctes,
)

_LATEST_PAYLOAD_CTES = f"""{build_payload_ctes("newest")},
    obs AS (SELECT *, {RUN_TS} AS load_ts_utc FROM ({without_nan("hours", "lat", "lon")})),
    {FCST}, {UNIONED_RECORDS}, {COMPLETE_RECORDS}"""
_RUN_CTES = (
    f"{MERGED_RAW}, {build_latest_per_location_cte('merged')}, {_LATEST_PAYLOAD_CTES}"
)
_SUCCESS_CONDITION = f"EXISTS (FROM accepted) AND EXISTS (FROM obs WHERE {all_not_null('location_name', 'lat', 'lon')})"

DAILY_RUN = f"WITH {_RUN_CTES} {build_trends_query('placed')}"

DAILY_RUN_NEWEST_PAYLOAD = f"""
    WITH {MERGED_RAW},
    newest AS (FROM merged {qualify_top_row("true", "ingest_ts_utc", "location_name", "response_json", "lat", "lon")}),
    {_LATEST_PAYLOAD_CTES}
    SELECT event_date, lat, lon, {SUMMARY_AGGREGATES} FROM placed WHERE {_SUCCESS_CONDITION} GROUP BY ALL"""

_FIRST_RUN_TS = f"{RUN_TS} - INTERVAL 1 DAY"
_KEY = "event_ts_utc, lat, lon, record_type"


def _build_snapshot_source_query(
    run_ts: str, arrival_filter: str, new_ingest_filter: str
) -> str:
    """Build the subquery for the rows that one run snapshots into the history table.

    ``arrival_filter`` is a predicate template applied to the fetch and load timestamps. The result is empty unless
    at least one accepted response matches ``new_ingest_filter``.
    """
    return f"""(
    WITH landed_payloads AS (FROM main.landed_payloads WHERE {arrival_filter.format("fetched_ts_utc")}),
    forecasts AS (FROM main.forecasts WHERE {arrival_filter.format("load_ts_utc")}), {_RUN_CTES}
    SELECT *, {run_ts} AS load_ts_utc
    FROM (SELECT DISTINCT event_ts_utc, lat, lon, temp_c, pred_temp_c, record_type FROM placed)
    WHERE {_SUCCESS_CONDITION} AND EXISTS (FROM accepted WHERE {new_ingest_filter})
    QUALIFY count(*) OVER (PARTITION BY {_KEY}) = 1)"""


DAILY_RUN_NEXT_DAY = f"""
    SELECT *, md5(concat_ws('-', {_KEY}) || '|' || load_ts_utc) AS scd_id,
        load_ts_utc AS updated_at, load_ts_utc AS valid_from,
        lead(load_ts_utc) OVER (PARTITION BY {_KEY} ORDER BY load_ts_utc) AS valid_to
    FROM ({_build_snapshot_source_query(_FIRST_RUN_TS, "{} < " + _FIRST_RUN_TS, "true")}
        UNION ALL {_build_snapshot_source_query(RUN_TS, "true", f"ingest_ts_utc >= {_FIRST_RUN_TS}")})"""

DAILY_RUN_RESTART = f"""
    WITH {_RUN_CTES}
    SELECT 'raw' AS table_name, count(*) AS row_count FROM merged
    UNION ALL SELECT 'hourly', count(*) FROM obs
    UNION ALL SELECT 'daily', count(DISTINCT (location_name, obs_ts_utc::DATE))
        FROM obs WHERE {all_not_null("lat", "lon")}
    UNION ALL SELECT 'final', count(*) FROM placed
    UNION ALL SELECT 'daily_summary', count(DISTINCT (event_date, lat, lon)) FROM placed
    UNION ALL SELECT 'temp_trends', count(DISTINCT (event_date, lat, lon)) FROM placed
    UNION ALL SELECT 'location_summary', count(DISTINCT (lat, lon)) FROM placed"""

DAILY_RUN_REJECTS = f"""
    WITH {_RUN_CTES},
    rejects AS (
        SELECT 'rejected_responses' AS table_name, CASE WHEN coalesce(response_text, '') = '' THEN 'no_body'
            WHEN NOT json_valid(response_text) THEN 'bad_json'
            WHEN regexp_full_match(lat_text, {DECIMAL_PATTERN}) THEN 'bad_lon' ELSE 'bad_lat' END AS reason
        FROM landed_payloads ANTI JOIN accepted USING (file_id)
        UNION ALL SELECT 'rejected_payloads', verdict FROM checked WHERE verdict != 'ok'
        UNION ALL SELECT 'rejected_records', if(event_ts_utc IS NULL, 'no_time', 'no_coordinates')
            FROM records WHERE NOT ({all_not_null("event_ts_utc", "lat", "lon")})
        UNION ALL SELECT 'rejected_versions', 'conflict'
            FROM (SELECT DISTINCT event_ts_utc, lat, lon, record_type, temp_c, pred_temp_c FROM placed)
            QUALIFY count(*) OVER (PARTITION BY event_ts_utc, lat, lon, record_type) > 1)
    SELECT *, count(*) AS row_count FROM rejects GROUP BY table_name, reason"""

_SCHEMA_SOURCES = {
    "raw": "FROM raw_payloads",
    "raw_stage": "FROM raw_payloads",
    "hourly": "FROM hourly_obs",
    "daily": "FROM daily_archive",
    "forecast": "FROM forecasts",
    "final": BUILD_FINAL_TABLE,
}

SETUP_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, (row_number() OVER ())::INT AS column_position,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {source_query})"""
    for table, source_query in _SCHEMA_SOURCES.items()
)
