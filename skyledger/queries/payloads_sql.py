"""DuckDB SQL equivalents of the ``payloads`` queries."""

from skyledger.queries.common_sql import (
    DAILY_AGGREGATES,
    RUN_TS,
    qualify_top_row,
    all_not_null,
    nan_to_null,
    without_nan,
)


def build_payload_ctes(source: str) -> str:
    """Build the CTEs ``checked`` (raw rows with a validation result) and ``hours`` (flattened valid payloads)."""
    return rf"""
    documents AS (SELECT *, try_cast(response_json AS JSON) AS doc FROM {source}),
    outlines AS (
        SELECT *, json_extract(doc, ['$.hourly.time', '$.hourly.temperature_2m',
            '$.hourly.relative_humidity_2m', '$.hourly.wind_speed_10m', '$.hourly.precipitation']) AS parts
        FROM documents),
    listed AS (SELECT *, [json_extract(part, '$[*]') FOR part IN parts] AS lists FROM outlines),
    checked AS (
        SELECT *, CASE
            WHEN json_type(doc, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
            WHEN len([part FOR part IN parts IF json_type(part) = 'ARRAY']) < 5 THEN 'missing_array'
            WHEN len(list_distinct([len(items) FOR items IN lists])) > 1 THEN 'unequal_arrays'
            WHEN len(lists[1]) = 0 THEN 'empty_arrays'
            WHEN len(lists[1]) > len([item FOR item IN lists[1]
                IF regexp_full_match(item ->> '$', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){{1,2}}')
                AND try_cast(left(item ->> '$', 10) AS DATE) IS NOT NULL]) THEN 'bad_time'
            WHEN len([item FOR item IN flatten(lists[2:5])
                IF json_type(item) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')]) > 0 THEN 'bad_value'
            ELSE 'ok' END AS verdict
        FROM listed),
    described AS (
        SELECT * EXCLUDE (doc, parts, response_json), doc -> 'hourly_units' AS units,
            CASE WHEN json_type(doc, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT')
                THEN (doc ->> 'utc_offset_seconds')::BIGINT ELSE 0 END AS utc_offset
        FROM checked WHERE verdict = 'ok'),
    hours AS (
        SELECT location_name, ingest_ts_utc, (unnest(range(len(lists[1]))))::INT AS hour_index,
            left((unnest(lists[1]) ->> '$') || ':00', 19)::TIMESTAMP AS obs_ts_utc, lat, lon,
            (unnest(lists[2]) ->> '$')::DOUBLE AS temp_c,
            (unnest(lists[3]) ->> '$')::DOUBLE AS rel_humidity_pct,
            (unnest(lists[4]) ->> '$')::DOUBLE AS wind_speed_ms,
            (unnest(lists[5]) ->> '$')::DOUBLE AS precip_mm, units, utc_offset
        FROM described)"""


DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+) *'"
_HAS_POINT = all_not_null(nan_to_null("lat"), nan_to_null("lon"))
_MEASURES = "temp_c, rel_humidity_pct, wind_speed_ms, precip_mm"

MERGED_RAW = f"""
    accepted AS (
        SELECT file_id, location_name, date_trunc('second', fetched_ts_utc) AS ingest_ts_utc,
            try_cast(trim(lat_text) AS DOUBLE) AS lat, try_cast(trim(lon_text) AS DOUBLE) AS lon,
            response_text AS response_json
        FROM landed_payloads
        WHERE json_valid(response_text)
            AND regexp_full_match(lat_text, {DECIMAL_PATTERN}) AND regexp_full_match(lon_text, {DECIMAL_PATTERN})),
    staged AS (
        FROM accepted
        QUALIFY location_name IS NULL OR file_id = max(file_id) OVER (PARTITION BY location_name, ingest_ts_utc)),
    merged AS (
        SELECT r.ingest_id, ingest_ts_utc, location_name,
            if(s.file_id IS NULL, r.lat, s.lat) AS lat, if(s.file_id IS NULL, r.lon, s.lon) AS lon, r.api_url,
            coalesce(s.response_json, r.response_json) AS response_json,
            CASE WHEN s.file_id IS NULL THEN 'kept' WHEN r.response_json IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
        FROM raw_payloads r FULL JOIN staged s USING (location_name, ingest_ts_utc))"""


def build_latest_per_location_cte(source: str) -> str:
    """Build the ``newest`` CTE, which selects the latest raw row per non-null location name."""
    return f"""newest AS (FROM {source} WHERE location_name IS NOT NULL
        {qualify_top_row("location_name", "ingest_ts_utc", "response_json", "lat", "lon", "ingest_id", "api_url")})"""


LATEST_HOURS = f"""{build_payload_ctes("raw_payloads")},
    newest_hours AS (
        SELECT location_name, obs_ts_utc, lat, lon, {_MEASURES}, ingest_ts_utc
        FROM ({without_nan("hours", "lat", "lon")}) WHERE location_name IS NOT NULL
        {qualify_top_row("location_name, obs_ts_utc", "ingest_ts_utc", "temp_c", "wind_speed_ms", "precip_mm",
                      "rel_humidity_pct", "lat", "lon")})"""

STAGE_LANDED_PAYLOADS = f"""
    WITH {MERGED_RAW} SELECT file_id, ingest_ts_utc, location_name, lat, lon, response_json FROM staged"""

NEWEST_RAW_PER_LOCATION = (
    f"WITH {build_latest_per_location_cte('raw_payloads')} FROM newest"
)

INGEST_LANDED_PAYLOADS = f"WITH {MERGED_RAW} FROM merged"

TRANSFORM_NEWEST_PAYLOAD = f"""
    WITH newest AS (
        FROM raw_payloads {qualify_top_row("1", "ingest_ts_utc", "location_name", "response_json", "lat", "lon")}),
    {build_payload_ctes("newest")}
    SELECT location_name, obs_ts_utc, lat, lon, {_MEASURES}, {RUN_TS} AS load_ts_utc FROM hours"""

TRANSFORM_EACH_LOCATION = f"""
    WITH {build_latest_per_location_cte("raw_payloads")}, {build_payload_ctes("newest")}
    SELECT location_name, obs_ts_utc::DATE AS obs_date, {DAILY_AGGREGATES}, {RUN_TS} AS load_ts_utc
    FROM hours WHERE {_HAS_POINT} GROUP BY location_name, obs_date"""

CHECK_PAYLOADS = f"""
    WITH {build_payload_ctes("raw_payloads")}
    SELECT location_name, ingest_ts_utc, verdict, if(verdict = 'ok', len(lists[1]), NULL)::INT AS hour_count
    FROM checked"""

FLATTEN_ALL_PAYLOADS = f"""
    WITH {build_payload_ctes("raw_payloads")}
    SELECT location_name, ingest_ts_utc, hour_index, obs_ts_utc, obs_ts_utc::DATE AS obs_date, lat, lon,
        {_MEASURES}
    FROM hours"""

CONVERT_TO_UTC_AND_METRIC = f"""
    WITH {build_payload_ctes("raw_payloads")}
    SELECT location_name, ingest_ts_utc, obs_ts_utc - to_seconds(utc_offset) AS obs_ts_utc,
        CASE coalesce(units ->> 'temperature_2m', '°C')
            WHEN '°C' THEN temp_c WHEN '°F' THEN (temp_c - 32) / 1.8 END AS temp_c,
        CASE coalesce(units ->> 'relative_humidity_2m', '%')
            WHEN '%' THEN rel_humidity_pct END AS rel_humidity_pct,
        CASE coalesce(units ->> 'wind_speed_10m', 'm/s') WHEN 'm/s' THEN wind_speed_ms
            WHEN 'km/h' THEN wind_speed_ms / 3.6 WHEN 'mph' THEN wind_speed_ms * 0.44704 END AS wind_speed_ms,
        CASE coalesce(units ->> 'precipitation', 'mm')
            WHEN 'mm' THEN precip_mm WHEN 'inch' THEN precip_mm * 25.4 END AS precip_mm
    FROM hours"""

PAYLOAD_HOURS_AS_FORECASTS = f"""
    WITH {build_payload_ctes("raw_payloads")}
    SELECT obs_ts_utc - to_seconds(utc_offset) AS forecast_ts_utc, ingest_ts_utc AS issued_ts_utc, lat, lon,
        max(if((units ->> 'temperature_2m') = '°F', (temp_c - 32) / 1.8, temp_c)) AS pred_temp_c,
        'provider' AS model_name, NULL::VARCHAR AS model_version, {RUN_TS} AS load_ts_utc
    FROM hours
    WHERE {_HAS_POINT} AND temp_c IS NOT NULL AND forecast_ts_utc > ingest_ts_utc
    GROUP BY forecast_ts_utc, issued_ts_utc, lat, lon"""

PAYLOAD_REVISIONS = f"""
    WITH {build_payload_ctes("raw_payloads")},
    delivered AS (
        SELECT location_name, obs_ts_utc, ingest_ts_utc, max(temp_c) AS temp_c
        FROM hours WHERE {all_not_null("location_name", "temp_c")} GROUP BY ALL),
    courses AS (
        SELECT location_name, obs_ts_utc, list(temp_c ORDER BY ingest_ts_utc) AS temps
        FROM delivered GROUP BY ALL HAVING min(temp_c) < max(temp_c)),
    stepped AS (SELECT *, [abs(temps[i + 1] - temps[i]) FOR i IN range(1, len(temps))] AS steps FROM courses)
    SELECT location_name, obs_ts_utc, len(temps) AS deliveries, len([s FOR s IN steps IF s > 0]) AS changes,
        temps[1] AS first_temp, temps[-1] AS last_temp, list_max(steps) AS largest_change
    FROM stepped"""

PAYLOAD_SCHEMA_DRIFT = """
    WITH objects AS MATERIALIZED (
        SELECT row_number() OVER () AS payload, ingest_ts_utc::DATE AS ingest_date,
            try_cast(response_json AS JSON) AS doc
        FROM raw_payloads WHERE json_type(doc) = 'OBJECT'),
    parents AS (
        SELECT payload, ingest_date, e.key AS field_path, e.type AS kind, e.value
        FROM objects, json_each(doc) e
        QUALIFY row_number() OVER (PARTITION BY payload, e.key ORDER BY e.id DESC) = 1),
    children AS (
        SELECT payload, ingest_date, p.field_path || '.' || e.key AS field_path, e.type AS kind
        FROM (FROM parents WHERE kind = 'OBJECT') p, json_each(p.value) e
        QUALIFY row_number() OVER (PARTITION BY payload, p.field_path, e.key ORDER BY e.id DESC) = 1),
    counted AS (
        SELECT ingest_date, field_path,
            CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind) END AS json_type,
            count(DISTINCT payload) AS payloads
        FROM (FROM parents UNION ALL BY NAME FROM children) GROUP BY ALL)
    SELECT *, payloads / (SELECT count(*) FROM objects o WHERE o.ingest_date = c.ingest_date) AS share,
        min(ingest_date) OVER (PARTITION BY field_path, json_type) AS first_seen
    FROM counted c"""

RAW_DUPLICATE_KEYS = """
    SELECT location_name, ingest_ts_utc, count(*) AS row_count,
        count(DISTINCT (response_json, lat, lon)) AS variants, variants > 1 AS conflicting
    FROM raw_payloads GROUP BY location_name, ingest_ts_utc HAVING count(*) > 1"""

RAW_DROP_RERUNS = """
    SELECT location_name, lat, lon, min(ingest_ts_utc) AS first_ingest_ts_utc,
        max(ingest_ts_utc) AS last_ingest_ts_utc, count(*) AS copies, strlen(response_json) AS json_bytes,
        strlen(response_json) * (count(*) - 1) AS bytes_saved
    FROM raw_payloads GROUP BY location_name, lat, lon, response_json"""

INGEST_FRESHNESS = """
    WITH ingests AS (
        SELECT location_name, max(ingest_ts_utc) AS last_ingest_ts_utc,
            count(DISTINCT ingest_ts_utc::DATE) FILTER (ingest_ts_utc >= '2026-03-24') AS days_seen
        FROM raw_payloads WHERE location_name IS NOT NULL AND ingest_ts_utc < '2026-03-31' GROUP BY ALL)
    SELECT location_name, last_ingest_ts_utc, (7 - coalesce(days_seen, 0))::INT AS missed_days,
        CASE WHEN s.location_name IS NULL THEN 'unlisted' WHEN last_ingest_ts_utc IS NULL THEN 'never'
            WHEN last_ingest_ts_utc < '2026-03-30' THEN 'stale' ELSE 'fresh' END AS status
    FROM sites s FULL JOIN ingests USING (location_name)"""
