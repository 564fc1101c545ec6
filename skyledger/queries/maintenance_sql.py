"""DuckDB SQL equivalents of the ``maintenance`` queries."""

_CUTOFF = "TIMESTAMP '2026-03-29 00:00:00'"

ARCHIVE_EXPIRED_ROWS = f"""
    SELECT table_name, row_date, count(*) FILTER (expired IS NOT TRUE) AS live_rows,
        count(*) FILTER (expired) AS archived_rows
    FROM (
        SELECT 'raw' AS table_name, ingest_ts_utc::DATE AS row_date,
            ingest_ts_utc < least({_CUTOFF}, max(ingest_ts_utc) OVER (PARTITION BY location_name)) AS expired
        FROM raw_payloads
        UNION ALL SELECT 'history', valid_from::DATE, valid_to <= {_CUTOFF} FROM final_history)
    GROUP BY ALL"""

UNIFY_LOCATION_NAMES = """
    WITH keys AS (
        SELECT 'raw' AS table_name, location_name, ingest_ts_utc AS moment FROM raw_payloads
        UNION ALL SELECT 'hourly', location_name, obs_ts_utc FROM hourly_obs
        UNION ALL SELECT 'daily', location_name, obs_date FROM daily_archive),
    names AS (SELECT location_name, lower(trim(location_name, ' ')) AS plain, count(*) AS n FROM keys GROUP BY ALL),
    canonical AS (
        SELECT location_name, coalesce(
            (SELECT s.location_name FROM sites s WHERE s.location_name = a.location_name),
            (SELECT min(s.location_name) FROM sites s WHERE lower(trim(s.location_name, ' ')) = a.plain),
            (SELECT first(b.location_name ORDER BY b.n DESC, b.location_name) FROM names b WHERE b.plain = a.plain)
        ) AS canonical_name
        FROM names a),
    compared AS (
        SELECT *, count(DISTINCT location_name) OVER (PARTITION BY table_name, canonical_name, moment) AS spellings
        FROM keys JOIN canonical USING (location_name))
    SELECT table_name, location_name, canonical_name, count(*) AS row_count,
        count(moment) FILTER (spellings > 1) AS clashing_rows
    FROM compared GROUP BY ALL"""
