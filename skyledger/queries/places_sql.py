"""DuckDB SQL equivalents of the ``places`` queries."""

from skyledger.queries.common_sql import (
    OBS,
    VALID_COORDINATES,
    RECORDS,
    distance_km,
    all_not_null,
)


def _within_radius(left: str, right: str, radius_km: int) -> str:
    """Build a distance predicate. A degree of latitude exceeds 111 km, which gives safe bounds for a range join."""
    return f"{right}.lat BETWEEN {left}.lat - {radius_km} / 111 AND {left}.lat + {radius_km} / 111 AND {distance_km(left, right)} <= {radius_km}"


FORECAST_NEAREST_SITE = f"""
    WITH points AS (SELECT lat, lon, count(*) AS forecast_count FROM forecasts WHERE {VALID_COORDINATES} GROUP BY ALL),
    closest AS (
        SELECT p.lat, p.lon, location_name, {distance_km("p", "s")} AS distance_km
        FROM points p JOIN (FROM sites WHERE {VALID_COORDINATES}) s ON {_within_radius("p", "s", 25)}
        QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY p.lat, p.lon) + 1e-6)
    FROM points LEFT JOIN closest USING (lat, lon)
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY location_name) = 1"""

NEIGHBOUR_TEMP_CHECK = f"""
    WITH {OBS},
    days AS (
        SELECT obs_ts_utc::DATE AS event_date, lat, lon, avg(temp_c) AS temp_mean
        FROM obs WHERE {all_not_null("obs_ts_utc", "temp_c")} AND {VALID_COORDINATES} GROUP BY ALL),
    around AS (
        SELECT d.event_date, d.lat, d.lon, count(*) AS n, if(n >= 3, median(o.temp_mean), NULL) AS neighbour_median
        FROM days d JOIN days o ON o.event_date = d.event_date AND {_within_radius("d", "o", 30)}
        WHERE (o.lat, o.lon) != (d.lat, d.lon) GROUP BY d.event_date, d.lat, d.lon)
    SELECT days.*, coalesce(n, 0) AS neighbours, neighbour_median, temp_mean - neighbour_median AS deviation
    FROM days LEFT JOIN around USING (event_date, lat, lon)"""

MERGE_NEARBY_POINTS = f"""
    WITH RECURSIVE {RECORDS},
    points AS (SELECT lat, lon, [lat, lon] AS point, count(*) AS n FROM records WHERE {VALID_COORDINATES} GROUP BY lat, lon),
    links AS MATERIALIZED (SELECT a.point, b.point AS other FROM points a JOIN points b ON {_within_radius("a", "b", 1)}),
    reached AS (
        FROM links UNION SELECT r.point, l.other FROM reached r JOIN links l ON l.point = r.other)
    SELECT r.point[1] AS lat, r.point[2] AS lon, min(other)[1] AS place_lat, min(other)[2] AS place_lon,
        count(*) AS place_points, sum(n)::BIGINT AS place_records
    FROM reached r JOIN points p ON p.point = r.other GROUP BY r.point"""
