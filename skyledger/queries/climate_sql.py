"""Reference DuckDB SQL for the ``climate`` queries."""

from skyledger.queries.common_sql import ARCHIVE, OBS, newest, all_not_null

_MEANS = f"{ARCHIVE}, means AS ({newest('archive', 'temp_mean', 'location_name', 'obs_date')})"

TEMP_ANOMALY_VS_NORMAL = f"""
    WITH {OBS}, {_MEANS},
    days AS (
        SELECT location_name, obs_ts_utc::DATE AS obs_date, avg(temp_c) AS temp_mean
        FROM obs WHERE {all_not_null("location_name", "obs_ts_utc", "temp_c")} GROUP BY ALL)
    SELECT d.*, count(m.temp_mean) AS normal_days, if(normal_days >= 20, avg(m.temp_mean), NULL) AS normal_temp,
        d.temp_mean - normal_temp AS anomaly,
        if(count(DISTINCT m.temp_mean) > 1, anomaly / stddev_samp(m.temp_mean), NULL) AS z_score
    FROM days d LEFT JOIN means m
        ON m.location_name = d.location_name AND month(m.obs_date) = month(d.obs_date) AND m.obs_date < '2026-01-01'
    GROUP BY d.location_name, d.obs_date, d.temp_mean"""

WARM_SPELLS = f"""
    WITH {ARCHIVE}, highs AS ({newest("archive", "temp_max", "location_name", "obs_date")}),
    thresholds AS (
        SELECT location_name, list(temp_max ORDER BY temp_max)[(9 * count(*) + 9) // 10] AS threshold
        FROM highs GROUP BY location_name),
    hot AS (
        SELECT *, obs_date - (row_number() OVER (PARTITION BY location_name ORDER BY obs_date))::INT AS spell
        FROM highs JOIN thresholds USING (location_name) WHERE temp_max > threshold)
    SELECT location_name, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS days,
        max(temp_max) AS peak_temp, threshold
    FROM hot GROUP BY location_name, spell, threshold HAVING count(*) >= 3"""

DEGREE_DAYS = f"""
    WITH {_MEANS},
    months AS (
        SELECT location_name, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS days,
            sum(greatest(18 - temp_mean, 0)) AS heating, sum(greatest(temp_mean - 18, 0)) AS cooling
        FROM means GROUP BY ALL)
    SELECT m.*, sum(m.heating) OVER so_far AS heating_ytd, sum(m.cooling) OVER so_far AS cooling_ytd,
        b.heating AS heating_year_before
    FROM months m
    LEFT JOIN months b ON b.location_name = m.location_name AND b.month_start + INTERVAL 1 YEAR = m.month_start
    WINDOW so_far AS (PARTITION BY m.location_name, year(m.month_start) ORDER BY m.month_start)"""

_READINGS = f"""{ARCHIVE},
    long AS (
        FROM archive
        UNPIVOT (reading FOR category IN (temp_max AS hottest, temp_min AS coldest, precip_total AS wettest))),
    readings AS ({newest("long", "reading", "location_name", "obs_date", "category")})"""

DAILY_EXTREMES_TOP = f"""
    WITH {_READINGS}
    SELECT obs_date, category,
        (row_number() OVER (PARTITION BY obs_date, category
            ORDER BY if(category = 'coldest', reading, -reading), location_name))::INT AS place,
        location_name, reading
    FROM readings WHERE category != 'wettest' OR reading > 0 QUALIFY place <= 5"""

SMOOTHED_DAILY_TEMPS = f"""
    WITH RECURSIVE {_MEANS},
    numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY obs_date) AS number FROM means),
    smoothed AS (
        SELECT *, temp_mean AS smoothed_temp FROM numbered WHERE number = 1
        UNION ALL
        SELECT n.*, pow(0.75, n.obs_date - s.obs_date) * s.smoothed_temp
            + (1 - pow(0.75, n.obs_date - s.obs_date)) * n.temp_mean
        FROM smoothed s JOIN numbered n ON n.location_name = s.location_name AND n.number = s.number + 1)
    SELECT * EXCLUDE (number) FROM smoothed"""

BROKEN_RECORDS = f"""
    WITH {_READINGS},
    signed AS (
        SELECT *, if(category = 'coldest', -reading, reading) AS severity FROM readings
        WHERE category != 'wettest' OR reading > 0)
    SELECT n.location_name, n.obs_date, n.category, n.reading, arg_max(o.reading, o.severity) AS old_record,
        first(o.obs_date ORDER BY o.severity DESC, o.obs_date) AS old_record_date
    FROM signed n JOIN signed o ON o.location_name = n.location_name AND o.category = n.category
        AND month(o.obs_date) = month(n.obs_date) AND o.obs_date < n.obs_date
    GROUP BY n.location_name, n.obs_date, n.category, n.reading
    HAVING count(*) >= 28 AND bool_and(n.severity > o.severity)"""

YEARLY_CLIMATE_INDICES = f"""
    WITH {_READINGS},
    counts AS (
        SELECT location_name, year(obs_date)::INT AS year, count(DISTINCT obs_date) AS days,
            count(*) FILTER (category = 'coldest' AND reading < 0) AS frost_days,
            count(*) FILTER (category = 'hottest' AND reading < 0) AS ice_days,
            count(*) FILTER (category = 'hottest' AND reading > 25) AS summer_days,
            count(*) FILTER (category = 'coldest' AND reading > 20) AS tropical_nights,
            count(*) FILTER (category = 'wettest' AND reading >= 1) AS wet_days,
            count(*) FILTER (category = 'wettest' AND reading >= 10) AS heavy_rain_days
        FROM (SELECT DISTINCT location_name, obs_date FROM archive) LEFT JOIN readings USING (location_name, obs_date)
        GROUP BY ALL),
    rain AS (SELECT *, year(obs_date)::INT AS year FROM readings WHERE category = 'wettest'),
    fives AS (
        SELECT location_name, year, sum(b.reading) AS mm FROM rain a JOIN rain b USING (location_name, year)
        WHERE b.obs_date BETWEEN a.obs_date - 4 AND a.obs_date
        GROUP BY location_name, year, a.obs_date HAVING count(*) = 5),
    dry AS (
        SELECT *, obs_date - (row_number() OVER (PARTITION BY location_name ORDER BY obs_date))::INT AS spell
        FROM rain WHERE reading < 1),
    spells AS (SELECT location_name, year, count(*) AS length FROM dry GROUP BY location_name, year, spell)
    SELECT counts.*, mm AS wettest_five_days_mm, coalesce(length, 0)::INT AS longest_dry_spell
    FROM counts
    LEFT JOIN (SELECT location_name, year, max(mm) AS mm FROM fives GROUP BY ALL) USING (location_name, year)
    LEFT JOIN (SELECT location_name, year, max(length) AS length FROM spells GROUP BY ALL)
        USING (location_name, year)"""
