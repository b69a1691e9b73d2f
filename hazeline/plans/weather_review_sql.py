"""DuckDB SQL equivalents of the jobs in :mod:`hazeline.plans.weather_review`."""

from hazeline.plans.shared_sql import (
    IS_COMPLETE,
    IS_NOT_EXCLUDED,
    VALUE_SUMMARY_STATS,
    TEMPERATURE_CHANGES,
    WEATHER,
)

_COLUMNS = ("wind_dir", "wind_speed", "temperature", "pressure", "rel_hum", "dew_point")
_MISSING_CONDITIONS = {column: f"{column} IS NULL" for column in _COLUMNS} | {
    "any": f"NOT {IS_COMPLETE}"
}

MISSING_VALUE_REVIEW = f"WITH {WEATHER}" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(DISTINCT site_code) AS n_sites,
    count(*) FILTER ({is_missing}) AS n_missing, count(DISTINCT site_code) FILTER ({is_missing}) AS sites_affected,
    count(DISTINCT year(local_ts)) FILTER ({is_missing}) AS years_affected, 1 - n_missing / nullif(n_rows, 0) AS share_kept
FROM weather
""" for name, is_missing in _MISSING_CONDITIONS.items())

MISSING_WIND_BREAKDOWN = f"""
WITH {WEATHER}
SELECT coalesce(site, '*') AS site_code, coalesce(y, 0)::INT AS year, count(*) AS n_rows,
    count(*) - count(wind_speed) AS n_missing, count(wind_dir) FILTER (wind_speed IS NULL) AS n_direction_only,
    n_missing / n_rows AS share_missing
FROM (SELECT site_code AS site, year(local_ts) AS y, wind_dir, wind_speed FROM weather)
GROUP BY GROUPING SETS ((site, y), (site), (y)) HAVING n_missing > 0
"""

CLEANING_RETENTION = f"""
WITH {WEATHER},
complete AS (SELECT * FROM weather WHERE {IS_COMPLETE}),
included AS (SELECT * FROM complete AS weather WHERE {IS_NOT_EXCLUDED}),
steps AS (
    SELECT 0 AS step, 'input' AS rule, count(*) AS n_rows, count(DISTINCT site_code) AS n_sites FROM weather
    UNION ALL SELECT 1, 'complete', count(*), count(DISTINCT site_code) FROM complete
    UNION ALL SELECT 2, 'excluded_months', count(*), count(DISTINCT site_code) FROM included
    UNION ALL SELECT 3, 'pressure', count(*), count(DISTINCT site_code) FROM included WHERE pressure >= 725
    UNION ALL
    SELECT 4, 'wind', count(*), count(DISTINCT site_code) FROM included WHERE pressure >= 725 AND wind_speed <= 47.582
)
SELECT *, coalesce(lag(n_rows) OVER w - n_rows, 0) AS n_dropped, n_rows / nullif(first(n_rows) OVER w, 0) AS share_kept
FROM steps WINDOW w AS (ORDER BY step)
"""

DESCRIBE_WEATHER = f"""
WITH {WEATHER},
scoped AS (
    SELECT 'all' AS scope, * FROM weather
    UNION ALL SELECT 'high_wind', * FROM weather WHERE wind_speed > 36.008
    UNION ALL SELECT 'low_pressure', * FROM weather WHERE pressure < 800
)
SELECT scope, column_name, {VALUE_SUMMARY_STATS}
FROM (UNPIVOT scoped ON {", ".join(_COLUMNS)} INTO NAME column_name VALUE value) GROUP BY ALL
"""

EXTREME_WEATHER_ROLLUP = f"""
WITH {WEATHER},
extreme AS (
    SELECT 'high_wind' AS kind, wind_speed AS value, * FROM weather WHERE wind_speed > 36.008
    UNION ALL SELECT 'absurd_wind', wind_speed, * FROM weather WHERE wind_speed > 47.582
    UNION ALL SELECT 'low_pressure', pressure, * FROM weather WHERE pressure < 800
    UNION ALL SELECT 'absurd_pressure', pressure, * FROM weather WHERE pressure < 725
    UNION ALL SELECT 'cold', temperature, * FROM weather WHERE temperature < -31
)
SELECT kind, coalesce(site, '*') AS site_code, coalesce(y, 0)::INT AS year, coalesce(m, 0)::INT AS month,
    count(*) AS n_rows, CASE WHEN ends_with(kind, 'wind') THEN max(value) ELSE min(value) END AS worst
FROM (SELECT kind, value, site_code AS site, year(local_ts) AS y, month(local_ts) AS m FROM extreme)
GROUP BY kind, ROLLUP (site, y, m)
"""

TEMPERATURE_JUMPS = f"""
WITH {TEMPERATURE_CHANGES}
SELECT site_code, local_ts, previous_ts, (temperature - 32) * 5 / 9 AS temperature_c,
    (previous - 32) * 5 / 9 AS previous_c, abs(change) * 5 / 9 AS jump_c, abs(change) > 36 AS severe
FROM changes WHERE abs(change) > 9
"""

JUMP_SUMMARY = f"""
WITH {TEMPERATURE_CHANGES}
SELECT site_code, coalesce(h, -1)::INT AS hour, count(*) AS n_jumps, avg((change > 0)::INT) AS share_rises,
    count(*) FILTER (abs(change) > 36) AS n_severe
FROM (SELECT *, hour(local_ts) AS h FROM changes WHERE abs(change) > 9) GROUP BY site_code, ROLLUP (h)
"""

FAULTY_MONTH_REVIEW = f"""
WITH {TEMPERATURE_CHANGES},
months AS (
    SELECT site_code, year(local_ts)::INT AS year, month(local_ts)::INT AS month, count(*) AS n_hours,
        count(*) FILTER (abs(change) > 9) AS n_jumps, count(*) FILTER (abs(change) > 36) AS n_severe,
        list_sort(list(DISTINCT local_ts::DATE) FILTER (abs(change) > 36)) AS severe_dates,
        max(abs(change)) * 5 / 9 AS max_jump_c
    FROM changes GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM excluded_months e WHERE e.site_code = m.site_code AND bad_year = m.year AND bad_month = m.month
) AS already_excluded
FROM months m WHERE n_severe > 0
"""

SEVERE_JUMP_DATES = f"""
SELECT site_code, local_ts::DATE AS local_date, local_ts, previous_c, temperature_c, jump_c
FROM ({TEMPERATURE_JUMPS}) WHERE severe
QUALIFY row_number() OVER (PARTITION BY site_code, local_date ORDER BY jump_c DESC, local_ts) = 1
"""
