"""DuckDB reference queries for the jobs in :mod:`hazeline.plans.quality`."""

from hazeline.plans.shared_sql import PARSED_READINGS, SITE_CODE, USABLE_READINGS

VALIDATE_READINGS = f"""
WITH {PARSED_READINGS},
counts AS (
    SELECT dataset, file_year,
        CASE WHEN site_code IS NULL THEN 'no_site' WHEN day IS NULL THEN 'bad_date' WHEN clock IS NULL THEN 'bad_time'
            WHEN parameter_name IS NULL THEN 'no_parameter' WHEN NOT isnan(sample_measurement) THEN 'ok'
            ELSE 'no_value' END AS outcome,
        count(*) AS n_rows
    FROM parsed GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY dataset, file_year) AS share FROM counts
"""

ALLOWED_SITE_SUMMARY = f"""
WITH {USABLE_READINGS}
SELECT dataset, count(*) AS n_rows, count(DISTINCT site_code) AS n_sites, count(DISTINCT year) AS n_years,
    count(DISTINCT parameter_name) AS n_parameters
FROM usable SEMI JOIN allowed_sites USING (site_code) GROUP BY ALL
"""

VALIDATE_SITE_CODES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT site_code) AS n_codes,
    count(*) FILTER (bad) AS n_bad_rows, count(DISTINCT site_code) FILTER (bad) AS n_bad_codes,
    count(*) FILTER (bad) = 0 AS passed
FROM (SELECT site_code, regexp_full_match(site_code, '[^_]+_[^_]+_[0-9]+[.]0') IS NOT TRUE AS bad FROM {table})
"""
    for table in (
        "allowed_sites",
        "excluded_months",
        "weather_hours",
        "pollutant_hours",
        "model_hours",
        "forecasts",
    )
)

PARAMETER_COUNTS = f"""
WITH counts AS (
    SELECT dataset, file_year, {SITE_CODE} AS site_code, parameter_name, count(*) AS n_rows FROM readings GROUP BY ALL
    UNION ALL
    SELECT dataset, file_year, '*', parameter_name, count(*) FROM readings GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY dataset, file_year, site_code) AS share,
    row_number() OVER (PARTITION BY dataset, file_year, site_code ORDER BY n_rows DESC, parameter_name)::INT AS place
FROM counts WHERE site_code IS NOT NULL AND parameter_name IS NOT NULL
"""

AVERAGE_INSTRUMENTS = f"""
WITH {USABLE_READINGS}
SELECT dataset, site_code, local_ts, parameter_name, avg(sample_measurement) AS value, count(*) AS n_readings,
    count(DISTINCT poc) AS n_instruments, min(sample_measurement) AS min_value, max(sample_measurement) AS max_value
FROM usable GROUP BY ALL
"""

SITE_YEAR_COVERAGE = f"""
WITH {USABLE_READINGS},
hours AS (SELECT dataset, site_code, year, local_ts, count(*) AS n FROM usable GROUP BY ALL),
steps AS (
    SELECT *, epoch(local_ts - lag(local_ts) OVER (PARTITION BY dataset, site_code, year ORDER BY local_ts)) AS step
    FROM hours
)
SELECT dataset, site_code, year, sum(n)::BIGINT AS n_readings, count(*) AS n_hours, min(local_ts) AS first_ts,
    max(local_ts) AS last_ts, max(step) / 3600 AS longest_step_hours, count(*) > 7888 AS covered,
    site_code IN (SELECT site_code FROM allowed_sites) AS allowed
FROM steps GROUP BY dataset, site_code, year
"""

SELECT_ELIGIBLE_SITES = f"""
WITH {USABLE_READINGS},
years AS (SELECT dataset, site_code, year, count(DISTINCT local_ts) > 7888 AS covered FROM usable GROUP BY ALL),
datasets AS (SELECT dataset, site_code, count(*) FILTER (covered) AS n FROM years GROUP BY ALL)
SELECT site_code, sum(n)::BIGINT AS n_covered,
    count(*) FILTER (n >= 4 AND dataset IN ('WIND', 'TEMP', 'PRESS', 'RH_DP')) AS n_weather,
    count(*) FILTER (n >= 4 AND dataset IN ('42101', '42401', '42602', '44201', '81102', '88101', '88502', 'SPEC'))
        AS n_pollutants,
    n_weather = 4 AND n_pollutants > 0 AS eligible
FROM datasets GROUP BY site_code
"""

POLLUTANT_SITE_OVERLAP = """
WITH sites AS (
    SELECT pollutant, site_code, count(DISTINCT year(local_ts)) >= 4 AS is_long,
        site_code IN (SELECT site_code FROM weather_hours GROUP BY 1 HAVING count(DISTINCT year(local_ts)) >= 4)
            AS has_weather
    FROM pollutant_hours GROUP BY pollutant, site_code
)
SELECT coalesce(pollutant, '*') AS pollutant, count(DISTINCT site_code) AS n_sites,
    count(DISTINCT site_code) FILTER (is_long) AS n_long,
    count(DISTINCT site_code) FILTER (is_long AND has_weather) AS n_with_weather
FROM sites GROUP BY ROLLUP (sites.pollutant)
"""

LONG_RUNNING_SITES = """
SELECT site_code, list(pollutant ORDER BY pollutant) AS pollutants
FROM (SELECT pollutant, site_code FROM pollutant_hours GROUP BY 1, 2 HAVING count(DISTINCT year(local_ts)) >= 4)
WHERE site_code IN (SELECT site_code FROM weather_hours GROUP BY 1 HAVING count(DISTINCT year(local_ts)) >= 4)
GROUP BY site_code
"""
