"""Shared SQL expressions and CTEs for the ``*_sql`` modules.

Those modules are reference implementations of the jobs in plain DuckDB SQL over the input tables and are not
designed to scale. They share no code with the Spark implementation, and the tests compare the results of the two.
"""

SITE_CODE = "CASE WHEN NOT isnan(site_num) THEN state_name || '_' || county_name || '_' || site_num::VARCHAR END"

STEM = "split_part(split_part({}, '/', -1), '.', 1)"

PARSED_READINGS = f"""
parsed AS (
    SELECT *, {SITE_CODE} AS site_code,
        CASE WHEN regexp_full_match(date_local, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}')
            THEN try_cast(replace(date_local, '/', '-') AS DATE) END AS day,
        CASE WHEN regexp_full_match(time_local, '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN try_cast(time_local || ':00' AS TIME) END AS clock
    FROM readings
)"""

USABLE_READINGS = f"""{PARSED_READINGS},
usable AS (
    SELECT *, day + clock AS local_ts, year(day)::INT AS year FROM parsed
    WHERE site_code IS NOT NULL AND day IS NOT NULL AND clock IS NOT NULL AND parameter_name IS NOT NULL
        AND NOT isnan(sample_measurement)
)"""

WEATHER = """
weather AS (
    SELECT site_code, local_ts,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (site_code, local_ts))) THEN COLUMNS(* EXCLUDE (site_code, local_ts)) END
    FROM weather_hours
)"""

IS_COMPLETE = "wind_dir + wind_speed + temperature + pressure + rel_hum IS NOT NULL"

IS_NOT_EXCLUDED = """NOT EXISTS (
    SELECT 1 FROM excluded_months e
    WHERE e.site_code = weather.site_code AND bad_year = year(weather.local_ts) AND bad_month = month(weather.local_ts)
)"""

CLEAN_WEATHER = f"""
clean AS (
    SELECT site_code, local_ts, wind_dir, wind_speed, temperature, pressure, rel_hum FROM weather
    WHERE {IS_COMPLETE} AND {IS_NOT_EXCLUDED} AND pressure >= 725 AND wind_speed <= 47.582
),
si_weather AS (
    SELECT site_code, local_ts, wind_dir, wind_speed * 0.5144 AS wind_speed, (temperature - 32) * 5 / 9 AS temperature,
        pressure * 100 AS pressure, rel_hum
    FROM clean
)"""

POLLUTANTS = """
pollutants AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(concentration) THEN concentration END AS concentration) FROM pollutant_hours
)"""

YEAR_RUNS = """
runs AS (
    SELECT pollutant, site_code, min(year)::INT AS first_year, max(year)::INT AS last_year, count(*)::INT AS n_years,
        sum(n)::BIGINT AS n_rows,
        row_number() OVER (PARTITION BY pollutant, site_code ORDER BY count(*) DESC, min(year) DESC) = 1 AS chosen
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY pollutant, site_code ORDER BY year) AS island
        FROM (
            SELECT pollutant, site_code, year(local_ts) AS year, count(*) AS n FROM used
            WHERE year(local_ts) BETWEEN 2010 AND 2017 GROUP BY ALL
        )
    )
    GROUP BY pollutant, site_code, island
)"""

MODELLING_DATASETS = f"""
used AS (
    SELECT * FROM pollutants
    JOIN si_weather USING (site_code, local_ts)
    JOIN (SELECT pollutant, count(DISTINCT parameter_name) AS expected FROM pollutants GROUP BY ALL) USING (pollutant)
    QUALIFY count(concentration) OVER (PARTITION BY pollutant, site_code, local_ts) = expected
), {YEAR_RUNS}
SELECT pollutant, site_code, local_ts, parameter_name, wind_dir, wind_speed, temperature, pressure, rel_hum,
    concentration AS target
FROM used JOIN runs USING (pollutant, site_code)
WHERE chosen AND year(local_ts) BETWEEN first_year AND last_year"""

TEMPERATURE_CHANGES = """
changes AS (
    SELECT site_code, local_ts, temperature, lag(local_ts) OVER w AS previous_ts, lag(temperature) OVER w AS previous,
        round(temperature - lag(temperature) OVER w, 6) AS change
    FROM weather_hours WHERE NOT isnan(temperature)
    WINDOW w AS (PARTITION BY site_code ORDER BY local_ts)
)"""

CLIPPED = """
kept AS (
    SELECT * FROM model_hours
    WINDOW w AS (PARTITION BY {})
    QUALIFY min(target) OVER w < max(target) OVER w AND target < avg(target) OVER w + 10 * stddev_samp(target) OVER w
)"""

# Subquery for the target lagged by the given number of hours; join it on pollutant, site_code and local_ts.
LAG = "(SELECT pollutant, site_code, local_ts + INTERVAL {hours} HOUR AS local_ts, target AS lag_{hours}h FROM {table})"

PAIRS = """
pairs AS (
    SELECT model, pollutant, site_code, local_ts, split, target, y_pred, y_pred - target AS error,
        CASE WHEN target > 0 THEN abs(y_pred - target) / target END AS relative_error
    FROM forecasts JOIN model_hours USING (pollutant, site_code, local_ts)
    WHERE NOT isnan(y_pred)
)"""

R2 = """CASE WHEN min(target) < max(target) THEN 1 - avg(error * error) / var_pop(target)
    WHEN avg(error * error) = 0 THEN 1 ELSE 0 END"""

QUARTILES = "quantile_cont({0}, 0.25) AS q1, quantile_cont({0}, 0.5) AS median, quantile_cont({0}, 0.75) AS q3"

VALUE_SUMMARY_STATS = f"""count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    {QUARTILES.format("value")}, max(value) AS max_value"""

BOX_PLOTS = """
boxes AS (
    SELECT {keys}, quantile_cont({value}, 0.25) AS q1, median({value}) AS median, quantile_cont({value}, 0.75) AS q3
    FROM {table} GROUP BY ALL
),
fenced AS (
    SELECT *, {value} BETWEEN q1 - (1.5 * (q3 - q1) + 1e-9) AND q3 + (1.5 * (q3 - q1) + 1e-9) AS inside
    FROM {table} JOIN boxes USING ({keys})
)
SELECT {keys}, count(*) AS n, q1, median, q3, min({value}) FILTER (inside) AS whisker_low,
    max({value}) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL"""
