"""DuckDB reference queries for the jobs in :mod:`hazeline.plans.ingest`."""

from hazeline.plans.shared_sql import CLEAN_WEATHER, MODELLING_DATASETS, USABLE_READINGS

_INTERIM = f"""{USABLE_READINGS},
covered AS (
    SELECT dataset, site_code, year FROM usable SEMI JOIN allowed_sites USING (site_code)
    GROUP BY dataset, site_code, year HAVING count(DISTINCT local_ts) > 7888
),
interim AS (
    SELECT dataset, site_code, local_ts, parameter_name, year, avg(sample_measurement) AS value
    FROM usable JOIN covered USING (dataset, site_code, year) GROUP BY ALL
)"""

_WEATHER_LAYER = f"""{_INTERIM},
weather AS (
    SELECT site_code, local_ts,
        max(value) FILTER (dataset = 'WIND' AND parameter_name = 'Wind Direction - Resultant') AS wind_dir,
        max(value) FILTER (dataset = 'WIND' AND parameter_name = 'Wind Speed - Resultant') AS wind_speed,
        max(value) FILTER (dataset = 'TEMP' AND parameter_name = 'Outdoor Temperature') AS temperature,
        max(value) FILTER (dataset = 'PRESS' AND parameter_name = 'Barometric pressure') AS pressure,
        max(value) FILTER (dataset = 'RH_DP' AND parameter_name = 'Relative Humidity ') AS rel_hum
    FROM interim GROUP BY ALL
), {CLEAN_WEATHER}"""

INGEST_HOURLY_PANELS = f"WITH {_INTERIM} SELECT * FROM interim"

WEATHER_LAYER = f"WITH {_WEATHER_LAYER} SELECT * FROM si_weather"

PREPROCESS_READINGS = f"""
WITH {_WEATHER_LAYER},
pollutants AS (
    SELECT dataset AS pollutant, site_code, local_ts, parameter_name, value AS concentration FROM interim
    WHERE dataset IN ('42101', '42401', '42602', '44201', '81102', '88101', '88502', 'SPEC')
), {MODELLING_DATASETS}
"""

RESUME_INGEST = f"""
WITH {USABLE_READINGS},
means AS (
    SELECT dataset, file_year, site_code, local_ts, parameter_name, avg(sample_measurement) AS value
    FROM usable SEMI JOIN allowed_sites USING (site_code) GROUP BY ALL
),
sites AS (
    SELECT dataset, file_year, site_code, count(DISTINCT local_ts) AS hours, sum(value) AS total FROM means GROUP BY ALL
)
SELECT dataset, file_year, CASE WHEN file_year <= 2013 THEN 1 ELSE 2 END AS run_no, n_raw,
    coalesce(sum(hours), 0)::BIGINT AS n_hours, coalesce(sum(total), 0) AS value_sum
FROM (SELECT dataset, file_year, count(*) AS n_raw FROM readings GROUP BY ALL)
LEFT JOIN (SELECT * FROM sites WHERE hours > 7888) USING (dataset, file_year)
GROUP BY dataset, file_year, n_raw
"""

COMBINE_YEARLY_PANELS = f"""
WITH {USABLE_READINGS},
means AS (
    SELECT dataset, file_year, site_code, local_ts, parameter_name, avg(sample_measurement) AS value
    FROM usable GROUP BY ALL
)
SELECT dataset, file_year, parameter_name, n_rows, count(value) AS n_filled, avg(value) AS mean_value
FROM (SELECT dataset, file_year, count(DISTINCT (site_code, local_ts)) AS n_rows FROM means GROUP BY ALL)
JOIN (SELECT DISTINCT dataset, parameter_name FROM means) USING (dataset)
LEFT JOIN means USING (dataset, file_year, parameter_name)
GROUP BY ALL
"""

UPSERT_REVISED_READINGS = f"""
WITH {USABLE_READINGS},
newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY dataset, site_code, local_ts, parameter_name, poc
        ORDER BY date_of_last_change DESC NULLS LAST, sample_measurement DESC
    ) = 1
)
SELECT dataset, site_code, parameter_name, year, month(local_ts)::INT AS month, count(*) AS n_stored,
    avg(sample_measurement) AS mean_value, max(date_of_last_change) AS last_change
FROM newest GROUP BY ALL
"""
