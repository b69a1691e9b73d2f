"""DuckDB SQL equivalents of the jobs in :mod:`hazeline.plans.datasets`."""

from hazeline.plans.shared_sql import (
    CLEAN_WEATHER,
    MODELLING_DATASETS,
    POLLUTANTS,
    USABLE_READINGS,
    WEATHER,
    YEAR_RUNS,
)

BUILD_WEATHER_PANEL = f"""
WITH {USABLE_READINGS},
weather AS (
    SELECT site_code, local_ts,
        avg(sample_measurement) FILTER (parameter_name = 'Wind Direction - Resultant') AS wind_dir,
        avg(sample_measurement) FILTER (parameter_name = 'Wind Speed - Resultant') AS wind_speed,
        avg(sample_measurement) FILTER (parameter_name = 'Outdoor Temperature') AS temperature,
        avg(sample_measurement) FILTER (parameter_name = 'Barometric pressure') AS pressure,
        avg(sample_measurement) FILTER (parameter_name = 'Relative Humidity ') AS rel_hum
    FROM usable GROUP BY ALL
), {CLEAN_WEATHER}
SELECT * FROM si_weather
"""

BUILD_POLLUTANT_DATASETS = (
    f"WITH {WEATHER}, {CLEAN_WEATHER}, {POLLUTANTS}, {MODELLING_DATASETS}"
)

CONVERT_WEATHER_UNITS = f"""
WITH {WEATHER}
SELECT site_code, local_ts, wind_dir, wind_speed * 0.5144 AS wind_speed,
    weather.wind_speed / 0.5144 AS wind_speed_legacy, (temperature - 32) * 5 / 9 AS temperature,
    pressure * 100 AS pressure, rel_hum
FROM weather
"""

ATTACH_WEATHER = f"""
WITH {WEATHER}, {POLLUTANTS}
SELECT pollutants.*, weather.site_code IS NOT NULL AS has_weather, wind_dir, wind_speed, temperature, pressure, rel_hum
FROM pollutants LEFT JOIN weather USING (site_code, local_ts)
"""

LONGEST_YEAR_RUNS = f"""
WITH used AS (SELECT * FROM pollutant_hours WHERE NOT isnan(concentration)), {YEAR_RUNS} SELECT * FROM runs
"""

SLICE_STORED_PANEL = "SELECT * FROM model_hours WHERE local_ts BETWEEN '2016-01-01 00:00:00' AND '2017-12-31 23:00:00'"
