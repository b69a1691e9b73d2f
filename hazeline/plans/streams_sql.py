"""DuckDB reference queries for the final output tables of the jobs in :mod:`hazeline.plans.streams`."""

from hazeline.plans.quality_sql import SITE_YEAR_COVERAGE
from hazeline.plans.shared_sql import (
    CLEAN_WEATHER,
    POLLUTANTS,
    USABLE_READINGS,
    WEATHER,
)
from hazeline.plans.weather_review_sql import TEMPERATURE_JUMPS

STREAM_WEATHER_PANEL = f"""
WITH {USABLE_READINGS}
SELECT site_code, local_ts,
    avg(sample_measurement) FILTER (parameter_name = 'Wind Direction - Resultant') AS wind_dir,
    avg(sample_measurement) FILTER (parameter_name = 'Wind Speed - Resultant') AS wind_speed,
    avg(sample_measurement) FILTER (parameter_name = 'Outdoor Temperature') AS temperature,
    avg(sample_measurement) FILTER (parameter_name = 'Barometric pressure') AS pressure,
    avg(sample_measurement) FILTER (parameter_name = 'Relative Humidity ') AS rel_hum,
    count(*) AS n_readings
FROM usable
WHERE parameter_name IN (
    'Wind Direction - Resultant', 'Wind Speed - Resultant', 'Outdoor Temperature', 'Barometric pressure',
    'Relative Humidity '
)
GROUP BY ALL
"""

STREAM_SITE_COVERAGE = f"SELECT dataset, site_code, year, n_hours, last_ts, covered FROM ({SITE_YEAR_COVERAGE})"

STREAM_ATTACH_WEATHER = f"""
WITH {WEATHER}, {CLEAN_WEATHER}, {POLLUTANTS}
SELECT * FROM pollutants JOIN clean USING (site_code, local_ts) WHERE concentration IS NOT NULL
"""

STREAM_TEMPERATURE_JUMPS = f"SELECT site_code, local_ts, previous_ts, jump_c, severe FROM ({TEMPERATURE_JUMPS})"

STREAM_DAILY_STATS = """
SELECT pollutant, site_code, parameter_name, local_ts::DATE AS local_date, count(*) AS n,
    avg(concentration) AS day_mean, sum(concentration) AS day_sum, min(concentration) AS day_min,
    max(concentration) AS day_max, stddev_pop(concentration) AS day_std
FROM pollutant_hours WHERE NOT isnan(concentration) GROUP BY ALL
"""

STREAM_FORECAST_ERRORS = """
SELECT model, pollutant, site_code, year(local_ts)::INT AS year, month(local_ts)::INT AS month, count(*) AS n,
    avg(y_pred - target) AS bias, avg(abs(y_pred - target)) AS mae, avg(pow(y_pred - target, 2)) AS mse,
    avg(abs(y_pred - target) / target) FILTER (target > 0) AS mape
FROM forecasts JOIN model_hours USING (pollutant, site_code, local_ts) WHERE NOT isnan(y_pred) GROUP BY ALL
"""
