"""DuckDB SQL equivalents of the jobs in :mod:`hazeline.plans.baselines`."""

from hazeline.plans.shared_sql import LAG, R2

PERSISTENCE_BASELINE = f"""
SELECT pollutant, site_code, count(*) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse,
    median(abs(error)) AS mdae, {R2} AS r2, avg(target) AS mean_true, avg(lag_24h) AS mean_pred
FROM (
    SELECT *, lag_24h - target AS error
    FROM model_hours JOIN {LAG.format(hours=24, table="model_hours")} USING (pollutant, site_code, local_ts)
)
GROUP BY ALL
"""
