"""DuckDB SQL equivalents of the jobs in :mod:`hazeline.plans.evaluation`."""

from hazeline.plans.shared_sql import BOX_PLOTS, LAG, PAIRS, R2, VALUE_SUMMARY_STATS

_METRICS = f"""count(*) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse, median(abs(error)) AS mdae, {R2} AS r2,
    avg(relative_error) AS mape, median(relative_error) AS mdape, avg(target) AS mean_true, avg(y_pred) AS mean_pred"""

_TEST_SCORES = f"""{PAIRS},
scores AS (SELECT model, pollutant, site_code, {_METRICS} FROM pairs WHERE split = 'test' GROUP BY ALL)"""

_PERCENT = "regexp_replace(printf('%.2f', round_even(round({} * 10000, 7), 0) / 100), '0$', '') || '%'"

ALIGN_FORECASTS = """
SELECT model, pollutant, site_code, local_ts, split, target AS y_true, y_pred, y_pred - target AS error,
    CASE WHEN target IS NULL THEN 'unobserved' WHEN y_pred IS NULL THEN 'no_forecast' ELSE 'paired' END AS status
FROM (SELECT * REPLACE (CASE WHEN NOT isnan(y_pred) THEN y_pred END AS y_pred) FROM forecasts)
LEFT JOIN model_hours USING (pollutant, site_code, local_ts)
"""

FORECAST_SCORECARD = f"""
WITH {PAIRS}
SELECT model, pollutant, split, coalesce(site_code, '*') AS site_code, {_METRICS}
FROM pairs GROUP BY model, pollutant, split, ROLLUP (pairs.site_code)
"""

DAILY_FORECAST_ERRORS = f"""
WITH {PAIRS},
days AS (
    SELECT model, pollutant, split, site_code, local_ts::DATE AS day,
        CASE WHEN avg(target) > 1e-9 THEN abs(avg(y_pred) - avg(target)) / avg(target) END AS day_error
    FROM pairs GROUP BY ALL
)
SELECT model, pollutant, split, site_code, count(*) AS n_days, count(day_error) AS n_scored, avg(day_error) AS mape,
    median(day_error) AS mdape
FROM days GROUP BY ALL
"""

DAILY_FORECAST_SERIES = f"""
WITH {PAIRS}
SELECT model, pollutant, split, site_code, local_ts::DATE AS local_date, count(*) AS n,
    CASE WHEN abs(avg(target)) < 1e-9 THEN 0 ELSE avg(target) END AS mean_true,
    CASE WHEN abs(avg(y_pred)) < 1e-9 THEN 0 ELSE avg(y_pred) END AS mean_pred
FROM pairs GROUP BY ALL
"""

RANK_SITES = f"""
WITH {_TEST_SCORES}
SELECT model, pollutant,
    row_number() OVER (PARTITION BY model, pollutant ORDER BY round(r2, 9) DESC, site_code)::INT AS place,
    site_code, n, r2, mae, mse
FROM scores QUALIFY place <= 10
"""

BEST_WORST_SITES_REPORT = f"""
WITH {_TEST_SCORES},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY model, pollutant ORDER BY round(mape, 9), site_code) AS position,
        count(*) OVER (PARTITION BY model, pollutant) AS n_sites
    FROM scores WHERE mape IS NOT NULL
),
sides AS (
    SELECT *, unnest(['best', 'worst']) AS side, unnest([position, n_sites + 1 - position])::INT AS place FROM ordered
)
SELECT model, pollutant, side, place, site_code, mae, mse, mape, mdape,
    {_PERCENT.format("mape")} AS mape_text, {_PERCENT.format("mdape")} AS mdape_text
FROM sides WHERE place <= 3
"""

METRIC_DISTRIBUTION = f"""
WITH {_TEST_SCORES}
SELECT model, pollutant, metric, {VALUE_SUMMARY_STATS}
FROM (UNPIVOT scores ON mae, mdae, r2 INTO NAME metric VALUE value) GROUP BY ALL
"""

METRIC_HISTOGRAMS = f"""
WITH {_TEST_SCORES},
cells AS MATERIALIZED (UNPIVOT scores ON mae, mse, mape, mdape INTO NAME metric VALUE value),
spans AS (
    SELECT model, pollutant, metric, count(*) AS total, min(value) AS lowest, max(value) AS highest,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM cells GROUP BY ALL
),
layouts AS (
    SELECT *, least(50, CASE WHEN highest = lowest THEN 1 WHEN iqr = 0 THEN floor(sqrt(total))
        ELSE ceil((highest - lowest) / (2 * iqr / cbrt(total))) END)::INT AS k
    FROM spans
),
bins AS (
    SELECT *, lowest + bin * ((highest - lowest) / k) AS low,
        CASE WHEN bin = k - 1 THEN highest ELSE lowest + (bin + 1) * ((highest - lowest) / k) END AS high
    FROM (SELECT *, unnest(range(k))::INT AS bin FROM layouts)
)
SELECT model, pollutant, metric, bin, low, high,
    count(*) FILTER (value >= low AND (value < high OR bin = k - 1)) AS n_sites,
    n_sites / nullif(total * (high - low), 0) AS density
FROM bins JOIN cells USING (model, pollutant, metric) GROUP BY model, pollutant, metric, bin, low, high, total
"""

SKILL_AGAINST_PERSISTENCE = f"""
WITH {PAIRS}
SELECT model, pollutant, split, site_code, count(*) AS n, avg(abs(error)) AS model_mae,
    avg(abs(lag_24h - target)) AS naive_mae, 1 - model_mae / nullif(naive_mae, 0) AS skill
FROM pairs JOIN {LAG.format(hours=24, table="model_hours")} USING (pollutant, site_code, local_ts)
GROUP BY model, pollutant, split, site_code
"""

EXPERIMENT_STORE = """
SELECT model, pollutant, CASE WHEN split = 'holdout' THEN 'holdout_predictions' ELSE 'predictions' END AS artifact,
    count(*) AS n_rows, count(DISTINCT site_code) AS n_sites, min(local_ts) AS first_ts, max(local_ts) AS last_ts,
    avg(y_pred) FILTER (NOT isnan(y_pred)) AS mean_pred
FROM forecasts WHERE model > (SELECT min(model) FROM forecasts) OR NOT isnan(y_pred) GROUP BY ALL
"""

METRIC_BOX_PLOTS = f"""
WITH {_TEST_SCORES},
cells AS MATERIALIZED (UNPIVOT scores ON mae, mdae, r2 INTO NAME metric VALUE value),
{BOX_PLOTS.format(table="cells", value="value", keys="model, pollutant, metric")}
"""
