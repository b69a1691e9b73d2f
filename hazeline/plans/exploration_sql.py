"""The jobs of :mod:`hazeline.plans.exploration` as DuckDB SQL."""

from hazeline.plans.shared_sql import BOX_PLOTS, CLIPPED

_COLUMNS = "['wind_dir', 'wind_speed', 'temperature', 'pressure', 'rel_hum', 'target']"

_CALENDAR_PARTS = f"""{CLIPPED.format("pollutant")},
parts AS (
    SELECT pollutant, year(local_ts)::INT AS year, target, unnest(['hour', 'weekday', 'month']) AS calendar_part,
        unnest([hour(local_ts), isodow(local_ts) - 1, month(local_ts)])::INT AS part_value
    FROM kept
)"""

CALENDAR_PATTERN_REPORT = f"""
WITH {_CALENDAR_PARTS},
{BOX_PLOTS.format(table="parts", value="target", keys="pollutant, year, calendar_part, part_value")}
"""

# The exact kernel sum, which the job approximates to within 0.1% of each group's peak.
EXACT_TARGET_DENSITY = f"""
WITH {_CALENDAR_PARTS},
spans AS (
    SELECT pollutant, calendar_part, part_value, count(*) AS n, stddev_samp(target) * pow(count(*), -0.2) AS bandwidth,
        min(target) AS low, max(target) AS high
    FROM parts GROUP BY ALL HAVING low < high
),
grid AS (
    SELECT *, low - 2 * bandwidth + point * (high - low + 4 * bandwidth) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point FROM spans)
)
SELECT pollutant, calendar_part, part_value, point, n, bandwidth, x,
    avg(exp(-0.5 * pow((x - target) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN parts USING (pollutant, calendar_part, part_value) GROUP BY ALL
"""

WEATHER_TARGET_CORRELATIONS = f"""
WITH {CLIPPED.format("pollutant")},
cells AS (
    SELECT *, list_position({_COLUMNS}, name) AS position,
        rank() OVER (PARTITION BY pollutant, name ORDER BY value)
            + (count(*) OVER (PARTITION BY pollutant, name, value) - 1) / 2 AS mean_rank
    FROM (UNPIVOT kept ON COLUMNS({_COLUMNS}) INTO NAME name VALUE value)
),
correlated AS (
    SELECT pollutant, a.name AS column_a, b.name AS column_b, count(*) AS n,
        min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS varies,
        CASE WHEN varies THEN corr(a.value, b.value) END AS pearson,
        CASE WHEN varies THEN corr(a.mean_rank, b.mean_rank) END AS spearman
    FROM cells a JOIN cells b USING (pollutant, site_code, local_ts)
    WHERE a.position < b.position GROUP BY pollutant, a.name, b.name
)
SELECT * EXCLUDE (varies), coalesce(spearman - pearson > 1e-9, false) AS spearman_higher FROM correlated
"""

DAILY_POOLED_MEANS = f"""
SELECT pollutant, local_ts::DATE AS local_date, count(*) AS n_rows, count(DISTINCT site_code) AS n_sites,
    avg(COLUMNS({_COLUMNS}))
FROM model_hours GROUP BY ALL
"""

SERIES_ENDS = """
SELECT pollutant, site_code, 'first' AS side,
    row_number() OVER (PARTITION BY pollutant, site_code ORDER BY local_ts)::INT AS place, local_ts, target
FROM model_hours QUALIFY place <= 500
UNION ALL
SELECT pollutant, site_code, 'last',
    row_number() OVER (PARTITION BY pollutant, site_code ORDER BY local_ts DESC)::INT AS place, local_ts, target
FROM model_hours QUALIFY place <= 500
"""

OUTLIER_CLIP_REPORT = """
WITH grouped AS (SELECT pollutant, unnest([site_code, '*']) AS site_code, target FROM model_hours),
limits AS (
    SELECT pollutant, site_code, count(*) AS n_rows,
        CASE WHEN min(target) < max(target) THEN avg(target) + 10 * stddev_samp(target)
            WHEN count(*) > 1 THEN max(target) END AS upper_limit
    FROM grouped GROUP BY ALL
)
SELECT pollutant, site_code, n_rows, upper_limit, count(*) FILTER (target < upper_limit) AS n_kept,
    avg(target) FILTER (target < upper_limit) AS mean_kept, max(target) FILTER (target < upper_limit) AS max_kept
FROM grouped JOIN limits USING (pollutant, site_code) GROUP BY ALL
"""

SITE_CORRELATIONS = """
WITH kept AS (
    SELECT * FROM model_hours WINDOW series AS (PARTITION BY pollutant, site_code)
    QUALIFY min(target) OVER series < max(target) OVER series
        AND target < avg(target) OVER series + 10 * stddev_samp(target) OVER series
)
SELECT pollutant, site_code, weather, count(*) AS n,
    CASE WHEN min(x) < max(x) AND min(target) < max(target) THEN corr(x, target) END AS pearson
FROM (UNPIVOT kept ON wind_dir, wind_speed, temperature, pressure, rel_hum INTO NAME weather VALUE x) GROUP BY ALL
"""
