"""DuckDB reference queries for the jobs in :mod:`hazeline.plans.features`."""

from hazeline.plans.shared_sql import CLIPPED, LAG

_KEY = "pollutant, site_code, local_ts"
_WEATHER = ("wind_dir", "wind_speed", "temperature", "pressure", "rel_hum")

_DAILY_STATS = """
days AS (
    SELECT pollutant, site_code, local_ts::DATE AS prev_date, avg(target) AS prev_mean, sum(target) AS prev_sum,
        min(target) AS prev_min, max(target) AS prev_max, stddev_pop(target) AS prev_std
    FROM {} GROUP BY ALL
)"""

_NUMBERED = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pollutant, site_code ORDER BY local_ts) AS row_no,
        count(*) OVER (PARTITION BY pollutant, site_code) AS n,
        CASE WHEN row_no <= n * 8 // 10 THEN 'train' ELSE 'test' END AS split
    FROM model_hours
)"""

_INDICATORS = ", ".join(
    [
        *(f"(hour(local_ts) = {hour})::INT AS hour_{hour}" for hour in range(24)),
        *(
            f"(month(local_ts) = {month})::INT AS month_{month}"
            for month in range(1, 13)
        ),
        *(f"(isodow(local_ts) = {day + 1})::INT AS weekday_{day}" for day in range(7)),
    ]
)

_TRAIN = "FILTER (split = 'train') OVER w"
_SCALED_COLUMNS = ", ".join(
    f"""CASE WHEN min({name}) {_TRAIN} < max({name}) {_TRAIN}
        THEN ({name} - {offset_agg}({name}) {_TRAIN}) / ({scale_template.format(name, _TRAIN)})
        ELSE {name} - min({name}) {_TRAIN} END AS {prefix}_{name}"""
    for prefix, offset_agg, scale_template in (
        ("z", "avg", "stddev_pop({0}) {1}"),
        ("mm", "min", "max({0}) {1} - min({0}) {1}"),
    )
    for name in _WEATHER
)

TARGET_LAGS = f"""
SELECT {_KEY}, target, lag_24h, lag_48h FROM model_hours
LEFT JOIN {LAG.format(hours=24, table="model_hours")} USING ({_KEY})
LEFT JOIN {LAG.format(hours=48, table="model_hours")} USING ({_KEY})
"""

PREVIOUS_DAY_FEATURES = f"""
WITH {_DAILY_STATS.format("model_hours")}
SELECT h.pollutant, h.site_code, local_ts, d.* EXCLUDE (pollutant, site_code)
FROM model_hours h
ASOF LEFT JOIN days d ON h.pollutant = d.pollutant AND h.site_code = d.site_code AND local_ts::DATE > prev_date
"""

BUILD_FEATURES = f"""
WITH {CLIPPED.format("pollutant, site_code")}, {_DAILY_STATS.format("kept")}
SELECT {_KEY}, {", ".join(_WEATHER)}, {_INDICATORS}, prev_mean, prev_sum, prev_min, prev_max, prev_std,
    lag_24h, lag_48h, target,
    coalesce((target - min(target) OVER w) / nullif(max(target) OVER w - min(target) OVER w, 0), 0) AS y_true
FROM (SELECT *, local_ts::DATE - 1 AS prev_date FROM kept)
JOIN {LAG.format(hours=24, table="kept")} USING ({_KEY})
JOIN {LAG.format(hours=48, table="kept")} USING ({_KEY})
JOIN days USING (pollutant, site_code, prev_date)
WINDOW w AS (PARTITION BY pollutant, site_code)
"""

SCALE_FEATURES = f"""
WITH {_NUMBERED} SELECT {_KEY}, split, {_SCALED_COLUMNS} FROM numbered WINDOW w AS (PARTITION BY pollutant, site_code)
"""

TIME_SPLITS_AND_FOLDS = f"""
WITH {_NUMBERED}
SELECT {_KEY}, row_no, split, CASE WHEN row_no > n * 9 // 10 THEN 'holdout' ELSE split END AS split_holdout,
    CASE WHEN split = 'train' THEN ntile(3) OVER (PARTITION BY pollutant, site_code, split ORDER BY local_ts) - 1
        END::INT AS fold
FROM numbered
"""
