"""DuckDB reference queries for the jobs in :mod:`hazeline.plans.files`."""

from hazeline.plans.shared_sql import STEM

_FILES = f"files AS (SELECT *, {STEM.format('file_path')} AS stem FROM folder_files)"
_DATASET = "string_split(stem, '_')[2]"
_YEAR = "try_cast(nullif(regexp_extract(stem, '(^|_)([0-9]{4})$', 2), '') AS INT)"
_MEASUREMENT = f"""CASE {_DATASET}
    WHEN '44201' THEN 'Ozone' WHEN '42401' THEN 'SO2' WHEN '42101' THEN 'CO' WHEN '42602' THEN 'NO2'
    WHEN '88101' THEN 'PM2.5/FEM Mass' WHEN '88502' THEN 'PM2.5 non FRM/FEM Mass' WHEN '81102' THEN 'PM10 Mass'
    WHEN 'SPEC' THEN 'PM2.5 Speciation' WHEN 'RH' THEN 'RelHumPress' ELSE {_DATASET} END"""
_GROUP = f"""CASE
    WHEN {_DATASET} IN ('44201', '42401', '42101', '42602') THEN 'CRITERIA_GASES'
    WHEN {_DATASET} IN ('88101', '88502', '81102', 'SPEC') THEN 'PARTICULATES'
    WHEN {_DATASET} IN ('WIND', 'TEMP', 'PRESS', 'RH') THEN 'WEATHER'
    WHEN {_DATASET} IN ('HAPS', 'VOCS', 'NONOxNoy', 'LEAD') THEN 'TPL' END"""

PLAN_DOWNLOADS = rf"""
WITH {_FILES},
links AS (
    SELECT unnest(regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<a\s(?:[^>]*\s)?href\s*=\s*["'']?([^"''\s>]*)', 1
    )) AS href
    FROM index_pages
),
offered AS (SELECT DISTINCT {STEM.format("href")} AS stem FROM links WHERE contains(href, 'hourly'))
SELECT stem, {_MEASUREMENT} AS measurement, {_YEAR} AS year, 'https://data.example/files/' || stem || '.zip' AS url
FROM offered
WHERE {_GROUP} <> 'TPL' AND {_YEAR} BETWEEN 2010 AND 2017
    AND stem NOT IN (SELECT stem FROM files WHERE folder = 'compressed')
"""

FILE_CATALOG = f"""
WITH {_FILES}
SELECT file_path, stem, {_DATASET} AS dataset, {_MEASUREMENT} AS measurement, {_GROUP} AS measurement_group,
    {_YEAR} AS year
FROM files
"""

FILE_INVENTORY = f"""
WITH {_FILES},
labelled AS (
    SELECT *, 'year' AS dimension, split_part(stem, '_', -1) AS label FROM files
    UNION ALL
    SELECT *, 'dataset', {_DATASET} FROM files
)
SELECT folder, dimension, label, count(*) AS n_files, count(DISTINCT stem) AS n_stems,
    sum(size_bytes)::BIGINT AS total_bytes
FROM labelled WHERE starts_with(stem, 'hourly_') GROUP BY ALL
"""

PENDING_FILES = f"""
WITH {_FILES}
SELECT file_path, 'unpack' AS stage, stem, size_bytes FROM files
WHERE folder = 'compressed' AND ends_with(file_path, '.zip')
    AND stem NOT IN (SELECT stem FROM files WHERE folder = 'raw')
UNION ALL
SELECT file_path, 'ingest', stem, size_bytes FROM files
WHERE folder = 'raw' AND ends_with(file_path, '.csv') AND stem NOT IN (SELECT stem FROM files WHERE folder = 'interim')
"""
