"""Test archive extraction, parsing and ingestion, and the tables written by data preparation jobs."""

import hashlib
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from hazeline.operators.cleaning import merge_exclusions
from hazeline.plans import quality, weather_review
from hazeline.plans.quality_sql import VALIDATE_READINGS
from hazeline.sources.inputs import load
from hazeline.sources.tables import read_table
from tests.brute_force import number
from tests.support import (
    assert_same_rows,
    parametrize_jobs,
    collect_sorted_rows,
    run_sql,
)


def stem(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


@pytest.fixture(scope="module")
def archives(data_dir) -> dict[str, bytes]:
    return {
        row["file_path"]: row["zip_bytes"]
        for row in pq.read_table(f"{data_dir}/archives.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def pending(archives, data_dir) -> dict[str, bytes]:
    extracted_stems = set(
        pd.read_parquet(f"{data_dir}/folder_files.parquet")
        .query("folder == 'raw'")
        .file_path.map(stem)
    )
    return {
        path: content
        for path, content in archives.items()
        if stem(path) not in extracted_stems
    }


@pytest.fixture(scope="module")
def unusable(data_dir) -> list[tuple]:
    counts = (
        run_sql(VALIDATE_READINGS, data_dir).to_pandas().groupby("outcome").n_rows.sum()
    )
    return list(counts.drop("ok").items())


def parse_fields(fields: dict[str, str]) -> list:
    non_empty = {name: value for name, value in fields.items() if value}
    site_parts = [
        non_empty.get("State Name"),
        non_empty.get("County Name"),
        number(non_empty.get("Site Num")),
    ]
    timestamp_str = f"{non_empty.get('Date Local')} {non_empty.get('Time Local')}"
    timestamp_match = re.fullmatch(
        r"\d{4}([-/])\d\d\1\d\d ([01]\d|2[0-3]):[0-5]\d", timestamp_str
    )
    poc = number(non_empty.get("POC"))
    return [
        None if None in site_parts else "_".join(map(str, site_parts)),
        (
            pd.to_datetime(
                timestamp_str.replace("/", "-"),
                format="%Y-%m-%d %H:%M",
                errors="coerce",
            )
            if timestamp_match
            else None
        ),
        non_empty.get("Parameter Name"),
        poc if poc is not None and poc.is_integer() else None,
        number(non_empty.get("Sample Measurement")),
        non_empty.get("Units of Measure"),
        number(non_empty.get("MDL")),
        non_empty.get("Qualifier"),
    ]


@parametrize_jobs(quality.validate_readings)
def test_validation_preserves_valid_and_quarantined_records(
    run, spark, data_dir, unusable
):
    validated_df = read_table(spark, run.out_dir / "validated_readings")
    assert (
        validated_df.count()
        == pq.read_metadata(f"{data_dir}/readings.parquet").num_rows
    )
    quarantine_df = validated_df.where("outcome != 'ok'").select(
        "original.*", "outcome"
    )
    assert quarantine_df.columns == [
        *pq.read_schema(f"{data_dir}/readings.parquet").names,
        "outcome",
    ]
    assert collect_sorted_rows(quarantine_df.groupBy("outcome").count()) == unusable
    assert quarantine_df.where("isnan(sample_measurement)").count() > 0


@parametrize_jobs(weather_review.faulty_month_review)
def test_merged_exclusions_are_deduplicated_by_site_and_month(run, spark, data_dir):
    keys = ["site_code", "bad_year", "bad_month"]
    existing_df = pd.read_parquet(f"{data_dir}/excluded_months.parquet")[keys].dropna()
    expected_months = {
        *existing_df.itertuples(index=False),
        *run.rows[["site_code", "year", "month"]].itertuples(index=False),
    }
    merged_df = read_table(spark, run.out_dir / "excluded_months.parquet")
    assert collect_sorted_rows(merged_df.select(*keys)) == sorted(expected_months)
    assert_same_rows(merge_exclusions(merged_df, merged_df), merged_df)
