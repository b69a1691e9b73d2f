"""Test jobs against their reference SQL, where available, and check all query plans for expensive operators."""

import importlib
import importlib.util
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazeline.cli import available_jobs
from tests.support import assert_same_rows, parametrize_jobs, run_sql


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


JOBS = available_jobs()
SQL_REFERENCE_CASES = [
    pytest.param(job, get_reference_sql(job), id=name)
    for name, job in JOBS.items()
    if get_reference_sql(job)
]


@pytest.mark.parametrize(("run", "sql"), SQL_REFERENCE_CASES, indirect=["run"])
def test_result_matches_reference_sql(run, sql, data_dir):
    assert len(run.table) > 0
    assert_same_rows(run.table, run_sql(sql, data_dir))


@pytest.mark.parametrize(
    "name",
    ["missing_value_review", "cleaning_retention", "pollutant_site_overlap"],
)
def test_result_matches_reference_sql_on_empty_tables(name, spark, data_dir, tmp_path):
    for path in Path(data_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), tmp_path / path.name)
    assert_same_rows(
        JOBS[name](spark, str(tmp_path)),
        run_sql(get_reference_sql(JOBS[name]), tmp_path),
    )


@parametrize_jobs(*JOBS.values())
def test_plans_have_no_cross_join_row_udf_or_global_window(run):
    assert run.write_plans or not any(run.out_dir.iterdir())
    for plan in (run.plan, *run.write_plans):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
        )
