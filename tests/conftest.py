"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import inspect
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from hazeline.session import build_session
from tests.network import write_input_tables
from tests.support import SERIES_HOUR_KEYS, to_pandas


@dataclass
class Run:
    """A finished job: its result, the plans of that and of all its writes, and the folder it wrote to."""

    table: pa.Table
    plan: str
    write_plans: list[str]
    out_dir: Path

    @property
    def rows(self) -> pd.DataFrame:
        return to_pandas(self.table)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A zone with daylight saving, so that any detour through zoned timestamps shows.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(given_tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    write_input_tables(given_tables / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def hours(data_dir) -> pd.DataFrame:
    return to_pandas(pq.read_table(f"{data_dir}/model_hours.parquet")).sort_values(
        SERIES_HOUR_KEYS, ignore_index=True
    )


@pytest.fixture(scope="session")
def finished(request, spark, data_dir, tmp_path_factory):
    """Maps a job to its :class:`Run`. Small jobs mostly wait, so those of the selected tests start side by side."""

    def plan_of(df: DataFrame) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    def save_and_record(writer: DataFrameWriter, *args) -> None:
        write_plans[spark.sparkContext.getLocalProperty("test.run")].append(
            plan_of(writer._df)
        )
        save(writer, *args)

    def execute(job, out_dir: Path) -> Run:
        spark.sparkContext.setLocalProperty("test.run", str(out_dir))
        settings = (
            {"out_dir": str(out_dir)}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        result = job(spark, data_dir, **settings)
        return Run(
            result.toArrow(), plan_of(result), write_plans[str(out_dir)], out_dir
        )

    def start(job):
        if job not in futures:
            futures[job] = pool.submit(
                execute, job, tmp_path_factory.mktemp(job.__name__)
            )
        return futures[job]

    futures = {}
    pool = ThreadPoolExecutor(4)
    write_plans = defaultdict(list)
    save = DataFrameWriter.save
    DataFrameWriter.save = save_and_record
    for item in request.session.items:
        if hasattr(item, "callspec") and "run" in item.callspec.params:
            start(item.callspec.params["run"])
    yield lambda job: start(job).result()
    pool.shutdown(cancel_futures=True)
    DataFrameWriter.save = save


@pytest.fixture
def run(request, finished) -> Run:
    return finished(request.param)
