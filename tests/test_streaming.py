"""Streaming tests and helpers for out-of-order rows and crashes between writing and committing a micro-batch."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hazeline.sources.inputs import SCHEMAS, load, nan_to_null
from hazeline.streaming.hours import TemperatureAlerts, WeatherJoin
from tests.support import create_df, collect_sorted_rows


def shuffled_stream(spark, data_dir: str, name: str, stream_dir: Path):
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    (stream_dir / name).mkdir()
    for index, row_indices in enumerate(
        np.array_split(np.random.default_rng(len(name)).permutation(len(table)), 3)
    ):
        pq.write_table(
            table.take(pa.array(row_indices)), stream_dir / name / f"{index}.parquet"
        )
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
    return nan_to_null(reader.parquet(f"{stream_dir}/{name}"), name)


def make_crash_once_job(make_job, *source_names: str):
    """Return a streaming job that crashes after writing its second micro-batch and resumes as a new instance."""

    def run_with_restart(spark, data_dir: str, out_dir: str):
        sources = [
            shuffled_stream(spark, data_dir, name, Path(out_dir))
            for name in source_names
        ]
        stream = WeatherJoin.combine(*sources) if len(sources) > 1 else sources[0]
        job, restarted_job = (
            make_job(spark, f"{out_dir}/job", lambda name: load(spark, data_dir, name))
            for _ in range(2)
        )

        def process_then_crash(batch_df, batch_id: int) -> None:
            type(job).process(job, batch_df, batch_id)
            assert batch_id == 0, "crash"

        job.process = process_then_crash
        with pytest.raises(StreamingQueryException, match="crash"):
            job.run(stream)
        return restarted_job.run(stream)

    return run_with_restart


def test_late_reading_retracts_or_updates_alert(spark, tmp_path):
    job = TemperatureAlerts(spark, tmp_path)

    def process_batch(batch_id: int, temperatures: dict[int, float]) -> list[tuple]:
        rows = [
            ("s", datetime(year, 6, 1), value) for year, value in temperatures.items()
        ]
        job.process(
            create_df(
                spark,
                rows,
                "site_code string, local_ts timestamp_ntz, temperature double",
            ),
            batch_id,
        )
        return collect_sorted_rows(
            job.result().selectExpr("year(previous_ts)", "year(local_ts)", "severe")
        )

    assert process_batch(0, {2010: 50, 2012: 66, 2016: 110}) == [
        (2010, 2012, False),
        (2012, 2016, True),
    ]
    assert process_batch(1, {2011: 58, 2014: 75}) == [(2014, 2016, False)]
