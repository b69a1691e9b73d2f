"""Tests that hourly rows are packed by week for shuffles and round-trip unchanged. All readings are synthetic."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hazeline.operators.readings import average_instruments, filter_usable_readings
from hazeline.sources.inputs import SCHEMAS
from hazeline.sources.tables import write_table
from hazeline.workflows.revisions import CurrentReadings
from tests.network import make_reading
from tests.support import create_df, collect_sorted_rows

N_HOURS = 2_000


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame's query plan and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_records = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def make_hourly_df(spark, *columns: str):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2011-12-01' + make_dt_interval(0, int(id)) AS local_ts"
    )
    return spark.range(0, N_HOURS, 1, 1).selectExpr(
        "string(id DIV 1000000) AS site_code", timestamp_expr, *columns
    )


def make_raw_readings_df(spark, **overrides):
    hours = pd.date_range("2012-01-01", periods=N_HOURS, freq="h")
    rows = [
        make_reading(
            date_local=f"{hour:%Y-%m-%d}", time_local=f"{hour:%H:%M}", **overrides
        )
        for hour in hours
    ]
    null_cols = dict.fromkeys(["units_of_measure", "qualifier", "method_name"])
    return create_df(
        spark, pd.DataFrame(rows).assign(**null_cols), SCHEMAS["readings"]
    ).coalesce(2)


def test_compaction_preserves_revisions(spark, tmp_path):
    current = CurrentReadings(spark, tmp_path / "current")
    current.table.FAN_IN = 2
    current.merge(make_raw_readings_df(spark))
    current.merge(
        make_raw_readings_df(spark, sample_measurement=51.0).where(
            "date_local = '2012-01-09'"
        )
    )
    assert collect_sorted_rows(
        current.read().groupBy("sample_measurement").count()
    ) == [(50, N_HOURS - 24), (51, 24)]


def test_average_instruments_does_not_shuffle_individual_readings(spark):
    means_df = average_instruments(
        filter_usable_readings(
            make_raw_readings_df(spark).union(make_raw_readings_df(spark, poc=2))
        )
    )
    assert count_shuffled_rows(means_df) < N_HOURS / 20
    assert collect_sorted_rows(
        means_df.groupBy("value", "n_readings", "n_instruments").count()
    ) == [(50, 2, 2, N_HOURS)]


def test_hourly_timestamps_compress_to_under_one_byte_per_row(spark, tmp_path):
    assert collect_sorted_rows(
        write_table(make_hourly_df(spark), tmp_path / "hours")
    ) == collect_sorted_rows(make_hourly_df(spark))
    (file,) = tmp_path.glob("hours/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(1).total_compressed_size < N_HOURS
