"""Tests that the number of rows sorted per task stays bounded as the table grows."""

import pytest

from hazeline import session
from hazeline.models.bundles import SeriesBundles
from hazeline.models.design import FeatureSet
from hazeline.models.ensembles import TreeSettings
from hazeline.models.tree_scoring import predict_trees
from hazeline.models.trees import fit_trees
from hazeline.operators.splits import chronological_split, random_split
from tests.support import collect_sorted_rows

FEATURES = FeatureSet(("temperature",))


@pytest.fixture
def n_tasks(spark) -> int:
    return 2 * session.get_cpu_bound_partition_count(spark)


@pytest.fixture
def many_series(spark, n_tasks, monkeypatch):
    monkeypatch.setattr(session, "SORTED_ROWS", 50, raising=False)
    return spark.range(0, 50 * n_tasks, 1, 1).selectExpr(
        "string(id % 2) AS pollutant",
        "string(id % 40) AS site_code",
        "TIMESTAMP_NTZ '2011-01-01' + make_dt_interval(int(id)) AS local_ts",
        *(f"sin(id) AS {name}" for name in ("target", "temperature")),
    )


def test_tree_scoring_partition_count_scales_with_row_count(many_series, n_tasks):
    models_df = fit_trees(many_series, FEATURES, TreeSettings(), "target")
    assert predict_trees(models_df, many_series).rdd.getNumPartitions() == n_tasks


@pytest.mark.parametrize("split", [chronological_split, random_split])
def test_split_partition_count_scales_with_row_count(
    many_series, n_tasks, split, monkeypatch
):
    split_df = split(many_series)
    assert split_df.rdd.getNumPartitions() == n_tasks
    monkeypatch.undo()
    assert collect_sorted_rows(split_df) == collect_sorted_rows(split(many_series))


def test_series_are_bundled_evenly_across_task_slots(spark):
    slots = session.get_task_slots(spark)
    series_df = spark.range(10 * slots).selectExpr("id", "10000 AS _rows")
    bundled_df = SeriesBundles(series_df, ["id"], 10_000, 1).place(
        series_df.select("id")
    )
    assert [
        size for _, size in collect_sorted_rows(bundled_df.groupBy("_bundle").count())
    ] == [10] * slots


def test_tree_fit_partition_count_scales_with_row_count(spark):
    n_series = 40 * session.get_task_slots(spark)
    series_df = spark.range(n_series).selectExpr("id", "100000 AS _rows")
    assert (
        SeriesBundles(series_df, ["id"], 100_000, 1)
        .place(series_df.select("id"))
        .rdd.getNumPartitions()
        >= n_series
    )
