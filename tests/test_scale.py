"""Test that skewed series are spread across tasks, large tables are not broadcast, and filters are pushed down."""

import re

import pytest

from hazeline.operators import correlation
from hazeline.operators.jumps import temperature_changes
from hazeline.operators.outliers import sigma_clip
from hazeline.operators.quantiles import tally, with_cumulative_weights
from hazeline.operators.scaling import minmax_scale
from hazeline.operators.series import lag_by_time, with_group_stats
from hazeline.operators.splits import chronological_split, random_split
from hazeline.plans import datasets, quality, weather_review
from hazeline.plans.weather_review_sql import CLEANING_RETENTION
from hazeline.sources.workspace import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
)
from tests.support import (
    assert_same_rows,
    parametrize_jobs,
    collect_sorted_rows,
    run_sql,
    to_pandas,
)

N_ROWS = 40_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to mimic large-table query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.fixture(scope="module")
def one_series(cluster):
    return cluster.range(N_ROWS).selectExpr(
        "string(id DIV 1000000) AS pollutant",
        "string(id DIV 1000000) AS site_code",
        "TIMESTAMP_NTZ '1980-01-01' + make_dt_interval(0, int(id) * 8) AS local_ts",
        *(f"sin(id) AS {name}" for name in ("target", "temperature", "value")),
    )


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "operator",
    [
        lag_by_time,
        temperature_changes,
        sigma_clip,
        chronological_split,
        random_split,
        lambda df: with_cumulative_weights(tally(df, ["site_code"]), ["site_code"]),
    ],
)
def test_single_series_does_not_cause_partition_skew(one_series, operator):
    partition_counts = (
        operator(one_series)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()["task"]
        .value_counts()
    )
    assert sum(partition_counts.field("counts").to_pylist()) == N_ROWS
    assert max(partition_counts.field("counts").to_pylist()) < N_ROWS / 4


def test_chained_series_operators_shuffle_input_once(one_series):
    chained_df = chronological_split(
        minmax_scale(sigma_clip(one_series), {"y": "target"})
    )
    plan = chained_df._jdf.queryExecution().executedPlan()
    node, main_path_nodes = plan.executedPlan(), []
    while node.children().nonEmpty():
        main_path_nodes.append(node.nodeName())
        node = node.children().head()
    assert main_path_nodes.count("Exchange") == 1


def test_broadcast_if_small_respects_row_limit(spark):
    for n_rows, expected in (
        (MAX_BROADCAST_ROWS, True),
        (MAX_BROADCAST_ROWS + 1, False),
    ):
        assert (
            "Broadcast"
            in plan_of(
                spark.range(9).join(broadcast_if_small(spark.range(n_rows)), "id")
            )
        ) == expected


def test_group_stats_shuffle_input_only_for_high_cardinality_keys(one_series):
    few_groups_df = with_group_stats(one_series, ["pollutant"], "count(*) AS n")
    many_groups_df = with_group_stats(
        one_series.selectExpr("*", "date(local_ts) AS day"), ["day"], "count(*) AS n"
    )
    assert "hashpartitioning" not in plan_of(
        few_groups_df
    ) and "Broadcast" not in plan_of(many_groups_df)
    assert collect_sorted_rows(few_groups_df.groupBy("n").count()) == [(N_ROWS, N_ROWS)]
    assert collect_sorted_rows(many_groups_df.groupBy("n").count()) == [
        (1, 1),
        (3, N_ROWS - 1),
    ]


def test_continuous_column_does_not_force_shuffle_to_rank_other_columns(
    cluster, monkeypatch
):
    low_cardinality_exprs = [
        f"double(id % {cardinality}) AS by_{cardinality}"
        for cardinality in (2, 3, 10, 50, 360)
    ]
    df = cluster.range(170_000).selectExpr(
        *low_cardinality_exprs, "IF(id % 3 = 0, 0, id % 50 + sin(id)) AS fine"
    )
    materialized_plans = []
    monkeypatch.setattr(
        correlation,
        "materialize",
        lambda stage_df: materialized_plans.append(plan_of(stage_df))
        or materialize(stage_df),
    )
    actual = correlation.spearman_matrix(df, df.columns)
    expected = to_pandas(df).corr("spearman")
    assert (
        materialized_plans[-1].count("BroadcastHashJoin") == 6
        and "hashpartitioning" not in materialized_plans[-1]
    )
    assert "by_" not in "".join(re.findall(r"hashpartitioning\(.*", plan_of(actual)))
    for a, b, _, spearman in actual.collect():
        assert spearman == pytest.approx(expected[a][b], abs=1e-9)


def test_cleaning_retention_matches_sql_without_broadcast_joins(cluster, data_dir):
    report = weather_review.cleaning_retention(cluster, data_dir)
    assert "Broadcast" not in plan_of(report)
    assert_same_rows(report, run_sql(CLEANING_RETENTION, data_dir))


@parametrize_jobs(
    quality.average_instruments, quality.site_year_coverage, quality.parameter_counts
)
def test_long_text_column_is_pruned_from_readings_scan(run):
    assert "method_name" not in run.plan


@parametrize_jobs(datasets.slice_stored_panel)
def test_slice_prunes_year_partitions(run):
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ >= 2016.*year#\d+ <= 2017", run.plan
    )
