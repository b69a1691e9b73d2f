"""Tests for the tree learner: correctness against brute-force search, and distributed training on Spark."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.models.design import ALL_FEATURES, WEATHER_AND_WEEK, FeatureSet
from hazeline.models.ensembles import LEAF, MAX_DEPTH, TreeSettings
from hazeline.models.small_nodes import BinnedRows, Samples
from hazeline.models.split_rule import bootstrap_weights
from hazeline.models.tree_scoring import (
    descend,
    feature_importances,
    first_child_indices,
    predict_trees,
)
from hazeline.models.trees import cross_validate_trees, fit_and_predict, fit_trees
from hazeline.sources.inputs import SCHEMAS
from tests.brute_force import best_split_gain, r2, split_gain
from tests.network import series
from tests.support import (
    SERIES_HOUR_KEYS,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    to_pandas,
)

FEATURES = FeatureSet(("wind_speed", "temperature", "pressure"), ("weekday",))
UNIT = 2.0**-42
FOREST = TreeSettings(n_trees=6, min_leaf=2, max_features=7, bootstrap=True)
BOOSTING = TreeSettings(n_trees=6, max_depth=4, max_features=7, learning_rate=0.3)


def make_model_hours_df(spark, *pdfs: pd.DataFrame, extra: str = ""):
    return create_df(spark, pd.concat(pdfs), SCHEMAS["model_hours"] + extra)


def make_grid_rows(pdf: pd.DataFrame, seed: int) -> BinnedRows:
    renamed_pdf = pdf.rename(
        columns=dict(zip(FEATURES.numeric, FEATURES.on_grid().numeric))
    )
    return BinnedRows(pa.Table.from_pandas(renamed_pdf.assign(_seed=seed)), FEATURES)


def make_root_samples(weights: np.ndarray, y: np.ndarray, n_trees: int = 1) -> Samples:
    labels = np.rint(y / UNIT).astype(int)
    sample_cols = (
        np.tile(column, n_trees)
        for column in (np.arange(len(y)), weights, labels, np.zeros_like(labels))
    )
    return Samples(
        *sample_cols,
        np.full(n_trees, len(y)),
        1 + np.arange(n_trees),
        np.ones(n_trees, int),
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.integers(1, 4),
    st.integers(2, 10),
    st.sampled_from([0.1, 8, 100]),
)
def test_splits_maximize_gain_and_leaves_predict_weighted_mean(
    seed, n, min_leaf, min_split, step
):
    pdf = series("p", "s", "2012-01-01", n, seed, drop=0)
    y = (pdf.target.to_numpy() // step) * step
    weights = np.random.default_rng(seed).integers(1, 4, n)
    grid = make_grid_rows(pdf, seed)
    tree, fitted = grid.finish(
        make_root_samples(weights, y),
        TreeSettings(min_leaf=min_leaf, min_split=min_split),
    )
    left_child = first_child_indices(tree.root, tree.feature)
    stack, total_gain = [(0, np.arange(n))], 0.0
    while stack:
        node, idx = stack.pop()
        best_gain = (
            best_split_gain(grid.values[idx], y[idx], weights[idx], min_leaf)
            if len(idx) >= min_split
            else 0
        )
        if tree.feature[node] == LEAF:
            assert best_gain < 1e-9
            np.testing.assert_allclose(
                fitted[idx] * UNIT, np.average(y[idx], weights=weights[idx]), atol=1e-12
            )
            continue
        left_mask = grid.values[idx, tree.feature[node]] < tree.threshold[node]
        assert (
            min(left_mask.sum(), (~left_mask).sum()) >= min_leaf
            and len(idx) >= min_split
            and np.ptp(y[idx]) > 0
        )
        assert split_gain(left_mask, y[idx], weights[idx]) == pytest.approx(
            best_gain, rel=1e-5, abs=1e-9
        )
        stack += [
            (left_child[node], idx[left_mask]),
            (left_child[node] + 1, idx[~left_mask]),
        ]
        total_gain += best_gain
    assert tree.gain.sum() * UNIT**2 == pytest.approx(total_gain, rel=1e-5, abs=1e-9)
    descend(
        tree.root,
        tree.feature,
        tree.threshold,
        grid.values,
        np.arange(n),
        leaves := np.zeros(n, int),
    )
    np.testing.assert_array_equal(tree.mean[leaves], fitted)


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6), st.sampled_from([MAX_DEPTH, 3]), st.sampled_from([None, 4])
)
def test_regrowing_with_larger_min_leaf_matches_training_from_scratch(
    seed, max_depth, max_features
):
    pdf = series("p", "s", "2012-01-01", 150, seed, drop=0)
    grid = make_grid_rows(pdf, seed)
    samples = make_root_samples(
        1 + np.arange(150) % 3, pdf.target.to_numpy(), n_trees=2
    )
    params = TreeSettings(min_leaf=2, max_depth=max_depth, max_features=max_features)
    regrown, _ = grid.finish(samples, params)
    for min_leaf in (3, 7, 40):
        regrown = grid.with_larger_leaves(
            regrown, samples, replace(params, min_leaf=min_leaf)
        )
        np.testing.assert_array_equal(
            regrown, grid.finish(samples, replace(params, min_leaf=min_leaf))[0]
        )


def test_splits_use_only_sampled_features():
    pdf = series("p", "s", "2012-01-01", 200, 1, drop=0)
    samples = make_root_samples(
        np.ones(200, int), pdf.temperature.to_numpy(), n_trees=600
    )
    stumps, _ = make_grid_rows(pdf, 1).finish(
        samples, TreeSettings(max_depth=1, max_features=3)
    )
    # The label is a copy of feature 1, so that feature is selected exactly when it is among the 3 sampled out of 10.
    assert np.mean(stumps.feature[stumps.number == 1] == 1) == pytest.approx(
        0.3, abs=0.06
    )


def test_bootstrap_weights_are_poisson_and_uncorrelated_across_trees():
    weights_a, weights_b = (
        bootstrap_weights(np.arange(-10_000, 10_000), np.array([tree]))
        for tree in (1, 2)
    )
    assert (weights_a.mean(), weights_a.var(), np.mean(weights_a > 0)) == pytest.approx(
        (1, 1, 1 - np.exp(-1)), abs=0.03
    )
    assert abs(np.corrcoef(weights_a, weights_b)[0, 1]) < 0.03


def test_feature_set_round_trips_through_names():
    for features in (ALL_FEATURES, WEATHER_AND_WEEK, FeatureSet(("x",))):
        assert FeatureSet.from_names(features.names) == features


@pytest.mark.parametrize("model", [FOREST, BOOSTING])
def test_model_is_independent_of_other_series_and_row_order(spark, model):
    site_pdf = series("p", "own", "2019-12-29", 150, 1)
    other_pdf = series("p", "other", "2012-01-01", 900, 2)

    def fit_and_score(df):
        return predict_trees(
            fit_trees(df, WEATHER_AND_WEEK, model, "target"),
            make_model_hours_df(spark, site_pdf),
            keep=SERIES_HOUR_KEYS,
        )

    multi_site_df = make_model_hours_df(
        spark,
        other_pdf,
        *(site_pdf.head(9).assign(site_code=name) for name in "abc"),
        site_pdf[::-1],
    ).repartition(3)
    assert collect_sorted_rows(fit_and_score(multi_site_df)) == collect_sorted_rows(
        fit_and_score(make_model_hours_df(spark, site_pdf))
    )


def test_prediction_is_null_when_model_or_feature_is_missing(spark):
    df = make_model_hours_df(
        spark,
        series("p", "a", "2012-01-01", 3, 1, drop=0),
        series("p", "b", "2012-01-01", 1, 2, drop=0),
    )
    df = df.selectExpr(
        "* EXCEPT (pressure)", "IF(hour(local_ts) = 1, NULL, pressure) AS pressure"
    )
    scored_df = predict_trees(
        fit_trees(df.where("site_code = 'a'"), FEATURES, TreeSettings(), "target"), df
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            scored_df.selectExpr(*SERIES_HOUR_KEYS, "y_pred = target")
        )
    ] == [True, None, True, None]


def test_cross_validation_with_shared_fits_matches_independent_fits(spark):
    pdf = series("p", "s", "2012-01-01", 120, 3, drop=0).assign(
        fold=np.arange(120) // 60
    )
    df = make_model_hours_df(spark, pdf, extra=", fold int")
    candidates = [
        FOREST,
        replace(FOREST, n_trees=3, min_leaf=4, min_split=12),
        BOOSTING,
        replace(BOOSTING, n_trees=2),
    ]
    scores = (
        to_pandas(cross_validate_trees(df, FEATURES, candidates, 2, "target"))
        .set_index("candidate")
        .cv_r2
    )
    for candidate_idx in (1, 3):
        fold_scores = []
        for fold in (0, 1):
            models_df = fit_trees(
                df.where(f"fold <> {fold}"),
                FEATURES,
                candidates[candidate_idx],
                "target",
            )
            holdout_pdf = to_pandas(
                predict_trees(models_df, df.where(f"fold = {fold}"))
            )
            fold_scores.append(
                r2(holdout_pdf.target.to_numpy(), holdout_pdf.y_pred.to_numpy())
            )
        assert scores[candidate_idx] == pytest.approx(np.mean(fold_scores), abs=1e-12)


def test_fit_and_predict_matches_scoring_with_stored_trees(spark):
    df = make_model_hours_df(spark, series("p", "s", "2012-01-01", 300, 4))
    train_filter = "day(local_ts) < 10"
    models_df = fit_trees(df.where(train_filter), FEATURES, BOOSTING, "target")
    scored_df = fit_and_predict(
        df, FEATURES, BOOSTING, train_filter, SERIES_HOUR_KEYS, "target"
    )
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        predict_trees(models_df, df, keep=SERIES_HOUR_KEYS)
    )


def test_distributed_training_matches_single_task_training(spark):
    candidates = [
        replace(FOREST, n_trees=2),
        TreeSettings(n_trees=2, min_leaf=2, max_features=8, learning_rate=0.5),
    ]
    sizes = {"long": 1500, "longer": 1600, "short": 90}
    pdf = pd.concat(
        [
            series("p", site, "2019-12-01", n, n).assign(candidate=n % 3)
            for site, n in sizes.items()
        ]
    )
    pdf["temperature"] += np.random.default_rng(0).normal(size=len(pdf))
    df = make_model_hours_df(spark, pdf, extra=", candidate int")
    single_task_df, distributed_df = (
        fit_trees(df, FEATURES, candidates, "target", task_rows=limit)
        for limit in (2000, 600)
    )
    trees = collect_sorted_rows(single_task_df.drop("gains"))
    assert collect_sorted_rows(distributed_df.drop("gains")) == trees
    assert_same_rows(
        feature_importances(distributed_df), feature_importances(single_task_df)
    )
    thresholds = {
        value
        for *_, features, values in trees
        for feature, value in zip(features, values)
        if feature == 1
    }
    assert len(thresholds) > 256 and max(len(tree[-1]) for tree in trees) > 2**10


def test_distributed_cross_validation_shares_jobs_and_matches_single_task_scores(spark):
    def run_cv(n_series: int, task_rows: int) -> tuple[list, int]:
        pdfs = (
            series("p", str(site), "2012-01-01", 400, 6, drop=0)
            for site in range(n_series)
        )
        df = make_model_hours_df(
            spark, *(pdf.assign(fold=[0, 1] * 200) for pdf in pdfs), extra=", fold int"
        )
        candidates = [
            shallow := TreeSettings(2, max_depth=3, bootstrap=True),
            replace(shallow, min_leaf=9),
        ]
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"{n_series} series in {task_rows}"
        )
        scores = collect_sorted_rows(
            cross_validate_trees(
                df, FEATURES, candidates, 2, "target", task_rows=task_rows
            )
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return scores, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    (_, n_baseline_jobs), (distributed_scores, n_jobs), (single_task_scores, _) = (
        run_cv(1, 150),
        run_cv(12, 150),
        run_cv(12, 400),
    )
    assert [row[-1] for row in distributed_scores] == pytest.approx(
        [row[-1] for row in single_task_scores], abs=1e-11
    )
    assert (
        all(n == 400 and r2 > 0.5 for *_, n, r2 in distributed_scores)
        and n_jobs <= n_baseline_jobs + 3
    )


def test_tree_training_does_not_copy_full_feature_matrix():
    pdf = series("p", "s", "2012-01-01", 20_000, 1, drop=0).round(
        {name: 0 for name in FEATURES.numeric}
    )
    grid = make_grid_rows(pdf, 1)
    samples = make_root_samples(np.ones(len(pdf), int), pdf.target.to_numpy() / 1000)
    tracemalloc.start()
    grid.finish(samples, TreeSettings(max_depth=3))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 150 * len(pdf)


@pytest.mark.parametrize("max_features", [None, 4])
def test_histogram_and_sort_based_split_search_produce_same_trees(
    max_features, monkeypatch
):
    pdf = series("p", "s", "2012-01-01", 400, 2, drop=0)
    grid = make_grid_rows(pdf, 2)
    samples = make_root_samples(
        1 + np.arange(400) % 3, pdf.target.to_numpy(), n_trees=2
    )
    trees = []
    for split_points_fn in (grid._counted_sums, grid._sorted_sums):
        monkeypatch.setattr(grid, "split_points", split_points_fn)
        trees.append(
            grid.finish(samples, TreeSettings(min_leaf=2, max_features=max_features))[0]
        )
    np.testing.assert_array_equal(*trees)
