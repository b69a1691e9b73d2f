"""Tests that tree training avoids redundant work and sorts only small nodes. All series are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hazeline.models import small_nodes, trees
from hazeline.models.ensembles import LEAF, TreeSettings
from tests.network import series
from tests.test_trees import BOOSTING, FEATURES, UNIT, make_root_samples, make_grid_rows


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function without changing its behavior and return the list that collects each call's arguments."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def grow_nodes(
    n_rows: int, settings: TreeSettings, n_trees: int = 1, heaviest: int = 1
) -> small_nodes.Nodes:
    pdf = series("p", "s", "2012-01-01", n_rows, 1, drop=0)
    samples = make_root_samples(
        1 + np.arange(n_rows) % heaviest, pdf.target.to_numpy() / 1000, n_trees
    )
    return make_grid_rows(pdf, 1).finish(samples, settings)[0]


def make_tree_input(n_rows: int, n_train: int) -> pa.Table:
    pdf = series("p", "s", "2012-01-01", n_rows, 1, drop=0)
    label_cols = {
        "_label": np.rint(pdf.target / 1000 / UNIT).astype(int),
        "_remainder": 0,
        "_label_unit": UNIT,
    }
    sampling_cols = {"_seed": 1, "_row_seed": np.arange(n_rows), "_least_weight": 0}
    split_cols = {
        "_is_train": np.arange(n_rows) < n_train,
        "_is_scored": True,
        "_n_train": n_train,
    }
    grid_cols = {
        grid_name: pdf[name]
        for name, grid_name in zip(FEATURES.numeric, FEATURES.on_grid().numeric)
    }
    unit_cols = {
        "_unit": 1,
        "_share": 0,
        "_shares": 1,
        "_lowest": -1.0,
        "_highest": 1.0,
    }
    return pa.Table.from_pandas(
        pdf.assign(
            **label_cols, **sampling_cols, **split_cols, **grid_cols, **unit_cols
        )
    )


def test_split_search_prunes_suboptimal_candidates(monkeypatch):
    calls = record_calls(monkeypatch, small_nodes, "best_splits")
    forest = grow_nodes(
        3000, TreeSettings(min_leaf=4, max_features=4), n_trees=2, heaviest=3
    )
    assert sum(len(groups) for groups, *_ in calls) < 3 * np.sum(forest.feature != LEAF)


@pytest.mark.parametrize("copies", [1, 200])
def test_split_gain_ties_resolve_to_higher_threshold(copies):
    x = np.arange(8.0).repeat(copies)
    y = np.array([90.0, 90, 91, 91, 91, 91, 90, 90]).repeat(copies)
    rows = series("p", "s", "2012-01-01", len(x), 1, drop=0)
    grid = make_grid_rows(
        rows.assign(
            wind_speed=x, temperature=0.0, pressure=0.0, local_ts=rows.local_ts.min()
        ),
        1,
    )
    # The lowest value has twice the rows at half the weight, so the splits tie on weights but not on row counts.
    rows = np.append(np.arange(copies), np.arange(len(x)))
    samples = make_root_samples(np.where(x[rows] == 0, 1, 2), y[rows])._replace(
        rows=rows
    )
    stump, _ = grid.finish(samples, TreeSettings(max_depth=1))
    assert (stump.feature[0], stump.threshold[0]) == (0, 5.5)
    assert stump.gain[0] * UNIT**2 == pytest.approx(4 / 3 * copies)


@pytest.mark.parametrize("heaviest", [1, 3])
def test_trees_are_independent_of_sort_batch_size(heaviest, monkeypatch):
    expected = grow_nodes(500, TreeSettings(min_leaf=4), 2, heaviest)
    monkeypatch.setattr(small_nodes, "_CELLS_AT_ONCE", 70)
    np.testing.assert_array_equal(
        grow_nodes(500, TreeSettings(min_leaf=4), 2, heaviest), expected
    )


def test_large_nodes_use_histograms_even_among_many_small_nodes(monkeypatch):
    calls = record_calls(monkeypatch, small_nodes.BinnedRows, "_sorted_sums")
    grow_nodes(6000, TreeSettings(min_leaf=4, max_features=2), heaviest=3)
    assert max(level.sums[0, node].max() for _, level, node, _ in calls) < 1024


def test_gains_sum_to_error_reduction_without_split_search_at_max_depth(monkeypatch):
    calls = record_calls(monkeypatch, small_nodes, "best_splits")
    tree = grow_nodes(3000, TreeSettings(max_depth=4))
    leaves = tree.take(tree.feature == LEAF)
    assert tree.gain.sum() == pytest.approx(
        leaves.size @ (leaves.mean - tree.mean[0]) ** 2, rel=1e-9
    )
    assert len(calls) == 4


def test_forest_pass_count_is_independent_of_max_features(monkeypatch):
    calls = record_calls(monkeypatch, small_nodes.BinnedRows, "finish")
    settings = TreeSettings(n_trees=200, max_depth=1, bootstrap=True)
    pass_counts = []
    for max_features in (1, None):
        calls.clear()
        list(
            trees._grow_trees(
                make_tree_input(1000, 1000),
                FEATURES,
                replace(settings, max_features=max_features),
            )
        )
        pass_counts.append(len(calls))
    assert pass_counts[0] == pass_counts[1]


def test_boosting_traverses_trees_only_for_holdout_rows(monkeypatch):
    calls = record_calls(monkeypatch, trees, "descend")
    ((scored, _),) = trees._fit_predict_bundle(
        make_tree_input(300, 240), FEATURES, [BOOSTING]
    )
    assert len(scored) == 300
    assert {tuple(call[4]) for call in calls} == {tuple(range(240, 300))}


def test_identical_training_and_holdout_rows_get_same_predictions():
    table = pa.concat_tables([make_tree_input(200, 200), make_tree_input(200, 0)])
    ((_, predictions),) = trees._fit_predict_bundle(
        table, FEATURES, [BOOSTING, replace(BOOSTING, n_trees=2)]
    )
    assert predictions[:200].to_pylist() == predictions[200:].to_pylist()


def test_histogram_subtraction_scans_only_smaller_sibling(monkeypatch):
    monkeypatch.setattr(small_nodes, "_COUNTED_ROWS", 10_000)
    sort_based_tree = grow_nodes(3001, TreeSettings(max_depth=3))
    monkeypatch.setattr(small_nodes, "_COUNTED_ROWS", 1)
    calls = record_calls(monkeypatch, small_nodes._TreeLevel, "_counted")
    np.testing.assert_array_equal(
        grow_nodes(3001, TreeSettings(max_depth=3)), sort_based_tree
    )
    assert sum(level.sums[0, node] for level, node, *_ in calls) <= 2 * 3001 * len(
        FEATURES.numeric
    )


def test_histogram_subtraction_does_not_change_stored_boosted_trees(monkeypatch):
    def fit_models(histogram_min_rows: int) -> list:
        monkeypatch.setattr(small_nodes, "_COUNTED_ROWS", histogram_min_rows)
        models = trees._fit_model_rows(
            make_tree_input(900, 800),
            FEATURES,
            [TreeSettings(5, max_depth=3, learning_rate=0.1)],
        )
        return [
            (features.to_pylist(), values.to_pylist())
            for *_, features, values in models
        ]

    calls = record_calls(monkeypatch, small_nodes._TreeLevel, "_counted")
    assert fit_models(1) == fit_models(1000)
    assert (
        0
        < sum(level.sums[0, node] for level, node, *_ in calls)
        <= 5 * 2 * 800 * len(FEATURES.numeric)
    )
