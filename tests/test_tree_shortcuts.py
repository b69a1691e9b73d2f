"""Tests that tree fitting and scoring optimizations do not change results. All series are synthetic."""

import tracemalloc

import numpy as np

from hazeline.models import small_nodes, split_rule, trees
from hazeline.models.design import WEATHER_AND_WEEK
from hazeline.models.ensembles import FOREST, LEAF, TreeSettings
from hazeline.models.tree_scoring import descend
from tests.network import series
from tests.test_tree_work import make_tree_input, record_calls
from tests.test_trees import FEATURES, make_model_hours_df


def test_tree_traversal_uses_small_batches_and_exact_threshold_comparisons():
    class SpyArray(np.ndarray):
        def take(self, indices):
            batch_sizes.append(len(indices))
            return np.asarray(self).take(indices)

    values = np.tile(
        np.float32([-np.inf, 0, 1, 1 + 2**-23, 3e38, np.inf, np.nan]), 3000
    )
    batch_sizes = []
    for threshold in (1.0, 1 + 2**-25, 1 + 2**-24, 1e-60, 1e300, -1e300):
        stump = np.zeros(3, int), np.array([0, LEAF, LEAF]), np.array([threshold, 0, 0])
        descend(
            *stump,
            values[:, None].view(SpyArray),
            np.arange(len(values)),
            leaves := np.zeros(len(values), int),
        )
        np.testing.assert_array_equal(leaves, 1 + (values.astype(float) >= threshold))
    assert max(batch_sizes) < len(values) / 2


def test_fit_passes_few_columns_to_python_workers(spark):
    df = make_model_hours_df(spark, series("p", "s", "2012-01-01", 50, 1))
    models_df = trees.fit_trees(df, WEATHER_AND_WEEK, TreeSettings(), "target")
    # One column for each of the seven data types, plus the bundle ID as both a column and the grouping key.
    assert models_df._jdf.queryExecution().optimizedPlan().child().output().size() == 9
    assert models_df.first().n_train == df.count()


def test_feature_sampling_does_not_materialize_hashes_for_all_nodes():
    nodes = np.arange(1, 30_000)
    keys = nodes % 3, nodes % 5 + 1, nodes
    tracemalloc.start()
    feature_mask = split_rule.sample_features(*keys, nodes % 50, 55, FOREST)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    hashes = split_rule._hash(split_rule._hash(*keys)[:, None], np.arange(55))
    np.testing.assert_array_equal(
        feature_mask, (hashes.argsort().argsort() < 7) & (nodes % 50 >= 8)[:, None]
    )
    assert peak_bytes < hashes.nbytes / 2
    assert split_rule._lowest(np.uint64([[3, 1 << 40, 1, 2]]), 2).tolist() == [
        [False, False, True, True]
    ]


def test_boosting_reuses_root_bin_counts_across_rounds(monkeypatch):
    def fit_models() -> list:
        models = trees._fit_model_rows(
            make_tree_input(2000, 2000),
            FEATURES,
            [TreeSettings(10, max_depth=2, learning_rate=0.1)],
        )
        return [
            (features.to_pylist(), values.to_pylist())
            for *_, features, values in models
        ]

    calls = record_calls(monkeypatch, small_nodes._TreeLevel, "_binned")
    histogram_models = fit_models()
    assert sum(row_slice == slice(0, 2000) for _, row_slice, *_ in calls) == len(
        FEATURES.numeric
    )
    monkeypatch.setattr(small_nodes, "_COUNTED_ROWS", 10_000)
    assert histogram_models == fit_models()
