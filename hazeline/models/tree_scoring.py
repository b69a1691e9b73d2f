"""Batch scoring with a DataFrame of fitted trees.

Rows are partitioned by series and decade, and each group is sorted together with that series' trees. A task
therefore buffers at most ten years of hourly rows and streams the trees, regardless of model size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from hazeline.functions.arrow import build_output_schemas, iter_sorted_groups
from hazeline.functions.clock import YEAR
from hazeline.functions.sql import all_not_null, exprs
from hazeline.models.design import FeatureSet
from hazeline.models.ensembles import LEAF
from hazeline.session import get_sort_partition_count
from hazeline.sources.workspace import broadcast_if_small
from hazeline.vocabulary import SERIES_KEYS

# Number of (row, tree) pairs scored per batch, sized to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 15
# Number of pairs advanced several levels at a time, sized so that their feature values also stay in the cache.
_PAIRS_PER_TRAVERSAL = 1 << 13
_TRAVERSAL_STEPS = 5

# Yields each tree's number and the ensemble prediction up to and including that tree.
_StagedPredictions = Iterator[tuple[int, np.ndarray]]


def first_child_indices(tree: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Return each node's left child index (0 for leaves), given trees 0, 1, ... each stored in level order."""
    is_split = feature != LEAF
    return np.where(is_split, 2 * is_split.cumsum() - 1 + tree, 0)


def _round_up_thresholds(thresholds: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Cast thresholds to the feature dtype, rounding up so that ``>=`` comparisons give the same results."""
    with np.errstate(over="ignore"):
        nearest = thresholds.astype(dtype)
        return np.nextafter(nearest, np.inf, out=nearest, where=nearest < thresholds)


def descend(
    tree: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    matrix: np.ndarray,
    rows: np.ndarray,
    row_nodes: np.ndarray,
    traversable: np.ndarray | bool = True,
) -> None:
    """Advance ``row_nodes`` in place until each of ``rows`` reaches a leaf or a node that is not ``traversable``."""
    can_descend = (feature != LEAF) & traversable
    left_child = first_child_indices(tree, feature)
    # Leaves point to themselves, so finished rows only need to be filtered out every few steps.
    next_node = np.where(can_descend, left_child, np.arange(len(can_descend)))
    threshold = np.where(can_descend, threshold, np.nan)
    threshold = _round_up_thresholds(threshold, matrix.dtype)
    feature = feature.astype(np.intp) * can_descend
    active = np.flatnonzero(can_descend.take(row_nodes))
    nodes, row_offsets = row_nodes.take(active), rows.take(active) * matrix.shape[1]
    while len(active):
        for start in range(0, len(active), _PAIRS_PER_TRAVERSAL):
            node, row_offset = (
                arr[start : start + _PAIRS_PER_TRAVERSAL]
                for arr in (nodes, row_offsets)
            )
            for _ in range(_TRAVERSAL_STEPS):
                flat_indices = feature.take(node)
                flat_indices += row_offset
                right = matrix.take(flat_indices) >= threshold.take(node)
                np.add(next_node.take(node), right, out=node)
        row_nodes[active] = nodes
        unfinished = np.flatnonzero(can_descend.take(nodes))
        active, nodes, row_offsets = (
            arr.take(unfinished) for arr in (active, nodes, row_offsets)
        )


def _staged_predict(
    rows: pa.Table, batches: Iterable[pa.RecordBatch]
) -> _StagedPredictions:
    prediction = np.zeros(len(rows))
    matrix = None
    n_averaged = 0
    chunk_size = max(1, _PAIRS_PER_BATCH // len(rows))
    for trees in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        if matrix is None:
            matrix = FeatureSet.from_names(trees["features"][0].as_py()).matrix(
                rows, np.float32
            )
            prediction[np.isnan(matrix).any(axis=1)] = np.nan
        tree, row = np.indices((len(trees), len(rows))).reshape(2, -1)
        node_to_tree = np.arange(len(trees)).repeat(
            trees["node_values"].value_lengths().to_numpy()
        )
        feature, value = (
            trees[name].flatten().to_numpy()
            for name in ("node_features", "node_values")
        )
        row_nodes = node_to_tree.searchsorted(range(len(trees)))[tree]
        descend(node_to_tree, feature, value, matrix, row, row_nodes)
        tree_metadata = trees.select(["tree_no", "weight"]).to_pylist()
        for metadata, output in zip(
            tree_metadata, value[row_nodes].reshape(len(trees), -1)
        ):
            if metadata["weight"] is None:
                # Unlike a weighted sum, a running mean never rounds to a value outside the range of its inputs.
                n_averaged += 1
                prediction = prediction + (output - prediction) / n_averaged
            else:
                prediction = prediction + metadata["weight"] * output
            yield metadata["tree_no"], prediction


def _apply_trees(
    models: DataFrame,
    df: DataFrame,
    by: Sequence[str],
    build_output: Callable[[pa.Table, _StagedPredictions, pa.Schema], pa.Table],
    passthrough_cols: Sequence[str],
    added_cols_ddl: str,
) -> DataFrame:
    keys = [*by, "_decade"]
    rows = df.where(all_not_null(by)).selectExpr("*", f"{YEAR} DIV 10 AS _decade")
    trees = models.select(
        *by, "tree_no", "weight", "features", "node_features", "node_values"
    )
    decade_counts = rows.groupBy(*keys).count()
    n_decades, n_rows = decade_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    # Spark cannot estimate the size of the fitted trees and may broadcast them unless given a join hint.
    trees = trees.join(
        broadcast_if_small(decade_counts.select(*keys), n_decades), list(by)
    )
    schema, arrow_schema = build_output_schemas(df, passthrough_cols, added_cols_ddl)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_sorted_groups(batches, keys):
            # Input rows have a null ``tree_no``, so they sort before the trees.
            row_batches = []
            for batch in group:
                n_rows = batch["tree_no"].null_count
                row_batches.append(batch[:n_rows])
                if n_rows < len(batch):
                    break
            table = pa.Table.from_batches(row_batches)
            yield from build_output(
                table,
                _staged_predict(table, chain([batch[n_rows:]], group)),
                arrow_schema,
            ).to_batches()

    n_partitions = get_sort_partition_count(df.sparkSession, n_rows)
    combined = rows.unionByName(trees, allowMissingColumns=True).repartition(
        n_partitions, *keys
    )
    # Sort by hash first to avoid most comparisons of the long string keys.
    return combined.sortWithinPartitions(xxhash64(*keys), *keys, "tree_no").mapInArrow(
        score_partition, schema
    )


def predict_trees(
    models: DataFrame,
    df: DataFrame,
    by: Sequence[str] = SERIES_KEYS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``y_pred`` column using each series' trees. It is null if the model or a feature value is missing.

    ``keep`` selects the input columns to pass through and defaults to all of them.
    """
    passthrough_cols = list(df.columns if keep is None else keep)

    def append_predictions(
        rows: pa.Table, stages: _StagedPredictions, schema: pa.Schema
    ) -> pa.Table:
        prediction = np.full(len(rows), np.nan)
        for _, prediction in stages:
            pass
        return pa.table(
            [
                *rows.select(passthrough_cols).columns,
                pa.array(prediction, from_pandas=True),
            ],
            schema=schema,
        )

    return _apply_trees(
        models, df, by, append_predictions, passthrough_cols, "y_pred double"
    )


def staged_errors(
    models: DataFrame,
    df: DataFrame,
    label: str = "y_true",
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute the row count ``n`` and ``mse`` per series, ``split`` and boosting stage ``n_trees``."""
    keys = [*by, "split"]

    def sum_squared_errors(
        rows: pa.Table, stages: _StagedPredictions, schema: pa.Schema
    ) -> pa.Table:
        _, first_rows, split_ids = np.unique(
            rows["split"].to_numpy(), return_index=True, return_inverse=True
        )
        groups = rows.select(keys).take(first_rows).to_pylist()
        sizes = np.bincount(split_ids)
        y_true = rows[label].to_numpy()
        records = [
            group | {"n_trees": tree_no, "n": size, "sse": sse}
            for tree_no, prediction in stages
            for group, size, sse in zip(
                groups, sizes, np.bincount(split_ids, (prediction - y_true) ** 2)
            )
        ]
        return pa.Table.from_pylist(records, schema)

    partial_sums = _apply_trees(
        models, df, by, sum_squared_errors, keys, "n_trees int, n bigint, sse double"
    )
    return partial_sums.groupBy(*keys, "n_trees").agg(
        *exprs("sum(n) AS n", "sum(sse) / sum(n) AS mse")
    )


def feature_importances(
    models: DataFrame, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute each ``feature``'s share of a tree's squared error reduction, averaged over trees that have a split."""
    return (
        models.selectExpr(
            "*", "aggregate(gains, 0D, (total, gain) -> total + gain) AS _total"
        )
        .selectExpr(
            *by,
            "n_train",
            "_total",
            "inline(arrays_zip(features, gains)) AS (feature, _gain)",
        )
        .groupBy(*by, "feature", "n_train")
        .agg(*exprs("coalesce(avg(try_divide(_gain, _total)), 0) AS importance"))
    )
