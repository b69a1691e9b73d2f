"""Per-series training and cross-validation of decision trees, random forests and gradient-boosted trees.

MLlib fits one model at a time, which does not scale to thousands of series, so all series are trained together. Spark
quantises the rows (:mod:`~hazeline.models.grid`) and splits nodes with more than ``task_rows`` rows by distributed
aggregation (:mod:`~hazeline.models.growth`). Smaller nodes, including entire short series, are grown within a task.
Both paths apply the same :mod:`~hazeline.models.split_rule` to exact sums, so ``task_rows`` controls where the work
runs but never affects the fitted model.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeline.functions.arrow import build_output_schemas, pack_columns
from hazeline.functions.sql import all_not_null, exprs, lookup, with_columns
from hazeline.models.bundles import SeriesBundles
from hazeline.models.design import FeatureSet
from hazeline.models.ensembles import LEAF, TREE_COLUMNS, TreeSettings
from hazeline.models.grid import compute_series_stats, put_on_grid
from hazeline.models.growth import grow_by_aggregation
from hazeline.models.small_nodes import BinnedRows, Nodes, Samples, runs
from hazeline.models.split_rule import bootstrap_weights
from hazeline.models.tree_scoring import descend, predict_trees
from hazeline.sources.workspace import broadcast_if_small, materialize
from hazeline.vocabulary import SERIES_KEYS

# Maximum rows in a node grown within a single task: eleven years of hourly data, about 50 MB of arrays.
TASK_ROWS = 100_000

# Batch size for forest training, in (row, tree) pairs. Large enough to amortise the fixed cost of each tree level.
_ROWS_AT_ONCE = 1 << 17


def _grow_trees(
    table: pa.Table,
    features: FeatureSet,
    settings: TreeSettings,
    larger_min_leaves: Sequence[int] = (),
) -> Iterator[tuple[np.ndarray, np.ndarray, int, Nodes, np.ndarray]]:
    """Grow a bundle's trees in batches, yielding ``(key_rows, tree_ids, min_leaf, nodes, fitted)``.

    ``key_rows`` holds the index of one row from each tree's ``_unit``. ``fitted`` holds the leaf mean, in quantised
    label units, of each row the trees were grown on. For boosted models, this covers all training rows.
    """
    binned = BinnedRows(table, features)
    train_idx = np.flatnonzero(table["_is_train"].to_numpy())
    _, starts, sizes = np.unique(
        table["_unit"].to_numpy()[train_idx], return_index=True, return_counts=True
    )
    names = (
        "_label",
        "_label_unit",
        "_lowest",
        "_highest",
        "_row_seed",
        "_least_weight",
        "_share",
        "_shares",
    )
    labels, scale, y_min, y_max, row_seeds, min_weights, shard_ids, n_shards = (
        table[name].to_numpy() for name in names
    )
    first_rows = train_idx[starts]
    labels = labels.copy()
    remainders = table["_remainder"].to_numpy()
    if settings.boosted:
        batches = (
            (np.arange(len(first_rows)), np.full(len(first_rows), tree_id))
            for tree_id in range(settings.n_trees + 1)
        )
    else:
        units, offsets = np.nonzero(
            np.arange(settings.n_trees) % n_shards[first_rows, None]
            == shard_ids[first_rows, None]
        )
        batch_ids = np.cumsum(sizes[units]) // _ROWS_AT_ONCE
        batches = np.hsplit(
            np.array([units, offsets + 1]), np.flatnonzero(np.diff(batch_ids)) + 1
        )
    for units, tree_ids in batches:
        rows = (
            train_idx
            if settings.boosted
            else train_idx[runs(starts[units], sizes[units])]
        )
        counts = sizes[units]
        key_rows = first_rows[units]
        weights = np.ones_like(rows)
        if settings.bootstrap:
            weights = np.maximum(
                bootstrap_weights(row_seeds[rows], tree_ids.repeat(counts)),
                min_weights[rows],
            )
            in_bag = np.flatnonzero(weights)
            rows = rows[in_bag]
            weights = weights[in_bag]
            counts = np.diff(in_bag.searchsorted(counts.cumsum()), prepend=0)
        samples = Samples(
            rows,
            weights,
            labels[rows],
            remainders[rows],
            counts,
            tree_ids,
            np.ones_like(tree_ids),
        )
        nodes, fitted = binned.finish(samples, settings)
        if settings.boosted:
            labels[rows] -= np.rint(settings.weight(tree_ids[0]) * fitted).astype(
                np.int64
            )
        for min_leaf in (settings.min_leaf, *larger_min_leaves):
            if min_leaf > settings.min_leaf:
                nodes = binned.with_larger_leaves(
                    nodes, samples, replace(settings, min_leaf=min_leaf)
                )
            node_rows = key_rows[nodes.root]
            means = nodes.mean * scale[node_rows]
            means = (
                means
                if settings.boosted
                else means.clip(y_min[node_rows], y_max[node_rows])
            )
            yield key_rows, tree_ids, min_leaf, nodes._replace(
                mean=means, gain=nodes.gain * scale[node_rows] ** 2
            ), fitted


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _fit_model_rows(
    table: pa.Table, features: FeatureSet, family: Sequence[TreeSettings]
) -> Iterator[tuple]:
    (settings,) = family
    for key_rows, tree_ids, _, nodes, _ in _grow_trees(table, features, settings):
        gains, offsets = np.zeros(
            (len(key_rows), len(features.names))
        ), nodes.root.searchsorted(range(len(key_rows) + 1))
        np.add.at(gains, (nodes.root, nodes.feature), nodes.gain)
        node_arrays = nodes.feature.astype(np.int16), np.where(
            nodes.feature == LEAF, nodes.mean, nodes.threshold
        )
        scalar_cols = (
            tree_ids,
            list(map(settings.weight, tree_ids)),
            table["_n_train"].take(key_rows),
        )
        list_cols = _matrix_to_list_array(gains), *(
            pa.ListArray.from_arrays(offsets, values) for values in node_arrays
        )
        yield key_rows, *scalar_cols, pa.repeat(
            features.names, len(key_rows)
        ), *list_cols


def _fit_predict_bundle(
    table: pa.Table, features: FeatureSet, family: Sequence[TreeSettings]
) -> Iterator[tuple]:
    """Fit once for the whole family and yield the scored rows with this bundle's partial predictions per candidate."""
    min_splits = sorted({candidate.min_split for candidate in family}, reverse=True)
    min_leaves = sorted({candidate.min_leaf for candidate in family})
    n_trees = max(candidate.n_trees for candidate in family)
    shared_settings = replace(
        family[0], n_trees=n_trees, min_leaf=min_leaves[0], min_split=min_splits[-1]
    )
    matrix = features.matrix(table, np.float32)
    units = table["_unit"].to_numpy()
    scored_idx = np.flatnonzero(table["_is_scored"].to_numpy())
    totals = np.zeros((len(family), len(table)))
    # Boosting already assigns the training rows to leaves, so only the remaining rows need a tree traversal.
    fitted_idx = np.flatnonzero(table["_is_train"].to_numpy() & shared_settings.boosted)
    pending_idx = np.setdiff1d(scored_idx, fitted_idx)
    label_scale = table["_label_unit"].to_numpy()[fitted_idx]
    pending_units = units[pending_idx]
    fitted_totals = np.zeros((len(family), len(fitted_idx)))
    for key_rows, tree_ids, min_leaf, nodes, fitted in _grow_trees(
        table, features, shared_settings, min_leaves[1:]
    ):
        for candidate, total in zip(family, fitted_totals):
            if candidate.boosted and tree_ids[0] <= candidate.n_trees:
                total += candidate.weight(tree_ids[0]) * (fitted * label_scale)
        starts, stops = (
            pending_units.searchsorted(units[key_rows], side)
            for side in ("left", "right")
        )
        rows = pending_idx[runs(starts, stops - starts)]
        trees = np.arange(len(key_rows)).repeat(stops - starts)
        node_idx = nodes.root.searchsorted(range(len(key_rows)))[trees]
        for min_split in min_splits:
            descend(
                nodes.root,
                nodes.feature,
                nodes.threshold,
                matrix,
                rows,
                node_idx,
                nodes.size >= min_split,
            )
            for candidate, total in zip(family, totals):
                if (candidate.min_leaf, candidate.min_split) == (min_leaf, min_split):
                    weight = (
                        candidate.weight(tree_ids[0])
                        if candidate.boosted
                        else 1 / candidate.n_trees
                    )
                    np.add.at(
                        total,
                        rows,
                        (weight * (tree_ids <= candidate.n_trees))[trees]
                        * nodes.mean[node_idx],
                    )
    totals[:, fitted_idx] = fitted_totals
    totals[:, np.isnan(matrix).any(axis=1)] = np.nan
    yield scored_idx, _matrix_to_list_array(totals.T[scored_idx])


class _GroupedTreeFitter:
    """Fits one model per ``by`` group. Rows must have ``_family`` (an index into ``families``) and ``_is_train``."""

    def __init__(
        self,
        df: DataFrame,
        features: FeatureSet,
        families: Sequence[Sequence[TreeSettings]],
        label: str,
        by: Sequence[str],
        task_rows: int,
        copies: Sequence[str] = (),
    ):
        self._features = features
        self._families = families
        self.keys = [*by, *copies]
        seed = lookup(
            "_family", {index: family[0].seed for index, family in enumerate(families)}
        )
        self._rows = with_columns(
            df.filter(all_not_null(by)),
            # Trees compare in single precision, which halves the shuffle and hides rounding noise in derived features.
            **{name: f"float({name})" for name in features.numeric},
            _y=f"double({label})",
            _is_train=f"(_is_train AND {all_not_null([*features.numeric, label])}) IS TRUE",
            _seed=f"xxhash64({', '.join([seed, *by])})",
        )
        max_shards = min(
            1 if candidate.boosted else candidate.n_trees
            for family in families
            for candidate in family
        )
        series_stats = materialize(
            compute_series_stats(self._rows, self.keys, features)
        )
        self.bundles = SeriesBundles(series_stats, self.keys, task_rows, max_shards)

    def of_short_series(
        self,
        fit_fn: Callable[..., Iterator[tuple]],
        kept: Sequence[str],
        added_schema: str,
    ) -> DataFrame:
        """Apply ``fit_fn`` to each family in each bundle; it must yield row indices followed by the added columns."""
        features = self._features
        families = self._families
        schema, arrow_schema = build_output_schemas(self._rows, kept, added_schema)
        internal_cols = (name for name in self._rows.columns if name.startswith("_"))
        input_df = self._rows.select(
            *dict.fromkeys(
                [*self.keys, "local_ts", *features.numeric, *kept, *internal_cols]
            )
        )
        packed, unpack = pack_columns(
            put_on_grid(self.bundles.place(input_df), features), ["_bundle"]
        )

        def process_bundle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bundle = unpack(pa.Table.from_batches(batches)).sort_by("_unit")
            for family in pc.unique(bundle["_family"]):
                table = bundle.filter(pc.equal(bundle["_family"], family))
                for rows, *columns in fit_fn(table, features, families[family.as_py()]):
                    columns = [*table.select(kept).take(rows).columns, *columns]
                    yield from pa.table(columns, schema=arrow_schema).to_batches()

        return packed.groupBy("_bundle").applyInArrow(process_bundle, schema)

    def long_rows(self) -> DataFrame:
        """Return the quantised rows of the series that are too long to bundle."""
        long_series = broadcast_if_small(self.bundles.left_out, self.bundles.n_left_out)
        return put_on_grid(self._rows.join(long_series, self.keys), self._features)


def fit_trees(
    df: DataFrame,
    features: FeatureSet,
    settings: TreeSettings | Sequence[TreeSettings],
    label: str = "y_true",
    by: Sequence[str] = SERIES_KEYS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit a tree, forest or boosted model on the complete rows of each series and return one row per tree.

    If ``settings`` is a sequence, each series uses the entry indexed by its ``candidate`` column.
    """
    is_single = isinstance(settings, TreeSettings)
    candidates = [settings] if is_single else list(settings)
    rows = with_columns(df, _family="0" if is_single else "candidate", _is_train="true")
    fitter = _GroupedTreeFitter(
        rows, features, [[candidate] for candidate in candidates], label, by, task_rows
    )
    models = fitter.of_short_series(_fit_model_rows, by, TREE_COLUMNS)
    if not fitter.bundles.n_left_out:
        return models
    long_series_df = with_columns(
        fitter.long_rows().filter("_is_train"), candidate="_family"
    )
    return models.union(
        grow_by_aggregation(long_series_df, by, features, candidates, task_rows)
    )


def _fit_and_score(
    df: DataFrame,
    features: FeatureSet,
    candidates: Sequence[TreeSettings],
    label: str,
    by: Sequence[str],
    task_rows: int,
    kept: Sequence[str],
    copies: Sequence[str] = (),
) -> DataFrame:
    """Fit every candidate and return the ``kept`` columns, ``candidate`` and ``y_pred`` for ``_is_scored`` rows."""
    family_keys = dict.fromkeys(candidate.family for candidate in candidates)
    ids_by_family = [
        [index for index, candidate in enumerate(candidates) if candidate.family == key]
        for key in family_keys
    ]
    ids_expr = (
        "array("
        + ", ".join(f"array({', '.join(map(str, ids))})" for ids in ids_by_family)
        + ")[_family]"
    )
    rows = df.selectExpr(
        "*", f"explode(sequence(0, {len(ids_by_family) - 1})) AS _family"
    )
    families = [[candidates[index] for index in ids] for ids in ids_by_family]
    fitter = _GroupedTreeFitter(
        rows, features, families, label, by, task_rows, [*copies, "_family"]
    )
    scored = fitter.of_short_series(
        _fit_predict_bundle, [*kept, "_family"], "parts array<double>"
    )
    scored = scored.selectExpr(
        *kept, f"inline(arrays_zip({ids_expr}, parts)) AS (candidate, y_pred)"
    )
    if fitter.bundles.has_shares:
        scored = scored.groupBy(*kept, "candidate").agg(*exprs("sum(y_pred) AS y_pred"))
    if fitter.bundles.n_left_out:
        rows = fitter.long_rows().selectExpr("*", f"explode({ids_expr}) AS candidate")
        keys = [*fitter.keys, "candidate"]
        models = grow_by_aggregation(
            rows.filter("_is_train"), keys, features, candidates, task_rows
        )
        scored = scored.union(
            predict_trees(models, rows.filter("_is_scored"), keys, [*kept, "candidate"])
        )
    return with_columns(scored, y_pred="nanvl(y_pred, NULL)")


def fit_and_predict(
    df: DataFrame,
    features: FeatureSet,
    settings: TreeSettings,
    train: str,
    keep: Sequence[str],
    label: str = "y_true",
    by: Sequence[str] = SERIES_KEYS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit on the rows matching ``train`` and predict ``y_pred`` for all rows, without storing or shuffling the trees.

    ``keep`` lists the columns to return, which must uniquely identify a row. Series with no training rows are dropped.
    """
    rows = with_columns(df, _is_train=train, _is_scored="true")
    return _fit_and_score(rows, features, [settings], label, by, task_rows, keep).drop(
        "candidate"
    )


def cross_validate_trees(
    df: DataFrame,
    features: FeatureSet,
    candidates: Sequence[TreeSettings],
    n_folds: int,
    label: str = "y_true",
    by: Sequence[str] = SERIES_KEYS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute ``cv_r2`` per series and ``candidate`` (an index into ``candidates``) over the rows with a ``fold``.

    The score is the unweighted mean of the R2 on each held-out fold. A fold with a constant label scores 0.
    """
    rows = df.filter(all_not_null(["fold", *features.numeric, label]))
    rows = rows.selectExpr("*", f"explode(sequence(0, {n_folds - 1})) AS _held")
    rows = with_columns(rows, _is_train="fold != _held", _is_scored="fold = _held")
    holdout_cols = [*by, "fold", "local_ts", "_y"]
    predictions = _fit_and_score(
        rows, features, candidates, label, by, task_rows, holdout_cols, ["_held"]
    )
    r2 = "IF(min(_y) < max(_y), 1 - try_divide(avg(pow(y_pred - _y, 2)), var_pop(_y)), 0)"
    scores = predictions.groupBy(*by, "candidate", "fold").agg(
        *exprs("count(*) AS n", f"{r2} AS r2")
    )
    # Round so that floating-point summation order cannot break ties between candidates.
    return scores.groupBy(*by, "candidate").agg(
        *exprs("sum(n) AS n", "round(avg(r2), 12) AS cv_r2")
    )
