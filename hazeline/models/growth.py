"""Distributed, level-wise tree training for all long series at once, using Spark aggregations.

Each level runs one aggregation by series, tree, node, feature and split point, and one join that routes rows to child
nodes. A node's rows stay distributed until it has at most ``task_rows`` rows; a single task then builds its subtree
with the same split rule. The job count depends on tree depth and boosting rounds, not on the number of series.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, greatest, when

from hazeline.functions.arrow import map_groups, build_output_schemas
from hazeline.functions.sql import exprs, is_in, literal, lookup, with_columns
from hazeline.models.design import FeatureSet
from hazeline.models.ensembles import LEAF, TreeSettings
from hazeline.models.small_nodes import BinnedRows, Samples
from hazeline.models.split_rule import (
    best_splits,
    bootstrap_weights,
    sample_features,
    node_means,
)
from hazeline.models.tree_scoring import predict_trees
from hazeline.session import get_cpu_bound_partition_count
from hazeline.sources.workspace import broadcast_if_small, materialize, scratch_tables

_SERIES_COLUMNS = (
    "candidate",
    "_seed",
    "_n_train",
    "_label_unit",
    "_lowest",
    "_highest",
)
_NODE_SCHEMA = "number long, mean double, feature long, threshold double, gain double"


def _build_root_samples(
    df: DataFrame,
    features: FeatureSet,
    candidates: Sequence[TreeSettings],
    round_no: int,
) -> DataFrame:
    """Build the root node samples for each tree in a round: all trees of a forest, or the next boosted tree."""

    def sample_weights(row_seeds: pa.Array, tree_nos: pa.Array) -> pa.Array:
        return pa.array(bootstrap_weights(row_seeds.to_numpy(), tree_nos.to_numpy()))

    forest_sizes = {
        index: settings.n_trees
        for index, settings in enumerate(candidates)
        if not settings.boosted
    }
    last_tree_expr = lookup("candidate", forest_sizes, str(round_no))
    tree_no_expr = f"explode(sequence(IF({is_in('candidate', forest_sizes)}, 1, {round_no}), {last_tree_expr})) AS tree_no"
    samples_df = with_columns(
        df.selectExpr("*", tree_no_expr),
        _weight="1L",
        _cells=features.on_grid().cells(),
    )
    if bootstrap_candidates := [
        index
        for index, settings in enumerate(candidates)
        if settings.bootstrap and not round_no
    ]:
        weight_col = greatest(
            arrow_udf(sample_weights, "long")("_row_seed", "tree_no"), "_least_weight"
        )
        samples_df = samples_df.withColumn(
            "_weight",
            when(col("candidate").isin(bootstrap_candidates), weight_col).otherwise(1),
        )
    all_features_expr = f"sequence(0, {len(features.names) - 1})"
    return with_columns(
        samples_df.filter("_weight > 0"),
        _node="1L",
        _size="bigint(NULL)",
        _drawn=all_features_expr,
    )


def _split_node(
    sums: pa.Table, features: FeatureSet, candidates: Sequence[TreeSettings]
) -> Iterator[dict]:
    """Find a node's best split from its sums per feature and value. The ``LEAF`` row holds the node totals."""
    sums = sums.sort_by([("feature", "ascending"), ("value", "descending")])
    node_stats, bins, n_features = (
        sums[:1].to_pylist()[0],
        sums[1:],
        len(features.names),
    )
    settings = candidates[node_stats["candidate"]]
    stat_columns = ("n", "weight", "total")

    def sample_node_features(node_id: int, size: int) -> np.ndarray:
        keys = np.array(
            [[node_stats["_seed"]], [node_stats["tree_no"]], [node_id], [size]]
        )
        return np.flatnonzero(sample_features(*keys, n_features, settings))

    bins = bins.filter(
        np.isin(
            bins["feature"].to_numpy(),
            sample_node_features(node_stats["_node"], node_stats["n"]),
        )
    )
    cumsums = [bins[name].to_numpy().cumsum() for name in stat_columns]
    totals = [np.array([node_stats[name]]) for name in stat_columns]
    (feature,), (split_index,), (gain,) = best_splits(
        bins["feature"].to_numpy(), cumsums, totals, n_features, settings.min_leaf
    )
    (mean,) = node_means(*totals[1:], np.array([node_stats["rest"]]))
    node = {
        "number": node_stats["_node"],
        "mean": mean,
        "feature": feature,
        "gain": gain,
    }
    if feature != LEAF:
        adjacent_values = bins["value"].to_numpy()[split_index : split_index + 2]
        n_right = cumsums[0][split_index]
        node["threshold"] = (
            adjacent_values.mean(dtype=float)
            if feature < len(features.numeric)
            else 0.5
        )
        node["sizes"] = [node_stats["n"] - n_right, n_right]
        node["drawn"] = [
            sample_node_features(2 * node_stats["_node"] + side, size).tolist()
            for side, size in enumerate(node["sizes"])
        ]
    yield node


def _grow_subtrees(
    samples_df: DataFrame,
    tree_keys: Sequence[str],
    features: FeatureSet,
    candidates: Sequence[TreeSettings],
) -> DataFrame:
    """Grow each small node's subtree within a single task and return all nodes, including the subtree roots."""
    schema, arrow_schema = build_output_schemas(samples_df, tree_keys, _NODE_SCHEMA)

    def grow_subtree(node_rows: pa.Table) -> pa.Table:
        sample_arrays = (
            node_rows[name].to_numpy() for name in ("_weight", "_label", "_remainder")
        )
        root = np.array(
            [
                [len(node_rows)],
                [node_rows["tree_no"][0].as_py()],
                [node_rows["_node"][0].as_py()],
            ]
        )
        settings = candidates[node_rows["candidate"][0].as_py()]
        nodes, _ = BinnedRows(node_rows, features).finish(
            Samples(np.arange(len(node_rows)), *sample_arrays, *root), settings
        )
        columns = nodes.number, nodes.mean, nodes.feature, nodes.threshold, nodes.gain
        return pa.table(
            [*node_rows.select(tree_keys).take(nodes.root).columns, *columns],
            schema=arrow_schema,
        )

    partitioned_df = samples_df.drop("_cells", "_drawn").repartition(
        get_cpu_bound_partition_count(samples_df.sparkSession), *tree_keys, "_node"
    )
    return partitioned_df.groupBy(*tree_keys, "_node").applyInArrow(
        grow_subtree, schema
    )


def _grow_nodes(
    samples_df: DataFrame,
    tree_keys: Sequence[str],
    features: FeatureSet,
    candidates: Sequence[TreeSettings],
    task_rows: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    node_keys = [*tree_keys, "_node"]
    small_node_dfs = []
    upper_level_dfs = []
    agg_exprs = exprs(
        "count(*) n",
        "sum(_weight) weight",
        "sum(_weight * _label) total",
        "sum(_weight * _remainder) rest",
    )
    explode_expr = f"explode(map_concat(_cells, map({LEAF}, 0F))) AS (feature, value)"
    while not (
        large_node_df := samples_df.filter(f"_size IS NULL OR _size > {task_rows}")
    ).isEmpty():
        bins_df = large_node_df.selectExpr("*", explode_expr).filter(
            f"feature = {LEAF} OR array_contains(_drawn, feature)"
        )
        bins_df = bins_df.groupBy(*node_keys, "feature", "value").agg(*agg_exprs)
        find_split = partial(_split_node, features=features, candidates=candidates)
        splits_df = checkpoint(
            map_groups(
                bins_df,
                node_keys,
                find_split,
                f"{_NODE_SCHEMA}, sizes array<long>, drawn array<array<int>>",
            )
        )
        upper_level_dfs.append(splits_df.drop("_node", "sizes", "drawn"))
        routed_df = large_node_df.join(
            broadcast_if_small(splits_df.filter(f"feature != {LEAF}")), node_keys
        )
        side_expr = "int(coalesce(_cells[int(feature)], 0) >= threshold)"
        routed_df = with_columns(
            routed_df,
            _node=f"2 * _node + {side_expr}",
            _size=f"sizes[{side_expr}]",
            _drawn=f"drawn[{side_expr}]",
        )
        samples_df = checkpoint(routed_df.select(*samples_df.columns))
        small_node_dfs.append(samples_df.filter(f"_size <= {task_rows}"))
    subtrees_df = _grow_subtrees(
        reduce(DataFrame.union, small_node_dfs, samples_df.limit(0)),
        tree_keys,
        features,
        candidates,
    )
    return reduce(DataFrame.union, upper_level_dfs, subtrees_df)


def _assemble_trees(
    nodes_df: DataFrame,
    by: Sequence[str],
    features: FeatureSet,
    candidates: Sequence[TreeSettings],
) -> DataFrame:
    """Aggregate nodes into one row per tree, converting leaf values and gains back to the original label scale."""
    learning_rates = {
        index: settings.learning_rate
        for index, settings in enumerate(candidates)
        if settings.boosted
    }
    weight_expr = (
        f"IF(tree_no = 0, 1D, {lookup('candidate', learning_rates, 'double(NULL)')})"
    )
    leaf_value_expr = f"IF({weight_expr} IS NULL, least(greatest(mean * _label_unit, _lowest), _highest), mean * _label_unit)"
    node_fields = f"number, smallint(feature) AS feature, IF(feature = {LEAF}, {leaf_value_expr}, threshold) AS value"
    sorted_nodes_col = expr(
        f"sort_array(collect_list(struct({node_fields}, gain * pow(_label_unit, 2) AS gain))) AS nodes"
    )
    feature_gain_expr = "aggregate(nodes, 0D, (total, node) -> total + IF(node.feature = feature, node.gain, 0))"
    return (
        nodes_df.groupBy(
            *by, "tree_no", *exprs(f"{weight_expr} AS weight", "_n_train AS n_train")
        )
        .agg(sorted_nodes_col)
        .selectExpr(
            "* EXCEPT (nodes)",
            f"array({', '.join(map(literal, features.names))}) AS features",
            f"transform(sequence(0, {len(features.names) - 1}), feature -> {feature_gain_expr}) AS gains",
            "nodes.feature AS node_features",
            "nodes.value AS node_values",
        )
    )


def grow_by_aggregation(
    df: DataFrame,
    by: Sequence[str],
    features: FeatureSet,
    candidates: Sequence[TreeSettings],
    task_rows: int,
) -> DataFrame:
    """Fit trees for each ``by`` group of quantised training rows, using the settings indexed by its ``candidate``."""
    tree_keys = list(dict.fromkeys([*by, *_SERIES_COLUMNS, "tree_no"]))
    model_dfs = []
    boosting_rounds = {
        index: settings.n_trees
        for index, settings in enumerate(candidates)
        if settings.boosted
    }
    internal_columns = (name for name in df.columns if name.startswith("_"))
    df = df.select(
        *dict.fromkeys(
            [*by, "candidate", "local_ts", *features.numeric, *internal_columns]
        )
    )
    with ExitStack() as previous_round:
        for round_no in range(max(boosting_rounds.values(), default=0) + 1):
            with ExitStack() as current_round:
                checkpoint = current_round.enter_context(
                    scratch_tables(df.sparkSession)
                )
                df = checkpoint(df)
                previous_round.close()
                samples_df = _build_root_samples(
                    df, features, candidates, round_no
                ).drop(*features.numeric)
                nodes_df = _grow_nodes(
                    samples_df, tree_keys, features, candidates, task_rows, checkpoint
                )
                model_dfs.append(
                    materialize(_assemble_trees(nodes_df, by, features, candidates))
                )
                df = predict_trees(
                    model_dfs[-1],
                    df.filter(f"{lookup('candidate', boosting_rounds)} > {round_no}"),
                    by,
                )
                df = with_columns(
                    df, _label="_label - bigint(rint(y_pred / _label_unit))"
                ).drop("y_pred")
                previous_round.push(current_round.pop_all())
    return reduce(DataFrame.union, model_dfs)
