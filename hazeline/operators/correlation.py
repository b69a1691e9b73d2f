"""Pearson and Spearman correlations of column pairs, computed over pairwise-complete rows."""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hazeline.functions.arrow import (
    list_column_to_numpy,
    map_groups,
    build_output_schemas,
)
from hazeline.functions.sql import all_not_null, exprs, is_in, stack, with_columns
from hazeline.operators.quantiles import with_cumulative_weights
from hazeline.sources.workspace import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    collect_metadata,
    materialize,
)

# Quantiles per column for approximate ranking; keeps the rank correlation error below 0.01.
RANK_STEPS = 2048

# A value is frequent if it makes up more than this fraction of its column, so at most 10,000 values qualify.
_FREQUENT_SHARE = 1e-4

# Fan-in of the first merge stage, in tasks. Keeps the final merge small even with a million tasks.
_TASKS_PER_LANE = 1024

# Maps a batch and its per-column values to the array to correlate, indexed by (column, paired column, row).
_Operands = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

# A pair of columns is summarised as n, two means, two minima, two maxima and a 2 x 2 scatter matrix.
_NO_ROWS = np.array([0, 0, 0, np.inf, np.inf, -np.inf, -np.inf, 0, 0, 0, 0])


def _raw_operands(_batch: pa.RecordBatch, values: np.ndarray) -> np.ndarray:
    return np.broadcast_to(values[:, None], (len(values), *values.shape))


def _rank_operands(batch: pa.RecordBatch, values: np.ndarray) -> np.ndarray:
    ranks = np.zeros((len(values), *values.shape))
    for index, column in enumerate(values):
        ranks[index].T[~np.isnan(column)] = (
            batch[f"_ranks_{index}"].flatten().to_numpy().reshape(-1, len(values))
        )
    return ranks


def _summarise_pair(pair: np.ndarray) -> np.ndarray:
    if not pair.size:
        return _NO_ROWS
    centred = pair - pair.mean(axis=1, keepdims=True)
    return np.hstack(
        [
            pair.shape[1],
            pair.mean(axis=1),
            pair.min(axis=1),
            pair.max(axis=1),
            *centred @ centred.T,
        ]
    )


def _merge(summaries: np.ndarray) -> np.ndarray:
    """Merge partial summaries along the first axis of an array indexed by (partial, pair, statistic)."""
    n, mean, low, high, scatter = np.split(summaries, [1, 3, 5, 7], axis=2)
    pooled_mean = (n * mean).sum(axis=0) / np.maximum(n.sum(axis=0), 1)
    between_scatter = (
        n
        * (mean - pooled_mean)[..., [0, 0, 1, 1]]
        * (mean - pooled_mean)[..., [0, 1, 0, 1]]
    )
    return np.hstack(
        [
            n.sum(axis=0),
            pooled_mean,
            low.min(axis=0),
            high.max(axis=0),
            (scatter + between_scatter).sum(axis=0),
        ]
    )


def _coefficient(summary: np.ndarray) -> float | None:
    _, low, high, (xx, xy, _, yy) = np.split(summary, [3, 5, 7])
    return (
        float(np.clip(xy / np.sqrt(xx) / np.sqrt(yy), -1, 1))
        if (low < high).all()
        else None
    )


def _correlate(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], **methods: _Operands
) -> DataFrame:
    """Compute ``n`` and each named correlation per group and column pair; a constant column gives a null correlation.

    Each task pre-aggregates its rows to one summary per group, and only the summaries are shuffled. Because each pair
    uses a different subset of rows, plain SQL would need a copy of every row per pair, or hundreds of aggregates.
    """
    pairs = list(combinations(range(len(columns)), 2))
    empty_summary = np.tile(_NO_ROWS, (len(pairs) * len(methods), 1))
    schema, arrow_schema = build_output_schemas(
        df, by, "_lane int, summary array<double>"
    )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            values = np.array(
                [batch[name].to_numpy(zero_copy_only=False) for name in columns], float
            )
            not_null, operands = ~np.isnan(values), [
                get_operands(batch, values) for get_operands in methods.values()
            ]
            groups = (
                batch.select(by).to_pandas().groupby(list(by)).indices.values()
                if by
                else [np.arange(len(batch))]
            )
            for rows in groups:
                key = tuple(batch[name][rows[0]].as_py() for name in by)
                pair_rows = (
                    (a, b, rows[not_null[a, rows] & not_null[b, rows]])
                    for a, b in pairs
                )
                partials = [
                    _summarise_pair(np.array([x[a, b][idx], x[b, a][idx]]))
                    for a, b, idx in pair_rows
                    for x in operands
                ]
                totals[key] = _merge(
                    np.array([totals.get(key, empty_summary), partials])
                )
        merge_bucket = TaskContext.get().partitionId() // _TASKS_PER_LANE
        rows = [
            dict(zip(by, key), _lane=merge_bucket, summary=summary.ravel())
            for key, summary in totals.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def merge_partials(partials: pa.Table) -> np.ndarray:
        return _merge(
            np.reshape(
                [
                    empty_summary.ravel(),
                    *list_column_to_numpy(partials["summary"].drop_null()),
                ],
                (-1, *empty_summary.shape),
            )
        )

    def compute_coefficients(partials: pa.Table) -> Iterator[dict]:
        for (a, b), pair_stats in zip(
            pairs, np.split(merge_partials(partials), len(pairs))
        ):
            coefficients = dict(zip(methods, map(_coefficient, pair_stats)))
            yield {
                "column_a": columns[a],
                "column_b": columns[b],
                "n": int(pair_stats[0, 0]),
            } | coefficients

    def summarise_bucket(partials: pa.Table) -> list[dict]:
        return [{"summary": merge_partials(partials).ravel()}]

    task_summaries = df.mapInArrow(summarise_partition, schema)
    summaries = map_groups(
        task_summaries, [*by, "_lane"], summarise_bucket, "summary array<double>"
    ).drop("_lane")
    if not by:
        # Add a null summary so that every pair is returned even when the input is empty.
        summaries = summaries.union(df.sparkSession.sql("SELECT NULL"))
    added_schema = ", ".join(
        [
            "column_a string, column_b string, n bigint",
            *(f"{name} double" for name in methods),
        ]
    )
    return map_groups(summaries, by, compute_coefficients, added_schema)


def _build_rank_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Build a lookup table with the count ``n`` and average ranks of each distinct ``value`` in each column.

    There is one rank per paired column, computed over the rows where that column is non-null. Ranks are scaled to
    between 0 and 1 and listed in the order of ``columns``.
    """
    weights = [f"with_{index}" for index in range(len(columns))]
    unpivot_expr = stack(
        ("_column", "value"),
        ((str(index), f"double({name})") for index, name in enumerate(columns)),
    )
    counts = (
        df.selectExpr(
            *by,
            *(
                f"{name} IS NOT NULL AS {weight}"
                for name, weight in zip(columns, weights)
            ),
            unpivot_expr,
        )
        .where(all_not_null([*by, "_column", "value"]))
        .groupBy(*by, "_column", "value")
        .agg(*exprs(*(f"count_if({weight}) AS {weight}" for weight in weights)))
    )
    ranks = ", ".join(
        f"({w}_below + {w} / 2) / greatest({w}_total, 1)" for w in weights
    )
    cumulative = with_cumulative_weights(counts, [*by, "_column"], weights)
    return cumulative.selectExpr(
        *by,
        "_column",
        "value",
        f"greatest({', '.join(weights)}) n",
        f"array({ranks}) ranks",
    )


def _with_exact_ranks(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add each column's ranks, using a broadcast join for low-cardinality columns (typical of sensor data).

    For high-cardinality columns, only the frequent values are broadcast. The remaining values of all such columns
    are looked up in a single join, which then has no hot keys.
    """
    rank_table = materialize(_build_rank_table(df, columns, by))
    ranked = df.select(*by, *columns)
    high_cardinality = []
    sizes = {
        row[0]: row[1:]
        for row in collect_metadata(
            rank_table.groupBy("_column").agg(*exprs("count(*)", "sum(n)"))
        )
    }
    for index, name in enumerate(columns):
        ranks, (n_distinct, n_total) = rank_table.where(
            f"_column = {index}"
        ), sizes.get(index, (0, 0))
        if n_distinct > MAX_BROADCAST_ROWS:
            ranks = ranks.where(f"n > {_FREQUENT_SHARE * n_total}")
            n_distinct = round(1 / _FREQUENT_SHARE)
            high_cardinality.append(index)
        ranks = ranks.selectExpr(*by, f"value AS {name}", f"ranks AS _ranks_{index}")
        ranked = ranked.where(all_not_null(by)).join(
            broadcast_if_small(ranks, n_distinct), [*by, name], "left"
        )
    if not high_cardinality:
        return ranked
    ranked = materialize(
        ranked.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    unranked = (
        (str(index), f"IF(_ranks_{index} IS NULL, double({columns[index]}), NULL)")
        for index in high_cardinality
    )
    unpivoted = ranked.selectExpr("_row", *by, stack(("_column", "value"), unranked))
    rare_ranks = unpivoted.join(
        rank_table.where(is_in("_column", high_cardinality)).hint("merge"),
        [*by, "_column", "value"],
    )
    rare_ranks = rare_ranks.groupBy("_row").agg(
        *exprs("map_from_entries(collect_list(struct(_column, ranks))) AS _rare")
    )
    rank_exprs = {
        f"_ranks_{index}": f"coalesce(_ranks_{index}, _rare[{index}])"
        for index in high_cardinality
    }
    return with_columns(
        ranked.join(rare_ranks.hint("merge"), "_row", "left"), **rank_exprs
    ).drop("_row", "_rare")


def _approximate_ranks(df: DataFrame, columns: Sequence[str]) -> _Operands:
    """Return a function that ranks values against approximate quantiles, computed for all column pairs in one pass."""
    pairs = list(permutations(range(len(columns)), 2))
    probabilities = f"array({', '.join(f'{(step + 0.5) / RANK_STEPS}D' for step in range(RANK_STEPS))})"
    pair_exprs = (
        (str(i), f"IF({columns[b]} IS NULL, NULL, double({columns[a]}))")
        for i, (a, b) in enumerate(pairs)
    )
    values = (
        df.selectExpr(stack(("_pair", "value"), pair_exprs))
        .where("value IS NOT NULL")
        .groupBy("_pair")
    )
    quantile_rows = collect_metadata(
        values.agg(
            *exprs(f"percentile_approx(value, {probabilities}, {2 * RANK_STEPS})")
        )
    )
    quantiles = {
        pairs[index]: np.array(cut_points) for index, cut_points in quantile_rows
    }

    def lookup_ranks(_batch: pa.RecordBatch, values: np.ndarray) -> np.ndarray:
        ranks = np.zeros((len(values), *values.shape))
        for (a, b), cut_points in quantiles.items():
            # Summing the left and right insertion points ranks ties at the midpoint of the quantiles they span.
            ranks[a, b] = cut_points.searchsorted(
                values[a], "left"
            ) + cut_points.searchsorted(values[a], "right")
        return ranks

    return lookup_ranks


def pearson_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation of every pair; ``column_a`` precedes ``column_b`` in ``columns``."""
    return _correlate(df.select(*by, *columns), columns, by, pearson=_raw_operands)


def spearman_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Spearman correlation of every pair from exact ranks; ties get their average rank."""
    return _correlate(
        _with_exact_ranks(df, columns, by), columns, by, spearman=_rank_operands
    )


def compare_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute both exact correlations; ``spearman_higher`` (a signed comparison) suggests a nonlinear relationship."""
    corr_df = _correlate(
        _with_exact_ranks(df, columns, by),
        columns,
        by,
        pearson=_raw_operands,
        spearman=_rank_operands,
    )
    return corr_df.selectExpr(
        "*", "(spearman - pearson > 1e-9) IS TRUE AS spearman_higher"
    )


def approximate_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact Pearson and approximate Spearman correlations over the whole table, without shuffling its rows."""
    return _correlate(
        df.select(*columns),
        columns,
        (),
        pearson=_raw_operands,
        spearman=_approximate_ranks(df, columns),
    )
