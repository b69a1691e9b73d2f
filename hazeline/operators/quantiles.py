"""Exact quantiles and ranks for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory, and a ranking window
sorts the group in a single task. This module counts equal values first and assigns the distinct values to narrow
range buckets (``_band``). Only bucket totals are combined per group; each bucket is then sorted independently.
The bucket depends only on the value, so the assignment is deterministic across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.functions.sql import all_not_null, exprs, literal, over, stack

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Groups known to have at most this many values take only a few megabytes and need no bucketing.
MAX_VALUES_IN_MEMORY = 250_000

# Monotonic in the value, in steps of 0.025%. The offset keeps the log term positive even for the smallest double.
_BUCKET_EXPR = (
    "coalesce(CAST(signum(value) AS INT) * floor((ln(abs(value)) + 750) * 4096), 0)"
)


def fits_in_memory(max_group_rows: int | None) -> bool:
    """Return whether the group size has a known upper bound small enough for Spark's built-in ``percentile``."""
    return max_group_rows is not None and max_group_rows <= MAX_VALUES_IN_MEMORY


def _drop_missing(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.filter(f"{all_not_null([*by, 'value'])} AND NOT isnan(value)")


def tally(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences of each ``value`` per group as ``weight``, skipping missing values."""
    return _drop_missing(df, by).groupBy(*by, "value").agg(expr("count(*) AS weight"))


def with_cumulative_weights(
    counts: DataFrame,
    by: Sequence[str],
    weights: Sequence[str] = ("weight",),
    bands_where: str = "true",
) -> DataFrame:
    """Add ``w_below`` (the sum over smaller values) and ``w_total`` for each weight column ``w`` of ``counts``.

    ``bands_where`` prunes buckets before sorting; it can reference ``w_before``, ``w_band`` and ``w_total``.
    """
    bucketed = counts.selectExpr("*", f"{_BUCKET_EXPR} AS _band")
    bucket_totals = (
        bucketed.groupBy(*by, "_band")
        .agg(*exprs(*(f"sum({w}) AS {w}_band" for w in weights)))
        .selectExpr(
            "*",
            *(
                f"sum({w}_band) {over(by, '_band')} - {w}_band AS {w}_before"
                for w in weights
            ),
            *(f"sum({w}_band) {over(by)} AS {w}_total" for w in weights),
        )
        .filter(bands_where)
    )
    bucket_window = over([*by, "_band"], "value", "ROWS UNBOUNDED PRECEDING")
    return bucketed.join(bucket_totals.hint("shuffle_hash"), [*by, "_band"]).selectExpr(
        *counts.columns,
        *(f"{w}_before + sum({w}) {bucket_window} - {w} AS {w}_below" for w in weights),
        *(f"{w}_total" for w in weights),
    )


def _quantile_position_expr(probability: float) -> str:
    return f"({literal(float(probability))} * (weight_total - 1))"


def _select_quantile_buckets(
    counts: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    bucket_filter = " OR ".join(
        f"(ceil({position}) >= weight_before AND floor({position}) < weight_before + weight_band)"
        for position in map(_quantile_position_expr, sorted(set(probabilities)))
    )
    return with_cumulative_weights(counts, by, bands_where=bucket_filter)


def _interpolation_expr(probability: float, where: str = "true") -> str:
    position = _quantile_position_expr(probability)
    lower = f"max(value) FILTER (WHERE {where} AND weight_below <= floor({position}))"
    upper = f"max(value) FILTER (WHERE {where} AND weight_below <= ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position})) FILTER (WHERE {where})"


def quantiles_from_counts(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute the value count ``n`` and the named quantiles per group from the output of :func:`tally`.

    Quantile ``p`` interpolates linearly at position ``p * (n - 1)`` of the sorted values.
    """
    quantile_exprs = (
        f"{_interpolation_expr(p)} AS {name}" for name, p in quantiles.items()
    )
    candidates = _select_quantile_buckets(counts, by, list(quantiles.values()))
    return candidates.groupBy(*by).agg(
        *exprs("max(weight_total) AS n", *quantile_exprs)
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute quantiles of an expression as in :func:`quantiles_from_counts`, omitting groups with no values."""
    values = df.selectExpr(*by, f"{value} AS value")
    if not fits_in_memory(max_group_rows):
        return quantiles_from_counts(tally(values, by), by, quantiles)
    quantile_exprs = (
        f"percentile(value, {literal(float(p))}) AS {name}"
        for name, p in quantiles.items()
    )
    return (
        _drop_missing(values, by)
        .groupBy(*by)
        .agg(*exprs("count(*) AS n", *quantile_exprs))
    )


def exact_medians(
    df: DataFrame, values: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute the medians of several named expressions in a single pass over the rows."""
    measures = stack(
        ("_measure", "value"),
        ((str(index), value) for index, value in enumerate(values.values())),
    )
    keys = [*by, "_measure"]
    candidates = _select_quantile_buckets(
        tally(df.selectExpr(*by, measures), keys), keys, [0.5]
    )
    median_exprs = (
        f"{_interpolation_expr(0.5, f'_measure = {index}')} AS {name}"
        for index, name in enumerate(values)
    )
    return candidates.groupBy(*by).agg(*exprs(*median_exprs))


def join_group_columns(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join ``right``, which must have one row per group, onto ``left`` by the group keys."""
    if by:
        return left.join(right.hint("shuffle_hash"), list(by), "left")
    scalar_subquery = right.selectExpr("struct(*)").scalar()
    return left.withColumn("_right", scalar_subquery).selectExpr(
        "* EXCEPT (_right)", "_right.*"
    )
