"""Outlier removal by sigma clipping. There is no lower limit, since concentrations only spike upwards."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from hazeline.functions.sql import exprs
from hazeline.operators.series import with_group_stats
from hazeline.sources.workspace import broadcast_if_small, materialize, scratch_tables
from hazeline.vocabulary import CLIP_SIGMAS, SERIES_KEYS


def _upper_limit_expr(column: str, sigmas: float, if_constant: str) -> str:
    # Comparing min and max detects a constant group even when its mean has floating-point error.
    return f"IF(min({column}) < max({column}), avg({column}) + {sigmas} * stddev_samp({column}), {if_constant})"


def with_clip_limit(
    df: DataFrame,
    column: str = "target",
    sigmas: float = CLIP_SIGMAS,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add ``upper_limit``: the group mean plus ``sigmas`` sample standard deviations, or null for single-row groups."""
    limit_expr = _upper_limit_expr(
        column, sigmas, if_constant=f"IF(count({column}) > 1, max({column}), NULL)"
    )
    return with_group_stats(df, by, f"{limit_expr} AS upper_limit")


def sigma_clip(
    df: DataFrame,
    column: str = "target",
    sigmas: float = CLIP_SIGMAS,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Keep rows strictly below their group's upper limit; constant and single-row groups are dropped entirely."""
    return (
        with_clip_limit(df, column, sigmas, by)
        .filter(f"{column} < upper_limit")
        .drop("upper_limit")
    )


def build_clip_report(
    df: DataFrame,
    column: str = "target",
    sigmas: float = CLIP_SIGMAS,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Report the :func:`sigma_clip` limit and statistics of the retained rows for each group."""
    inlier_filter = f"FILTER (WHERE {column} < upper_limit)"
    return (
        with_clip_limit(df, column, sigmas, by)
        .groupBy(*by)
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "max(upper_limit) AS upper_limit",
                f"count(*) {inlier_filter} AS n_kept",
                f"avg({column}) {inlier_filter} AS mean_kept",
                f"max({column}) {inlier_filter} AS max_kept",
            )
        )
    )


def build_iterative_clip_report(
    df: DataFrame,
    column: str = "target",
    sigmas: float = CLIP_SIGMAS,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Report per-group results of sigma clipping until convergence, so that large spikes cannot mask smaller ones.

    The input is scanned twice. Later iterations process only the remaining rows of groups that have not converged.
    The retained rows are those with a value up to and including ``max_kept``.
    """
    agg_exprs = exprs(
        "count(*) AS n_kept",
        f"avg({column}) AS mean_kept",
        f"max({column}) AS max_kept",
        f"{_upper_limit_expr(column, sigmas, if_constant='NULL')} AS upper_limit",
    )
    values = df.select(*by, column)
    group_stats = values.groupBy(*by).agg(*exprs("count(*) AS n_rows"), *agg_exprs)
    converged = []
    with scratch_tables(df.sparkSession) as write_scratch:
        for iteration in count():
            group_stats = materialize(group_stats).selectExpr(
                "*", f"{iteration} AS n_rounds"
            )
            converged.append(
                group_stats.filter("(max_kept >= upper_limit) IS NOT TRUE")
            )
            unconverged = group_stats.filter("max_kept >= upper_limit").selectExpr(
                *by, "n_rows", "upper_limit AS _ceiling"
            )
            if not (n_unconverged := unconverged.count()):
                break
            values = values.select(*by, column).join(
                broadcast_if_small(unconverged, n_unconverged), list(by)
            )
            values = write_scratch(values.filter(f"{column} < _ceiling"))
            group_stats = values.groupBy(*by, "n_rows").agg(*agg_exprs)
    report = reduce(DataFrame.unionByName, converged)
    return report.select(
        *by, "n_rows", "n_kept", "n_rounds", "mean_kept", "max_kept", "upper_limit"
    )
