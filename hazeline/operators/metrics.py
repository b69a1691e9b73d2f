"""Forecast error metrics. Predictions are DataFrames with ``y_true`` and ``y_pred`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import DATE
from hazeline.functions.sql import all_not_null, exprs, literal, snap_to_zero
from hazeline.operators.profiling import describe
from hazeline.operators.quantiles import (
    exact_medians,
    fits_in_memory,
    join_group_columns,
)
from hazeline.vocabulary import ALL

ERROR = "(y_pred - y_true)"
RELATIVE_ERROR = f"IF(y_true > 0, abs({ERROR}) / y_true, NULL)"

_MSE = f"avg({ERROR} * {ERROR})"
_MEAN_METRICS = {
    "n": "count(*)",
    "mae": f"avg(abs({ERROR}))",
    "mse": _MSE,
    "r2": f"IF(min(y_true) < max(y_true), 1 - try_divide({_MSE}, var_pop(y_true)), IF({_MSE} = 0, 1D, 0D))",
    "mape": f"avg({RELATIVE_ERROR})",
    "mean_true": "avg(y_true)",
    "mean_pred": "avg(y_pred)",
    "n_positive": "count_if(y_true > 0)",
}
_MEDIAN_METRICS = {"mdae": f"abs({ERROR})", "mdape": RELATIVE_ERROR}

ALL_METRICS = (
    "n",
    "mae",
    "mse",
    "mdae",
    "r2",
    "mape",
    "mdape",
    "mean_true",
    "mean_pred",
)


def align_predictions(
    actuals: DataFrame, forecasts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join forecasts to actuals on pollutant, site and hour, adding the observed ``target`` as ``y_true``.

    An inner join returns only the pairs that can be scored; a left join keeps every forecast.
    """
    if how == "inner":
        forecasts = forecasts.filter("y_pred IS NOT NULL")
    observed = actuals.withColumnRenamed("target", "y_true").hint("merge")
    return forecasts.join(observed, ["local_ts", "site_code", "pollutant"], how)


def scorecard(
    predictions: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = ALL_METRICS,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute the requested error metrics per group, over rows where ``y_true`` and ``y_pred`` are both non-null.

    Percentage errors are fractions over the rows with a positive ``y_true``. For a constant ``y_true``, R2 is 1
    if the forecast is exact and 0 otherwise. Medians are exact for groups of any size. If ``max_group_rows``
    (e.g. from ``get_max_series_length``) guarantees that each group fits in memory, medians are computed in the same
    aggregation as the means.
    """
    valid_df = predictions.select(*by, "y_true", "y_pred").filter(
        all_not_null([*by, "y_true", "y_pred"])
    )
    agg_exprs = [
        f"{expr} AS {name}"
        for name, expr in _MEAN_METRICS.items()
        if name in {"n", *metrics}
    ]
    medians = {name: expr for name, expr in _MEDIAN_METRICS.items() if name in metrics}
    if medians and not fits_in_memory(max_group_rows):
        scores = join_group_columns(
            valid_df.groupBy(*by).agg(*exprs(*agg_exprs)),
            exact_medians(valid_df, medians, by),
            by,
        )
    else:
        scores = valid_df.groupBy(*by).agg(
            *exprs(
                *agg_exprs, *(f"median({medians[name]}) AS {name}" for name in medians)
            )
        )
    return scores.select(*by, *metrics)


def compute_site_and_pooled_metrics(
    predictions: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = ALL_METRICS,
    max_site_rows: int | None = None,
) -> DataFrame:
    """Compute the :func:`scorecard` per group and site, plus a pooled row per group with site code ``*``."""
    pooled = scorecard(predictions, by, metrics).selectExpr(
        "*", f"{literal(ALL)} AS site_code"
    )
    return scorecard(
        predictions, [*by, "site_code"], metrics, max_site_rows
    ).unionByName(pooled)


def compute_regression_metrics(
    predictions: DataFrame, by: Sequence[str], max_group_rows: int | None = None
) -> DataFrame:
    """Compute the :func:`scorecard` without percentage errors."""
    return scorecard(
        predictions,
        by,
        ("n", "mae", "mse", "mdae", "r2", "mean_true", "mean_pred"),
        max_group_rows,
    )


def percentage_errors(
    predictions: DataFrame, by: Sequence[str], max_group_rows: int | None = None
) -> DataFrame:
    """Compute MAPE and MdAPE, with the row count ``n`` and the number of rows they cover, ``n_positive``."""
    return scorecard(
        predictions, by, ("n", "n_positive", "mape", "mdape"), max_group_rows
    )


def aggregate_daily_series(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean_true`` and ``mean_pred`` per group and ``local_date``, over hours that have both values."""
    mean_exprs = (
        f"{snap_to_zero(f'avg(y_{name})')} AS mean_{name}" for name in ("true", "pred")
    )
    daily_groups = predictions.filter(all_not_null(["y_true", "y_pred"])).groupBy(
        *by, F.expr(f"{DATE} AS local_date")
    )
    return daily_groups.agg(*exprs("count(*) AS n", *mean_exprs))


def compute_daily_errors(
    predictions: DataFrame, by: Sequence[str], max_group_rows: int | None = None
) -> DataFrame:
    """Compute percentage errors on the daily means from :func:`aggregate_daily_series`."""
    daily_df = aggregate_daily_series(predictions, by).selectExpr(
        *by, "mean_true AS y_true", "mean_pred AS y_pred"
    )
    return percentage_errors(daily_df, by, max_group_rows).withColumnsRenamed(
        {"n": "n_days", "n_positive": "n_scored"}
    )


def compute_metric_distribution(
    site_scores: DataFrame,
    metrics: Sequence[str] = ("mae", "mdae", "r2"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarise the distribution of each ``metric`` in a per-site scorecard, weighting all sites equally."""
    return describe(site_scores, metrics, by, name="metric")
