"""Per-group scaling of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hazeline.functions.sql import with_columns
from hazeline.operators.series import with_group_stats
from hazeline.vocabulary import SERIES_KEYS

# Maps each method to the centre to subtract and the spread to divide by. A constant column is only shifted.
_METHODS = {
    "minmax": ("min({0})", "IF(min({0}) < max({0}), max({0}) - min({0}), 1)"),
    "standard": (
        "IF(min({0}) < max({0}), avg({0}), min({0}))",
        "IF(min({0}) < max({0}), stddev_pop({0}), 1)",
    ),
}


def scale_columns(
    df: DataFrame,
    outputs: Mapping[str, tuple[str, str]],
    by: Sequence[str] = SERIES_KEYS,
    fit_on: str = "true",
) -> DataFrame:
    """Add the scaled columns specified as ``{output: (method, column)}``, using a single aggregation.

    Statistics are fitted only on rows matching ``fit_on``; a group with no matching rows gets nulls.
    """
    stats, scaled_exprs = {}, {}
    for output, (method, column) in outputs.items():
        centre, spread = (
            template.format(f"IF({fit_on}, {column}, NULL)")
            for template in _METHODS[method]
        )
        stats |= {f"_centre_{output}": centre, f"_spread_{output}": spread}
        scaled_exprs[output] = (
            f"try_divide({column} - _centre_{output}, _spread_{output})"
        )
    df_with_stats = with_group_stats(
        df, by, *(f"{stat} AS {name}" for name, stat in stats.items())
    )
    return with_columns(df_with_stats, **scaled_exprs).drop(*stats)


def minmax_scale(
    df: DataFrame,
    columns: Mapping[str, str],
    by: Sequence[str] = SERIES_KEYS,
    fit_on: str = "true",
) -> DataFrame:
    """Add ``{output: column}`` min-max scaled to [0, 1] over the ``fit_on`` rows; a constant column becomes 0."""
    return scale_columns(
        df,
        {output: ("minmax", column) for output, column in columns.items()},
        by,
        fit_on,
    )


def standard_scale(
    df: DataFrame,
    columns: Mapping[str, str],
    by: Sequence[str] = SERIES_KEYS,
    fit_on: str = "split = 'train'",
) -> DataFrame:
    """Add ``{output: column}`` as z-scores, using the mean and population standard deviation of the ``fit_on`` rows."""
    return scale_columns(
        df,
        {output: ("standard", column) for output, column in columns.items()},
        by,
        fit_on,
    )
