"""Feature and label quantisation for tree training, which keeps split histograms small and their sums exact.

Each numeric feature is rounded to a multiple of a power of two that divides its training range into at most
:data:`GRID_STEPS` steps. Thresholds lie halfway between observed grid values, so a training row follows the same path
with its raw values. Labels are converted to fixed point at the finest scale whose sums still fit in 64 bits.
The rounding remainder is stored as a second integer, so leaf means stay precise even with extreme outliers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.functions.sql import exprs, with_columns
from hazeline.models.design import FeatureSet
from hazeline.models.split_rule import REMAINDER_STEPS

GRID_STEPS = 1024


def _next_power_of_two(expr: str) -> str:
    return f"pow(2D, ceil(log2(greatest({expr}, 1e-200D))))"


def compute_series_stats(
    df: DataFrame, by: Sequence[str], features: FeatureSet
) -> DataFrame:
    """Compute row counts and quantisation parameters for each group that has training rows.

    The parameters for the features and ``_y`` are derived from ``_is_train`` rows only.
    """

    def with_train_filter(agg_expr: str) -> str:
        return f"{agg_expr} FILTER (WHERE _is_train)"

    spans = (
        f"(double({with_train_filter(f'max({x})')}) - {with_train_filter(f'min({x})')})"
        for x in features.numeric
    )
    step_sizes = (_next_power_of_two(f"{span} / {GRID_STEPS}") for span in spans)
    # Reserve four bits for bootstrap weights and residuals. Labels use at most 49 bits, so means are precise as doubles.
    label_sum_bound = (
        f"{with_train_filter('max(abs(_y))')} * greatest(count_if(_is_train), 1024)"
    )
    agg_exprs = exprs(
        "count(*) AS _rows",
        "count_if(_is_train) AS _n_train",
        f"array({', '.join(step_sizes)}) AS _steps",
        f"{_next_power_of_two(label_sum_bound)} / pow(2D, 59) AS _label_unit",
        f"{with_train_filter('min(_y)')} AS _lowest",
        f"{with_train_filter('max(_y)')} AS _highest",
        f"{with_train_filter('min(local_ts)')} AS _first_ts",
    )
    return df.groupBy(*by).agg(*agg_exprs).filter("_n_train > 0")


def put_on_grid(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Add quantised features and the fixed-point ``_label`` to rows joined with :func:`compute_series_stats` output.

    The first training row of a series is included in every bootstrap sample, so no tree gets an empty sample.
    """
    quantised_exprs = {
        grid_column: f"float(IF(_is_train, floor({name} / {step} + 0.5D) * {step}, 0))"
        for index, (name, grid_column) in enumerate(
            zip(features.numeric, features.on_grid().numeric)
        )
        # Clamp the step to avoid overflow; a step far below the value's precision has no effect anyway.
        for step in [f"greatest(_steps[{index}], abs({name}) / pow(2D, 40))"]
    }
    quantised_df = with_columns(
        df,
        **quantised_exprs,
        _label="IF(_is_train, bigint(rint(_y / _label_unit)), 0)",
        _remainder=f"IF(_is_train, bigint((_y / _label_unit - rint(_y / _label_unit)) * {REMAINDER_STEPS}), 0)",
        _row_seed="xxhash64(_seed, local_ts)",
        _least_weight="bigint(local_ts = _first_ts)",
    )
    return quantised_df.drop("_steps", "_first_ts", "_rows")
