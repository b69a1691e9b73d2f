"""Calendar and history features for forecasting."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.functions.clock import CALENDAR_PARTS, DATE
from hazeline.functions.sql import exprs, over
from hazeline.operators.cleaning import drop_incomplete
from hazeline.operators.outliers import sigma_clip
from hazeline.operators.scaling import minmax_scale
from hazeline.operators.series import (
    BLOCK_COLUMN,
    build_lag_exprs,
    lag_name,
    with_lookback_rows,
    drop_lookback_rows,
)
from hazeline.sources.workspace import cached
from hazeline.vocabulary import SERIES_KEYS

# SQL aggregate templates for daily statistics; ``{}`` is the column placeholder.
DAILY_STATISTICS = {
    "mean": "avg({})",
    "sum": "sum({})",
    "min": "min({})",
    "max": "max({})",
    "std": "stddev_pop({})",
}

LAG_DAYS = (1, 2)
LAGS = tuple(map(lag_name, LAG_DAYS))
PREVIOUS_DAY = tuple(f"prev_{name}" for name in DAILY_STATISTICS)


def with_calendar_parts(
    df: DataFrame, parts: Iterable[str] = ("year", "month", "date", "hour", "weekday")
) -> DataFrame:
    """Add a column for each calendar part of ``local_ts``, named after the part; Monday is weekday 0."""
    return df.selectExpr("*", *(f"{part}(local_ts) AS {part}" for part in parts))


def with_calendar_dummies(
    df: DataFrame, parts: Iterable[str] = tuple(CALENDAR_PARTS)
) -> DataFrame:
    """One-hot encode each calendar part into columns such as ``hour_5``, including values absent from the data."""
    dummies = (
        f"CAST({part}(local_ts) = {value} AS INT) AS {part}_{value}"
        for part in parts
        for value in CALENDAR_PARTS[part]
    )
    return df.selectExpr("*", *dummies)


def daily_stats(
    df: DataFrame,
    column: str = "target",
    by: Sequence[str] = SERIES_KEYS,
    stats: Mapping[str, str] = DAILY_STATISTICS,
) -> DataFrame:
    """Compute the non-null count ``n`` and a ``day_<name>`` column for each statistic, per group and ``local_date``."""
    agg_exprs = (
        f"{stat.replace('{}', column)} AS day_{name}" for name, stat in stats.items()
    )
    non_null_df = df.filter(f"{column} IS NOT NULL")
    return non_null_df.groupBy(*by, expr(f"{DATE} AS local_date")).agg(
        *exprs("count(*) AS n", *agg_exprs)
    )


def daily_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, site count and unweighted mean of each column, per group and ``local_date``."""
    mean_exprs = (f"avg({column}) AS {column}" for column in columns)
    daily_groups = df.groupBy(*by, expr(f"{DATE} AS local_date"))
    return daily_groups.agg(
        *exprs(
            "count(*) AS n_rows", "count(DISTINCT site_code) AS n_sites", *mean_exprs
        )
    )


def prev_day_features(
    df: DataFrame,
    column: str = "target",
    by: Sequence[str] = SERIES_KEYS,
    stats: Mapping[str, str] = DAILY_STATISTICS,
) -> DataFrame:
    """Add ``prev_date`` and ``prev_<name>`` statistics from the latest earlier day with data, regardless of the gap.

    This as-of join lags the daily aggregates by one row and joins them back on the date, so only one row per
    day is sorted and no synthetic hourly rows are created.
    """
    agg_exprs = (
        f"{stat.replace('{}', column)} AS prev_{name}" for name, stat in stats.items()
    )
    dated_df = df.selectExpr("*", f"{DATE} AS _date")
    prev_day_df = (
        dated_df.groupBy(*by, "_date")
        .agg(expr(f"struct(_date AS prev_date, {', '.join(agg_exprs)}) AS _day"))
        .selectExpr(*by, "_date", f"lag(_day) {over(by, '_date')} AS _day")
    )
    return dated_df.join(
        prev_day_df.hint("shuffle_hash"), [*by, "_date"], "left"
    ).selectExpr(*df.columns, "_day.*")


@contextmanager
def build_features(hours: DataFrame, previous_day: bool = True) -> Iterator[DataFrame]:
    """Yield the feature table for the tree models, with lags, previous-day statistics and scaled ``y_true``.

    Outliers are removed first so they never affect a lag or statistic. Rows with a missing lag are dropped last so
    they still contribute to the daily statistics. A row with a 24-hour lag always has data for the previous day, which
    lets clipping, lags and daily statistics share one shuffle of the hourly rows. Scaling and splitting read the
    result more than once, so it is cached until the context exits; write any outputs inside the ``with`` block.
    """
    history_exprs = build_lag_exprs("target", LAG_DAYS, SERIES_KEYS)
    if previous_day:
        prev_day_window = over(
            [BLOCK_COLUMN, *SERIES_KEYS],
            f"unix_date({DATE})",
            "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING",
        )
        history_exprs += [
            f"{stat.format('target')} {prev_day_window} AS prev_{name}"
            for name, stat in DAILY_STATISTICS.items()
        ]
    clipped_df = sigma_clip(with_lookback_rows(hours, max(LAG_DAYS)))
    complete_df = drop_incomplete(
        drop_lookback_rows(clipped_df.selectExpr("*", *history_exprs)), LAGS
    )
    with cached(complete_df) as cached_df:
        yield minmax_scale(cached_df, {"y_true": "target"})
