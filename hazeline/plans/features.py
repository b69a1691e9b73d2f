"""Jobs that prepare ``model_hours`` for training: feature engineering, scaling, splits and folds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hazeline.models.design import WEATHER_AND_CALENDAR
from hazeline.operators import features
from hazeline.operators.scaling import minmax_scale, standard_scale
from hazeline.operators.series import lag_by_time
from hazeline.operators.splits import (
    IS_TRAIN,
    assign_folds,
    chronological_split,
    holdout_split,
    random_split,
)
from hazeline.sources.inputs import load
from hazeline.sources.tables import write_table
from hazeline.sources.workspace import resolve_output_dir
from hazeline.vocabulary import SEED, SERIES_HOUR_KEYS, WEATHER


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 24-hour and 48-hour target lags to each row; a lag is null if that exact hour is missing."""
    return lag_by_time(
        load(spark, data_dir, "model_hours").select(*SERIES_HOUR_KEYS, "target")
    )


def previous_day_features(
    spark: SparkSession,
    data_dir: str,
    stats: Mapping[str, str] = features.DAILY_STATISTICS,
) -> DataFrame:
    """Add daily target statistics to each row, taken from the most recent prior day with data in its series.

    ``stats`` maps names to SQL aggregates, such as ``{"median": "median({})"}``.
    """
    hourly_df = load(spark, data_dir, "model_hours").select(*SERIES_HOUR_KEYS, "target")
    return features.prev_day_features(hourly_df, stats=stats).drop("target")


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the full feature table for the tree models and write it to ``features``, partitioned by pollutant."""
    with features.build_features(
        load(spark, data_dir, "model_hours")
    ) as base_features_df:
        features_df = features.with_calendar_dummies(base_features_df).selectExpr(
            *SERIES_HOUR_KEYS,
            *WEATHER_AND_CALENDAR.names,
            *features.PREVIOUS_DAY,
            *features.LAGS,
            "target",
            "y_true",
        )
        return write_table(
            features_df, f"{resolve_output_dir(spark, out_dir)}/features", ["pollutant"]
        )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise (``z_``) and min-max scale (``mm_``) weather features per series, fitting on training rows only."""
    z_cols, mm_cols = (
        {f"{prefix}_{column}": column for column in WEATHER} for prefix in ("z", "mm")
    )
    scaled_df = standard_scale(
        chronological_split(load(spark, data_dir, "model_hours")),
        z_cols,
        fit_on=IS_TRAIN,
    )
    return minmax_scale(scaled_df, mm_cols, fit_on=IS_TRAIN).select(
        *SERIES_HOUR_KEYS, "split", *z_cols, *mm_cols
    )


def time_splits_and_folds(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Split each series chronologically (80/20 and 80/10/10) and assign its training rows to contiguous folds."""
    split_df = assign_folds(
        holdout_split(load(spark, data_dir, "model_hours"), "time"), folds
    )
    return split_df.selectExpr(
        *SERIES_HOUR_KEYS,
        "row_no",
        f"IF({IS_TRAIN}, 'train', 'test') AS split",
        "split AS split_holdout",
        "fold",
    )


def random_splits_and_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Randomly split each series with exact sizes, with and without holding out the last 10%, and assign folds."""
    folds_df = assign_folds(
        random_split(load(spark, data_dir, "model_hours"), seed=seed), folds
    )
    df = holdout_split(
        folds_df.withColumnRenamed("split", "plain_split"), "random", seed=seed
    )
    return df.selectExpr(
        *SERIES_HOUR_KEYS,
        "n",
        "is_holdout",
        "plain_split AS split",
        "fold",
        "split AS split_holdout",
    )
