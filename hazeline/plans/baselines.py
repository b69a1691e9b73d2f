"""Persistence baselines for model comparison: predict the previous day's reading at the same hour."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.sql import with_columns
from hazeline.operators.metrics import (
    compute_regression_metrics,
    compute_site_and_pooled_metrics,
)
from hazeline.operators.series import lag_by_time, get_max_series_length
from hazeline.operators.splits import IS_HOLDOUT, IS_TRAIN
from hazeline.sources.experiments import ExperimentStore
from hazeline.sources.inputs import load
from hazeline.sources.workspace import resolve_output_dir
from hazeline.vocabulary import SERIES_KEYS, SERIES_HOUR_KEYS
from hazeline.workflows.experiments import SCALED_PERSISTENCE, prepare_rows


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence forecast per pollutant and site, on all hours that have a reading a day earlier."""
    hourly_df = load(spark, data_dir, "model_hours")
    predictions = with_columns(
        lag_by_time(hourly_df, days=[1]), y_true="target", y_pred="lag_24h"
    )
    return compute_regression_metrics(
        predictions, SERIES_KEYS, get_max_series_length(hourly_df)
    )


def scaled_persistence_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the scaled persistence forecast for the test and holdout rows of the main boosting experiment.

    The lag is scaled within each split. Per-site and pooled (``*``) error metrics are saved as ``split_results``.
    """
    rows = prepare_rows(load(spark, data_dir, "model_hours"), SCALED_PERSISTENCE)
    predictions = SCALED_PERSISTENCE.learner(
        rows, SCALED_PERSISTENCE.features, None
    ).predictions
    metrics = ("n", "mae", "mse", "mape", "mdape")
    eval_df = predictions.filter(f"NOT {IS_TRAIN}")
    scores = compute_site_and_pooled_metrics(
        eval_df, ["pollutant", "split"], metrics, get_max_series_length(rows)
    )
    ExperimentStore(spark, resolve_output_dir(spark, out_dir)).save(
        scores, "split_results", SCALED_PERSISTENCE.name
    )
    return predictions.selectExpr(
        *SERIES_HOUR_KEYS,
        "y_true",
        "lag_24h",
        f"{IS_HOLDOUT} AS is_holdout",
        "split",
        "y_pred",
    )
