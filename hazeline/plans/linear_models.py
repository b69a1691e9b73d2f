"""Jobs that fit linear and Bayesian models per pollutant and site."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazeline.functions.sql import lookup, with_columns
from hazeline.models import design, linear
from hazeline.models.bayes import bayesian_regression
from hazeline.models.hierarchical import hierarchical_regression
from hazeline.models.search import mark_best
from hazeline.operators.ranking import largest_sites, top_sites_by_rows
from hazeline.operators.splits import IS_TRAIN, assign_folds, chronological_split
from hazeline.plans.common import run_recipe
from hazeline.sources.experiments import ExperimentStore, ModelStore
from hazeline.sources.inputs import load
from hazeline.sources.workspace import (
    broadcast_if_small,
    materialize,
    resolve_output_dir,
)
from hazeline.vocabulary import SERIES_KEYS, SERIES_HOUR_KEYS, WEATHER
from hazeline.workflows import experiments

_PREDICTION_COLUMNS = (*SERIES_HOUR_KEYS, "y_true", "split", "y_pred")
_BEST_MODEL_PREDICTION_COLUMNS = (
    *SERIES_HOUR_KEYS,
    "y_true",
    "split",
    "scaler",
    "regressor",
    "y_pred",
)

# Coefficients smaller in magnitude than this are reported as 0; scores that differ by less are treated as tied.
_ROUNDING_TOLERANCE = 1e-9


def linear_weather_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit OLS on weather features per series, evaluate it on a random 25% test split, and write ``results``."""
    return run_recipe(spark, data_dir, out_dir, experiments.LINEAR_WEATHER).select(
        *_PREDICTION_COLUMNS
    )


def linear_calendar_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit OLS on weather, hour, weekday and month features per series, evaluate it, and write ``results``."""
    return run_recipe(spark, data_dir, out_dir, experiments.LINEAR_CALENDAR).select(
        *_PREDICTION_COLUMNS
    )


def linear_search_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select a scaler and a ridge or tree model per series by cross-validation; write ``cv_scores`` and ``results``."""
    return run_recipe(spark, data_dir, out_dir, experiments.LINEAR_SEARCH).select(
        *_BEST_MODEL_PREDICTION_COLUMNS
    )


def linear_baseline_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the stored baseline: a cross-validated ridge or tree model of the scaled target, without month features."""
    return run_recipe(spark, data_dir, out_dir, experiments.LINEAR_BASELINE).select(
        *_BEST_MODEL_PREDICTION_COLUMNS
    )


def weather_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OLS weather coefficients in original units for each series with a unique fit and a defined R-squared."""
    models_df = linear.fit_ols(
        load(spark, data_dir, "model_hours"), design.WEATHER_ONLY
    )
    unscaled_df = linear.unscaled_coefficients(
        models_df.filter("determined AND r2 IS NOT NULL"), design.WEATHER_ONLY
    )
    return unscaled_df.select(
        *SERIES_KEYS, "n", "intercept", *(f"b_{column}" for column in WEATHER), "r2"
    )


def ridge_coefficients(
    spark: SparkSession, data_dir: str, alpha: float = 1.0
) -> DataFrame:
    """Return per-series ridge coefficients for weather and calendar features, standardised for comparability."""
    models_df = linear.fit_ridge(
        load(spark, data_dir, "model_hours"), design.WEATHER_AND_CALENDAR, alpha=alpha
    )
    thresholded_expr = f"IF(abs(coefficient) < {_ROUNDING_TOLERANCE}, 0, coefficient)"
    return with_columns(
        linear.coefficient_table(models_df), coefficient=thresholded_expr
    )


def ridge_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5, alpha: float = 1.0
) -> DataFrame:
    """Compare three feature scalers for ridge per series, using cross-validation with contiguous time folds."""
    train_df = chronological_split(
        load(spark, data_dir, "model_hours"), train=1
    ).filter(f"n >= {2 * folds}")
    scores_df = linear.cross_validate_ridge(
        assign_folds(train_df, folds), design.WEATHER_AND_WEEK, alpha=alpha
    )
    scaler = lookup("candidate", dict(enumerate(linear.SCALERS)))
    return mark_best(scores_df, _ROUNDING_TOLERANCE).selectExpr(
        *SERIES_KEYS, f"{scaler} AS scaler", "n", "cv_r2", "best"
    )


def score_stored_linear_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a ridge model per series to ``ridge_models``, reload it, and predict on the held-out last 10% of rows."""
    split_df = chronological_split(load(spark, data_dir, "model_hours"), train=0.9)
    store = ModelStore(spark, f"{resolve_output_dir(spark, out_dir)}/ridge_models")
    experiments.store_ridge_models(split_df, store)
    predictions_df = linear.predict_linear(
        store.load(), split_df.filter(f"NOT {IS_TRAIN}")
    )
    return predictions_df.selectExpr(*SERIES_HOUR_KEYS, "target AS y_true", "y_pred")


def largest_sites_linear_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_sites: int = 4
) -> DataFrame:
    """Evaluate weather-only OLS at each pollutant's top sites by row count, as a baseline for their pooled model."""
    store = ExperimentStore(spark, resolve_output_dir(spark, out_dir))
    recipe = replace(experiments.LINEAR_WEATHER, name="linear_largest_sites")
    experiments.run_experiment(
        top_sites_by_rows(load(spark, data_dir, "model_hours"), n_sites), recipe, store
    )
    return store.load("results", recipe.name).drop("model", "n_holdout")


def bayesian_wind_regression(
    spark: SparkSession, data_dir: str, n_sites: int = 4
) -> DataFrame:
    """Return the posterior summary of one wind regression per pollutant, pooled over its top sites by row count."""
    hourly_df = load(spark, data_dir, "model_hours")
    top_sites_df = materialize(largest_sites(hourly_df, n_sites).select(*SERIES_KEYS))
    pooled_df = hourly_df.join(
        broadcast_if_small(top_sites_df), list(SERIES_KEYS), "left_semi"
    )
    posterior_df = bayesian_regression(pooled_df, by=["pollutant"])
    site_lists_df = top_sites_df.groupBy("pollutant").agg(
        expr("sort_array(collect_list(site_code)) AS sites")
    )
    summary_df = posterior_df.join(site_lists_df, "pollutant")
    return summary_df.select(
        "pollutant", "term", "sites", "n", "post_mean", "post_sd", "low", "high"
    )


def bayesian_site_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posterior summary of an independent wind regression for each pollutant and site."""
    return bayesian_regression(load(spark, data_dir, "model_hours"))


def bayesian_hierarchical_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-site wind regression posteriors, using partial pooling to stabilise sites with little data."""
    return hierarchical_regression(load(spark, data_dir, "model_hours"))
