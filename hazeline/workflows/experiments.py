"""Forecast experiments: build features, split, fit one model per pollutant and site, evaluate and save artifacts."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.models import design
from hazeline.models.design import FeatureSet
from hazeline.models.ensembles import (
    DEEP_BOOSTING,
    FOREST,
    SHALLOW_BOOSTING,
    TreeSettings,
)
from hazeline.models.linear import fit_ols, fit_ridge, predict_linear
from hazeline.models.search import ridge_or_tree
from hazeline.models.tree_scoring import predict_trees
from hazeline.models.trees import fit_and_predict, fit_trees
from hazeline.operators.features import (
    LAGS,
    PREVIOUS_DAY,
    build_features,
    with_calendar_dummies,
)
from hazeline.operators.metrics import scorecard
from hazeline.operators.scaling import minmax_scale
from hazeline.operators.series import get_max_series_length
from hazeline.operators.splits import (
    IS_HOLDOUT,
    IS_TEST,
    IS_TRAIN,
    chronological_split,
    holdout_split,
    random_split,
)
from hazeline.session import run_concurrently
from hazeline.sources.experiments import ExperimentStore, ModelStore
from hazeline.sources.filesystem import sanitize_name
from hazeline.sources.workspace import materialize
from hazeline.vocabulary import SERIES_KEYS, SERIES_HOUR_KEYS

# Input columns passed through to the predictions.
_PASSTHROUGH_COLUMNS = (*SERIES_HOUR_KEYS, "split", "n", "n_train", "y_true")


@dataclass(frozen=True)
class LearnerResult:
    """Learner output: ``y_pred`` for every input row, plus any additional artifacts keyed by name."""

    predictions: DataFrame
    artifacts: dict[str, DataFrame] = field(default_factory=dict)


# Takes rows with split assignments, their feature set, and an optional store for saving the fitted models.
Learner = Callable[[DataFrame, FeatureSet, ModelStore | None], LearnerResult]


def least_squares(
    rows: DataFrame, features: FeatureSet, store: ModelStore | None
) -> LearnerResult:
    """Fit ordinary least squares on the training split and predict all rows."""
    models = fit_ols(rows.filter(IS_TRAIN), features, "y_true")
    return LearnerResult(
        predict_linear(store.save(models) if store else models, rows, features).select(
            *_PASSTHROUGH_COLUMNS, "y_pred"
        )
    )


def cross_validated_ridge_or_tree(
    rows: DataFrame, features: FeatureSet, _store: ModelStore | None
) -> LearnerResult:
    """Fit and predict with the best scaler and regressor pair, selected by five-fold cross-validation."""
    scores, predictions = ridge_or_tree(rows, features)
    return LearnerResult(
        predictions.select(*_PASSTHROUGH_COLUMNS, "scaler", "regressor", "y_pred"),
        {"cv_scores": scores},
    )


def yesterday(
    rows: DataFrame, _features: FeatureSet, _store: ModelStore | None
) -> LearnerResult:
    """Predict the 24-hour lag as a persistence baseline, min-max scaled within each non-training split."""
    scaled = minmax_scale(
        rows, {"y_pred": "lag_24h"}, [*SERIES_KEYS, "split"], fit_on=f"NOT {IS_TRAIN}"
    )
    return LearnerResult(
        scaled.select(*_PASSTHROUGH_COLUMNS, "target", "lag_24h", "y_pred")
    )


def make_tree_learner(settings: TreeSettings) -> Learner:
    """Create a decision tree, random forest or gradient boosting learner from ``settings``."""

    def fit_predict(
        rows: DataFrame, features: FeatureSet, store: ModelStore | None
    ) -> LearnerResult:
        if store is None:
            return LearnerResult(
                fit_and_predict(
                    rows, features, settings, IS_TRAIN, _PASSTHROUGH_COLUMNS
                )
            )
        models = store.save(fit_trees(rows.filter(IS_TRAIN), features, settings))
        return LearnerResult(predict_trees(models, rows, keep=_PASSTHROUGH_COLUMNS))

    return fit_predict


@dataclass(frozen=True)
class ExperimentConfig:
    """Experiment configuration. ``results`` are always saved; ``stores`` lists additional artifacts to save.

    Supported values are ``predictions``, ``holdout_predictions``, ``data`` and ``models``. Using lag or previous-day
    features implies outlier clipping and label scaling.
    """

    name: str
    features: FeatureSet
    split: Callable[[DataFrame], DataFrame]
    learner: Learner
    scale_label: bool = False
    min_train: int = 1
    stores: tuple[str, ...] = ()


_FOREST_OUTPUTS = ("predictions", "models")
_BOOSTING_OUTPUTS = ("predictions", "holdout_predictions", "data")

LINEAR_WEATHER = ExperimentConfig(
    "linear_weather", design.WEATHER_ONLY, random_split, least_squares
)
LINEAR_CALENDAR = ExperimentConfig(
    "linear_calendar", design.WEATHER_AND_CALENDAR, random_split, least_squares
)
LINEAR_SEARCH = ExperimentConfig(
    "linear_search",
    design.WEATHER_AND_CALENDAR,
    random_split,
    cross_validated_ridge_or_tree,
    min_train=10,
)
LINEAR_BASELINE = ExperimentConfig(
    "linear_baseline",
    design.WEATHER_AND_WEEK,
    random_split,
    cross_validated_ridge_or_tree,
    scale_label=True,
    min_train=10,
)
BOOSTING_LAGS = ExperimentConfig(
    "boosting_lags",
    design.WEATHER_AND_LAGS,
    chronological_split,
    make_tree_learner(SHALLOW_BOOSTING),
)
FOREST_TIME = ExperimentConfig(
    "forest_time",
    design.ALL_FEATURES,
    chronological_split,
    make_tree_learner(FOREST),
    stores=_FOREST_OUTPUTS,
)
FOREST_RANDOM = ExperimentConfig(
    "forest_random",
    design.ALL_FEATURES,
    random_split,
    make_tree_learner(FOREST),
    stores=_FOREST_OUTPUTS,
)
BOOSTING_RANDOM = ExperimentConfig(
    "boosting_random",
    design.ALL_FEATURES,
    partial(holdout_split, mode="random"),
    make_tree_learner(DEEP_BOOSTING),
    stores=_BOOSTING_OUTPUTS,
)
BOOSTING_TIME = ExperimentConfig(
    "boosting_time",
    design.ALL_FEATURES,
    partial(holdout_split, mode="time"),
    make_tree_learner(DEEP_BOOSTING),
    stores=_BOOSTING_OUTPUTS,
)
SCALED_PERSISTENCE = ExperimentConfig(
    "scaled_persistence",
    design.WEATHER_AND_LAGS,
    BOOSTING_RANDOM.split,
    yesterday,
    min_train=0,
    stores=("predictions", "holdout_predictions"),
)


def prepare_rows(hourly_df: DataFrame, config: ExperimentConfig) -> DataFrame:
    """Label, split and materialize an experiment's dataset, dropping series with too few training rows."""

    def materialize_splits(rows: DataFrame) -> DataFrame:
        return materialize(
            config.split(rows).filter(f"coalesce(n_train, 0) >= {config.min_train}")
        )

    if set(config.features.numeric) & {*LAGS, *PREVIOUS_DAY}:
        with build_features(
            hourly_df,
            previous_day=bool(set(config.features.numeric) & set(PREVIOUS_DAY)),
        ) as rows:
            return materialize_splits(rows)
    if config.scale_label:
        return materialize_splits(minmax_scale(hourly_df, {"y_true": "target"}))
    return materialize_splits(hourly_df.selectExpr("*", "target AS y_true"))


def get_model_store(store: ExperimentStore, name: str) -> ModelStore:
    """Return the store for the named experiment's fitted models."""
    return ModelStore(store.spark, f"{store.root}/models/{sanitize_name(name)}")


def _compute_results(predictions: DataFrame) -> DataFrame:
    test_df = predictions.filter(IS_TEST).withColumnRenamed("n", "n_rows")
    scores = scorecard(
        test_df,
        [*SERIES_KEYS, "n_rows", "n_train"],
        max_group_rows=get_max_series_length(test_df),
    )
    return scores.selectExpr(
        "* EXCEPT (n_rows)", "n_rows - n_train - n AS n_holdout"
    ).withColumnRenamed("n", "n_test")


def run_experiment(
    hourly_df: DataFrame, config: ExperimentConfig, store: ExperimentStore
) -> DataFrame:
    """Run an experiment for every pollutant and site, overwrite its stored artifacts, and return all predictions."""
    rows = prepare_rows(hourly_df, config)
    model_store = (
        get_model_store(store, config.name) if "models" in config.stores else None
    )
    result = config.learner(rows, config.features, model_store)
    predictions = materialize(result.predictions)
    artifacts = {"results": _compute_results(predictions), **result.artifacts}
    for name, split_filter in (
        ("predictions", IS_TEST),
        ("holdout_predictions", IS_HOLDOUT),
    ):
        if name in config.stores:
            artifacts[name] = predictions.filter(split_filter).select(
                *SERIES_HOUR_KEYS, "split", "y_true", "y_pred"
            )
    if "data" in config.stores:
        data = rows.select(
            *SERIES_HOUR_KEYS, "split", "target", "y_true", *config.features.numeric
        )
        artifacts["data"] = with_calendar_dummies(data, config.features.calendar)
    run_concurrently(
        store.spark,
        [partial(store.save, df, name, config.name) for name, df in artifacts.items()],
    )
    return predictions


def store_ridge_models(rows: DataFrame, store: ModelStore) -> None:
    """Fit ridge models on the training split's weather, hour and weekday; save each with its last training hour."""
    train_df = rows.filter(IS_TRAIN)
    train_cutoffs = train_df.groupBy(*SERIES_KEYS).agg(
        expr("max(local_ts) AS fitted_until")
    )
    store.save(
        fit_ridge(train_df, design.WEATHER_AND_WEEK).join(
            train_cutoffs, list(SERIES_KEYS)
        )
    )
