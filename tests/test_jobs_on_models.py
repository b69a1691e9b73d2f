"""Test model jobs against NumPy, a posterior sampler, and held-out data with a known synthetic signal."""

import math

import numpy as np
import pandas as pd
import pytest

from hazeline.models.design import ALL_FEATURES, WEATHER_AND_CALENDAR
from hazeline.plans import linear_models
from hazeline.plans.features_sql import BUILD_FEATURES
from hazeline.sources.experiments import ExperimentStore
from tests.brute_force import (
    cross_validated_r2,
    build_design_matrix,
    r2,
    ridge,
    sample_wind_posterior,
)
from tests.network import SYNTHETIC_SITES
from tests.support import (
    SERIES_HOUR_KEYS,
    SERIES_KEYS,
    WEATHER,
    assert_same_rows,
    parametrize_jobs,
    run_sql,
    to_pandas,
)

CALENDAR_PARTS = ("hour", "month", "weekday")
WEEK_PARTS = ("hour", "weekday")


def expected_train_size(n: int) -> int:
    return n - math.ceil(n / 4)


@pytest.fixture(scope="module")
def features(data_dir) -> pd.DataFrame:
    return to_pandas(run_sql(BUILD_FEATURES, data_dir)).sort_values(
        SERIES_HOUR_KEYS, ignore_index=True
    )


@pytest.mark.parametrize(
    ("run", "parts"),
    [
        (linear_models.linear_weather_experiment, ()),
        (linear_models.linear_calendar_experiment, CALENDAR_PARTS),
    ],
    indirect=["run"],
)
def test_least_squares_matches_numpy_for_estimable_predictions(run, parts, hours):
    assert_same_rows(
        run.rows[SERIES_HOUR_KEYS],
        hours.groupby(SERIES_KEYS).filter(lambda group: len(group) > 1)[
            SERIES_HOUR_KEYS
        ],
    )
    assert np.isfinite(run.rows.y_pred).all()
    for _, series_df in run.rows.merge(hours, on=SERIES_HOUR_KEYS).groupby(SERIES_KEYS):
        x = build_design_matrix(series_df, *parts)
        is_train = (series_df.split == "train").to_numpy()
        x = np.column_stack(
            [np.ones(len(x)), (x - x[0]) / np.maximum(np.ptp(x, axis=0), 1)]
        )
        pseudoinverse = np.linalg.pinv(x[is_train], 1e-10)
        is_estimable = np.abs(x - x @ pseudoinverse @ x[is_train]).max(axis=1) < 1e-9
        expected = x @ pseudoinverse @ series_df.target[is_train]
        assert (
            is_train.sum() == expected_train_size(len(series_df))
            and is_estimable[is_train].all()
        )
        np.testing.assert_allclose(
            series_df.y_pred[is_estimable],
            expected[is_estimable],
            atol=1e-8 * series_df.target.abs().max(),
        )


@parametrize_jobs(linear_models.weather_coefficients)
def test_weather_coefficients_match_numpy(run, hours):
    expected = []
    for key, series_df in hours.groupby(SERIES_KEYS):
        x = build_design_matrix(series_df)
        y = series_df.target.to_numpy()
        slopes = np.zeros(len(WEATHER))
        has_variance = np.ptp(x, axis=0) > 0
        slopes[has_variance], _, rank, _ = np.linalg.lstsq(
            (x - x.mean(axis=0))[:, has_variance], y - y.mean(), rcond=1e-11
        )
        if np.ptp(y) and rank == has_variance.sum():
            intercept = y.mean() - x.mean(axis=0) @ slopes
            expected.append(
                (*key, len(y), intercept, *slopes, r2(y, intercept + x @ slopes))
            )
    assert_same_rows(
        run.rows, pd.DataFrame(expected, columns=run.table.column_names), rtol=1e-7
    )
    assert "Odd_Exact_1.0" in set(
        run.rows.site_code
    ) and "Odd_Collinear_1.0" not in set(run.rows.site_code)


@parametrize_jobs(linear_models.ridge_coefficients)
def test_ridge_coefficients_match_numpy(run, hours):
    expected = []
    for key, series_df in hours.groupby(SERIES_KEYS):
        x = build_design_matrix(series_df, *CALENDAR_PARTS)
        coefficients = [
            *ridge(x, series_df.target.to_numpy())[0] * (np.ptp(x, axis=0) > 0),
            series_df.target.mean(),
        ]
        terms = [*WEATHER_AND_CALENDAR.names, "intercept"]
        expected += [
            (*key, term, len(series_df), value)
            for term, value in zip(terms, coefficients)
        ]
    assert_same_rows(
        run.rows, pd.DataFrame(expected, columns=run.table.column_names), rtol=1e-7
    )


@parametrize_jobs(linear_models.ridge_cross_validation)
def test_ridge_cross_validation_matches_refitting_every_fold(run, hours):
    expected = []
    scalers = ("standard", "minmax", "none")
    for key, series_df in (
        hours.groupby(SERIES_KEYS)
        .filter(lambda group: len(group) >= 10)
        .groupby(SERIES_KEYS)
    ):
        scores = [
            cross_validated_r2(
                build_design_matrix(series_df, *WEEK_PARTS),
                series_df.target.to_numpy(),
                scaler,
            )
            for scaler in scalers
        ]
        best_scaler = next(
            scaler
            for scaler, score in zip(scalers, scores)
            if score >= max(scores) - 1e-9
        )
        expected += [
            (*key, scaler, len(series_df), score, scaler == best_scaler)
            for scaler, score in zip(scalers, scores)
        ]
    assert_same_rows(
        run.rows, pd.DataFrame(expected, columns=run.table.column_names), rtol=1e-7
    )


@pytest.mark.parametrize(
    ("run", "parts"),
    [
        (linear_models.linear_search_experiment, CALENDAR_PARTS),
        (linear_models.linear_baseline_experiment, WEEK_PARTS),
    ],
    indirect=["run"],
)
def test_grid_search_refits_best_of_six_candidates(run, parts, spark, hours):
    assert_same_rows(
        run.rows[SERIES_HOUR_KEYS],
        hours.groupby(SERIES_KEYS).filter(
            lambda group: expected_train_size(len(group)) >= 10
        )[SERIES_HOUR_KEYS],
    )
    scores = to_pandas(ExperimentStore(spark, run.out_dir).load("cv_scores")).groupby(
        SERIES_KEYS
    )
    expected_regressors = dict.fromkeys(SYNTHETIC_SITES, "ridge") | {
        "Odd_Stepped_1.0": "tree"
    }
    for (*key, scaler, regressor), series_df in run.rows.merge(
        hours, on=SERIES_HOUR_KEYS
    ).groupby([*SERIES_KEYS, "scaler", "regressor"]):
        candidate_scores = (
            scores.get_group(tuple(key)).set_index(["scaler", "regressor"]).cv_r2
        )
        train_df = series_df[series_df.split == "train"]
        assert (
            len(candidate_scores) == 6
            and candidate_scores[scaler, regressor] >= candidate_scores.max() - 1e-9
        )
        assert regressor == expected_regressors.get(key[1], regressor)
        if regressor == "ridge":
            predict = ridge(
                build_design_matrix(train_df, *parts),
                train_df.y_true.to_numpy(),
                scaler,
            )[1]
            np.testing.assert_allclose(
                series_df.y_pred,
                predict(build_design_matrix(series_df, *parts)),
                rtol=1e-7,
                atol=1e-9,
            )
        else:
            np.testing.assert_allclose(
                train_df.y_pred,
                train_df.groupby("y_pred").y_true.transform("mean"),
                atol=1e-12,
            )


@parametrize_jobs(linear_models.largest_sites_linear_scores)
def test_largest_site_scores_match_full_experiment(run, finished, spark, hours):
    sizes = (
        hours.groupby(SERIES_KEYS, as_index=False)
        .size()
        .sort_values(["size", "site_code"], ascending=[False, True])
    )
    full_results = to_pandas(
        ExperimentStore(
            spark, finished(linear_models.linear_weather_experiment).out_dir
        ).load("results")
    )
    assert_same_rows(
        run.rows,
        full_results.merge(sizes.groupby("pollutant").head(4))[run.table.column_names],
    )


def assert_matches_sampler(posterior: pd.DataFrame, observations: pd.DataFrame) -> None:
    draws = sample_wind_posterior(observations)
    actual = posterior.set_index("term").loc[["a", "b", "c", "eps"]]
    expected = np.vstack(
        [
            draws.mean(axis=0),
            draws.std(axis=0),
            np.quantile(draws, [0.025, 0.975], axis=0),
        ]
    )
    assert set(actual.n) == {len(observations)}
    errors = actual[["post_mean", "post_sd", "low", "high"]].to_numpy().T - expected
    assert np.abs(errors / draws.std(axis=0)).max() < 0.15


@parametrize_jobs(linear_models.bayesian_site_regressions)
def test_site_posteriors_match_sampler(run, hours):
    eligible_df = hours.groupby(SERIES_KEYS).filter(
        lambda group: len(group) >= 30 and group.target.nunique() > 1
    )
    groups = eligible_df[eligible_df.site_code != "Odd_Exact_1.0"].groupby(SERIES_KEYS)
    assert len(run.table) == 4 * groups.ngroups
    for key, posterior in run.rows[
        ~run.rows.site_code.isin(SYNTHETIC_SITES[1:])
    ].groupby(SERIES_KEYS):
        assert_matches_sampler(posterior, groups.get_group(key))


@parametrize_jobs(linear_models.bayesian_wind_regression)
def test_pooled_posteriors_match_sampler(run, hours):
    assert set(run.rows.pollutant) == set(hours.pollutant) - {"007"}
    for pollutant, posterior in run.rows.groupby("pollutant"):
        pollutant_df = hours[hours.pollutant == pollutant]
        largest_sites = (
            pollutant_df.groupby("site_code")
            .size()
            .sort_values(ascending=False, kind="stable")
            .index[:4]
        )
        assert list(posterior.sites.iloc[0]) == sorted(largest_sites)
        assert_matches_sampler(
            posterior, pollutant_df[pollutant_df.site_code.isin(largest_sites)]
        )


@parametrize_jobs(linear_models.bayesian_hierarchical_regression)
def test_partial_pooling_returns_valid_estimates_for_every_site(run, hours):
    posterior = run.rows
    assert len(posterior) == 3 * hours.groupby(SERIES_KEYS).ngroups
    assert np.isfinite(posterior.select_dtypes("float")).all(axis=None)
    assert (
        (posterior.low < posterior.post_mean)
        & (posterior.post_mean < posterior.high)
        & posterior.pooling.between(0, 1 + 1e-9)
    ).all()
    assert (
        posterior[posterior.site_code.isin(SYNTHETIC_SITES) & (posterior.term == "c")]
        .post_mean.between(-2.5, -1.5)
        .all()
    )
