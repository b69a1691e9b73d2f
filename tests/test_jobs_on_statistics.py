"""Test approximate, iterative and randomized jobs against brute-force results and documented guarantees."""

import math

import numpy as np
import pandas as pd
import pytest

from hazeline.plans import baselines, exploration, features, quality, weather_review
from hazeline.plans.exploration_sql import EXACT_TARGET_DENSITY
from hazeline.plans.features_sql import BUILD_FEATURES
from hazeline.plans.shared_sql import CLIPPED, USABLE_READINGS
from hazeline.sources.experiments import ExperimentStore
from hazeline.sources.tables import read_table
from tests.support import (
    SERIES_HOUR_KEYS,
    SERIES_KEYS,
    assert_same_rows,
    parametrize_jobs,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def usable(data_dir) -> pd.DataFrame:
    return to_pandas(
        run_sql(
            f"WITH {USABLE_READINGS} SELECT dataset, year, site_code, local_ts FROM usable",
            data_dir,
        )
    )


@parametrize_jobs(quality.approx_distinct_coverage)
def test_approx_distinct_counts_are_within_five_percent(run, usable):
    groups = pd.concat(
        [usable, usable.assign(year=0), usable.assign(dataset="*", year=0)]
    ).groupby(["dataset", "year"])
    assert len(run.table) == groups.ngroups
    for row in run.rows.itertuples():
        group = groups.get_group((row.dataset, row.year))
        assert row.n_readings == len(group)
        assert row.approx_sites == pytest.approx(
            group.site_code.nunique(), rel=0.05, abs=2
        )
        assert row.approx_site_hours == pytest.approx(
            len(group.drop_duplicates()), rel=0.05, abs=2
        )


@parametrize_jobs(quality.approx_reading_quantiles)
def test_approx_quantiles_are_within_rank_error_bound(run, data_dir):
    readings = pd.read_parquet(f"{data_dir}/readings.parquet").dropna(
        subset=["parameter_name", "sample_measurement"]
    )
    groups = readings.groupby(
        ["dataset", "file_year", "parameter_name"]
    ).sample_measurement
    assert len(run.table) == groups.ngroups
    for row in run.rows.itertuples():
        values = np.sort(
            groups.get_group((row.dataset, row.file_year, row.parameter_name))
        )
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (1, 25, 50, 75, 99):
            within_tolerance = (
                np.abs(np.arange(1, row.n + 1) - percentile / 100 * row.n)
                <= 0.001 * row.n + 1
            )
            assert getattr(row, f"p{percentile:02}") in values[within_tolerance]


@parametrize_jobs(weather_review.approx_rank_correlations)
def test_rank_correlations_use_pairwise_complete_rows(run, data_dir):
    weather = pd.read_parquet(f"{data_dir}/weather_hours.parquet")
    assert len(run.table) == 15
    for row in run.rows.itertuples():
        pair_df = weather[[row.column_a, row.column_b]].dropna()
        assert row.n == len(pair_df)
        assert row.pearson == pytest.approx(
            pair_df.corr().iloc[0, 1], abs=1e-9, nan_ok=True
        )
        assert row.spearman == pytest.approx(
            pair_df.rank().corr().iloc[0, 1], abs=0.01, nan_ok=True
        )


@parametrize_jobs(exploration.target_density_profile)
def test_density_error_is_bounded_relative_to_peak(run, data_dir):
    keys = ["pollutant", "calendar_part", "part_value"]
    exact_df = to_pandas(run_sql(EXACT_TARGET_DENSITY, data_dir))
    assert_same_rows(run.rows.drop(columns="density"), exact_df.drop(columns="density"))
    joined_df = run.rows.merge(exact_df, on=[*keys, "point"], suffixes=("", "_exact"))
    peak = joined_df.groupby(keys).density_exact.transform("max")
    assert ((joined_df.density - joined_df.density_exact).abs() <= 0.001 * peak).all()


@parametrize_jobs(exploration.calendar_pattern_report)
def test_calendar_report_counts_removed_rows(run, spark, hours):
    retained_counts = (
        run.rows.query("calendar_part == 'hour'").groupby("pollutant").n.sum()
    )
    expected = hours.groupby("pollutant").site_code.agg(
        n_rows="size", n_sites="nunique"
    )
    expected.insert(1, "n_removed", expected.n_rows.sub(retained_counts, fill_value=0))
    assert_same_rows(
        read_table(spark, run.out_dir / "reports/pooled_clipping"),
        expected.reset_index(),
    )


@parametrize_jobs(exploration.repeated_outlier_clip)
def test_repeated_clipping_runs_until_convergence(run, hours):
    expected = []
    for key, values in hours.groupby(SERIES_KEYS).target:
        n_rows, n_rounds = len(values), 0
        while (
            values.nunique() > 1 and values.max() >= values.mean() + 10 * values.std()
        ):
            values = values[values < values.mean() + 10 * values.std()]
            n_rounds = n_rounds + 1
        threshold = values.mean() + 10 * values.std() if values.nunique() > 1 else None
        expected.append(
            (
                *key,
                n_rows,
                len(values),
                n_rounds,
                values.mean(),
                values.max(),
                threshold,
            )
        )
    assert_same_rows(run.rows, pd.DataFrame(expected, columns=run.table.column_names))
    assert run.rows.n_rounds.max() == 3


@parametrize_jobs(exploration.sampled_site_profile)
def test_sampled_site_profiles_cover_all_24_hours(run, hours, data_dir):
    sql = (
        f"WITH {CLIPPED.format('pollutant')} SELECT *, hour(local_ts) AS hour FROM kept"
    )
    clipped_df = to_pandas(run_sql(sql, data_dir))
    hours_by_draw = run.rows.groupby(["pollutant", "draw", "site_code"]).hour.agg(
        sorted
    )
    assert list(hours_by_draw) == [list(range(24))] * 3 * hours.pollutant.nunique()
    hourly_stats = clipped_df.groupby([*SERIES_KEYS, "hour"]).target.describe()[
        ["count", "25%", "50%", "75%"]
    ]
    hourly_stats.columns = ["n", "q1", "median", "q3"]
    assert_same_rows(
        run.rows,
        run.rows.iloc[:, :4]
        .join(hourly_stats, on=[*SERIES_KEYS, "hour"])
        .fillna({"n": 0}),
    )


@parametrize_jobs(features.random_splits_and_folds)
def test_random_splits_have_exact_sizes(run, hours):
    assert_same_rows(run.rows[SERIES_HOUR_KEYS], hours[SERIES_HOUR_KEYS])
    for _, series_df in run.rows.sort_values("local_ts").groupby(SERIES_KEYS):
        n, n_non_holdout, train_df = (
            len(series_df),
            len(series_df) * 9 // 10,
            series_df[series_df.split == "train"],
        )
        assert set(series_df.n) == {n}
        assert len(train_df) == n - math.ceil(n / 4) == series_df.fold.count()
        assert [(train_df.fold == fold).sum() for fold in range(5)] == list(
            map(len, np.array_split(range(len(train_df)), 5))
        )
        assert (
            list(series_df.is_holdout)
            == list(series_df.split_holdout == "holdout")
            == [False] * n_non_holdout + [True] * (n - n_non_holdout)
        )
        assert (series_df.split_holdout == "test").sum() == math.ceil(n_non_holdout / 4)
    assert (
        abs(
            np.corrcoef(
                run.rows.groupby(SERIES_KEYS).local_ts.rank(pct=True),
                run.rows.split == "test",
            )[0, 1]
        )
        < 0.05
    )


@parametrize_jobs(baselines.scaled_persistence_baseline)
def test_scaled_baseline_scales_lag_within_each_split(run, spark, data_dir):
    predictions = run.rows
    columns = [*SERIES_HOUR_KEYS, "y_true", "lag_24h"]
    assert_same_rows(
        predictions[columns], to_pandas(run_sql(BUILD_FEATURES, data_dir))[columns]
    )
    scaled_lag = predictions.groupby([*SERIES_KEYS, "split"]).lag_24h.transform(
        lambda lag: (lag - lag.min()) / (np.ptp(lag) or 1)
    )
    np.testing.assert_allclose(
        predictions.y_pred, scaled_lag.where(predictions.split != "train"), atol=1e-12
    )
    pooled_results = ExperimentStore(spark, run.out_dir).load(
        "split_results", "scaled_persistence", site="*"
    )
    errors = (
        predictions.assign(mae=(predictions.y_pred - predictions.y_true).abs())
        .dropna()
        .groupby(["pollutant", "split"], as_index=False)
    )
    assert_same_rows(
        pooled_results.select("pollutant", "split", "mae"), errors.mae.mean()
    )
