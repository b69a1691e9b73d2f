"""Test operators on small inputs against hand-calculated results."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from hazeline.operators import (
    cleaning,
    correlation,
    features,
    metrics,
)
from hazeline.operators.outliers import sigma_clip
from hazeline.operators.quantiles import exact_quantiles
from hazeline.operators.readings import filter_allowed_sites
from hazeline.operators.scaling import minmax_scale, standard_scale
from hazeline.operators.series import lag_by_time, slice_series
from hazeline.operators.splits import (
    assign_folds,
    chronological_split,
    holdout_split,
    random_split,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows, to_pandas

HOURS_SCHEMA = (
    "pollutant string, site_code string, local_ts timestamp_ntz, target double"
)


def make_hourly_df(spark, **values_by_site):
    """Build a DataFrame with one hourly series per keyword argument, starting just before a year boundary."""
    start = datetime(2012, 12, 31, 20)
    rows = [
        ("p", site, start + timedelta(hours=offset), value)
        for site in values_by_site
        for offset, value in enumerate(values_by_site[site])
    ]
    return create_df(spark, rows, HOURS_SCHEMA)


def test_allowlist_matches_exactly_without_duplicating_rows(spark):
    sites = create_df(spark, [("a",), ("a",), ("B",), (None,)], "site_code string")
    assert collect_sorted_rows(
        filter_allowed_sites(make_hourly_df(spark, a=[1], b=[2]), sites).select(
            "target"
        )
    ) == [(1.0,)]


def test_units_convert_to_si_or_legacy_wind_scale(spark):
    weather = create_df(
        spark,
        [(10, 212, 1000)],
        "wind_speed double, temperature double, pressure double",
    )
    assert tuple(cleaning.convert_units(weather).first()) == pytest.approx(
        (5.144, 100, 100_000)
    )
    assert cleaning.convert_units(weather, legacy_wind=True).first()[
        0
    ] == pytest.approx(19.4401, abs=1e-4)


def test_ten_sigma_clip_needs_102_rows_to_remove_outlier_and_drops_constant_series(
    spark,
):
    clipped_df = sigma_clip(
        make_hourly_df(
            spark,
            short=[0] * 100 + [1],
            long=[0] * 101 + [1],
            flat=[0.1] * 3,
            single=[5],
        )
    )
    assert collect_sorted_rows(
        clipped_df.groupBy("site_code").agg({"target": "max"})
    ) == [("long", 0), ("short", 1)]


def test_lags_match_by_timestamp_and_prev_day_uses_latest_available_date(spark):
    timestamps = [
        datetime(2012, 12, 31, 0),
        datetime(2012, 12, 31, 5),
        datetime(2013, 1, 1, 0),
        datetime(2015, 1, 4, 1),
    ]
    df = create_df(
        spark,
        [("p", "a", ts, value) for ts, value in zip(timestamps, (1, 3, 7, 9))],
        HOURS_SCHEMA,
    )
    assert collect_sorted_rows(lag_by_time(df).select("target", "lag_24h")) == [
        (1, None),
        (3, None),
        (7, 1),
        (9, None),
    ]
    prev_day_df = features.prev_day_features(df, stats={"spread": "max({}) - min({})"})
    expected = [
        (1, None, None),
        (3, None, None),
        (7, date(2012, 12, 31), 2),
        (9, date(2013, 1, 1), 0),
    ]
    assert (
        collect_sorted_rows(prev_day_df.select("target", "prev_date", "prev_spread"))
        == expected
    )


def test_calendar_parts_count_weekdays_from_monday(spark):
    assert tuple(features.with_calendar_parts(make_hourly_df(spark, a=[0])).first())[
        4:
    ] == (2012, 12, date(2012, 12, 31), 20, 0)


def test_slice_bounds_are_inclusive(spark):
    df = make_hourly_df(spark, a=range(8), b=range(8))
    sliced_df = slice_series(
        df, "p", "a", start="2012-12-31 23:00", end="2013-01-01 01:00"
    )
    assert collect_sorted_rows(sliced_df.select("target")) == [(3,), (4,), (5,)]
    assert slice_series(df, year=2012).count() == 8


def test_scaling_maps_constants_to_zero_and_fits_on_selected_rows(spark):
    df = make_hourly_df(spark, a=[2, 4, 6], b=[0.1, 0.1, 0.1])
    scaled_df = standard_scale(
        minmax_scale(df, {"mm": "target"}), {"z": "target"}, fit_on="target < 5"
    )
    expected_varying = [("a", 0, -1), ("a", 0.5, 1), ("a", 1, 3)]
    expected_constant = [("b", 0, 0)] * 3
    assert (
        collect_sorted_rows(scaled_df.select("site_code", "mm", "z"))
        == expected_varying + expected_constant
    )


@pytest.mark.parametrize(
    ("split", "sizes"),
    [
        (chronological_split, {"train": 18, "test": 5}),
        (random_split, {"train": 17, "test": 6}),
        (lambda df: holdout_split(df, "time"), {"train": 18, "test": 2, "holdout": 3}),
        (
            lambda df: holdout_split(df, "random"),
            {"train": 15, "test": 5, "holdout": 3},
        ),
    ],
)
def test_split_sizes_and_folds_for_23_rows(spark, split, sizes):
    split_df = to_pandas(
        assign_folds(split(make_hourly_df(spark, a=range(23))), 5)
    ).sort_values("row_no")
    assert dict(split_df.split.value_counts()) == sizes
    assert (
        list(split_df.row_no) == list(range(1, 24))
        and set(split_df.n) == {23}
        and set(split_df.n_train) == {sizes["train"]}
    )
    folds = np.array_split(range(sizes["train"]), 5)
    assert list(split_df.fold.dropna()) == [
        index for index, fold in enumerate(folds) for _ in fold
    ]


def test_random_split_depends_only_on_series_and_seed(spark):
    single_series_rows = collect_sorted_rows(
        random_split(make_hourly_df(spark, a=range(40)))
    )
    multi_series_df = random_split(
        make_hourly_df(spark, b=range(9), a=range(40)).repartition(5)
    )
    assert (
        collect_sorted_rows(multi_series_df.where("site_code = 'a'"))
        == single_series_rows
    )
    assert (
        collect_sorted_rows(random_split(make_hourly_df(spark, a=range(40)), seed=24))
        != single_series_rows
    )


@pytest.mark.parametrize("bound", [None, 5])
def test_metrics_match_known_values(spark, bound):
    predictions = create_df(
        spark,
        [(0, 1), (2, 1), (4, 6), (10, 10), (3, None)],
        "y_true double, y_pred double",
    )
    scores = metrics.scorecard(predictions, (), max_group_rows=bound).first()
    assert tuple(scores) == pytest.approx(
        (4, 1, 1.5, 1, 1 - 1.5 / 14, 1 / 3, 0.5, 4, 4.5)
    )


@pytest.mark.parametrize("bound", [None, 1000])
def test_exact_quantiles_match_numpy_on_edge_cases(spark, bound):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.normal(size=500) * 10.0 ** rng.integers(-300, 300, 500),
        "narrow": 1e5 + rng.random(501) * 1e-6,
        "tied": rng.choice([-1.5, -0.0, 0.0, 5e-324, 2.0], 400),
        "pair": np.array([1.0, 3.0]),
        "single": np.array([-7.0]),
    }
    rows = [
        (name, value)
        for name in groups
        for value in [*groups[name], None, float("nan")]
    ]
    probabilities = {
        f"q{index}": p for index, p in enumerate((0, 0.01, 0.25, 0.5, 0.9, 1))
    }
    actual = exact_quantiles(
        create_df(spark, rows, "name string, x double").repartition(4),
        "x",
        ["name"],
        probabilities,
        bound,
    )
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())))
        for name, values in groups.items()
    ]
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), rtol=1e-14, atol=1e-320
    )


def test_correlations_match_known_values(spark):
    values = [(1, 1, 5), (2, 2, 5), (2, 3, 5), (10, 4, 5), (1.5, None, 5)]
    df = create_df(spark, values, "x double, y double, flat double")
    for compute_matrix, expected in (
        (correlation.pearson_matrix, 0.831261),
        (correlation.spearman_matrix, 0.948683),
    ):
        actual = collect_sorted_rows(compute_matrix(df, df.columns))
        expected_xy = ("x", "y", 4, pytest.approx(expected, abs=1e-6))
        assert actual == [("x", "flat", 5, None), expected_xy, ("y", "flat", 4, None)]


def test_approx_spearman_handles_high_cardinality_ties_and_nonrandom_nulls(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=20_000)
    pandas_df = pd.DataFrame(
        {
            "x": x,
            "rare": np.where(x > 2.9, x, 0),
            "gappy": np.exp(x + rng.normal(0, 0.01, len(x))),
        }
    )
    pandas_df.loc[np.abs(x) > 0.02, "gappy"] = None
    df = create_df(spark, pandas_df, "x double, rare double, gappy double").replace(
        float("nan"), None
    )
    for a, b, _, _, spearman in collect_sorted_rows(
        correlation.approximate_correlations(df, df.columns)
    )[1:]:
        assert spearman == pytest.approx(
            pandas_df[[a, b]].dropna().rank().corr().iloc[0, 1], abs=0.01
        )
