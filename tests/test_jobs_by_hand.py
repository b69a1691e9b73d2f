"""Test jobs on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from statistics import NormalDist

import pytest

from hazeline.operators.series import get_max_series_length
from hazeline.plans import (
    baselines,
    datasets,
    exploration,
    features,
    quality,
    weather_review,
)
from tests.network import NAN, make_reading
from tests.support import WEATHER, create_df, collect_sorted_rows, write_tables

SITE = "O'Dd_Län, S._7.0"


def march_ts(day: int, hour: int = 0, year: int = 2012) -> datetime:
    return datetime(year, 3, day, hour)


def weather(site: str, local_ts: datetime, **overrides) -> dict:
    defaults = {
        "wind_dir": 0.0,
        "wind_speed": 1.0,
        "temperature": 50.0,
        "pressure": 1000.0,
        "rel_hum": 50.0,
    }
    return {"site_code": site, "local_ts": local_ts} | defaults | overrides


def concentration(site: str, local_ts: datetime, value: float) -> dict:
    return {
        "pollutant": "p",
        "site_code": site,
        "local_ts": local_ts,
        "parameter_name": "x",
        "concentration": value,
    }


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a job on the test tables and collects sorted rows, with floats as pytest.approx."""
    observed = [
        ("a", 1, 0, 10),
        ("a", 2, 0, 20),
        ("a", 2, 1, 40),
        ("a", 3, 0, 0),
        ("b", 1, 0, 5),
        ("b", 2, 0, 5),
    ]
    forecast = [
        ("a", 1, 0, NAN),
        ("a", 2, 0, 24),
        ("a", 2, 1, 42),
        ("a", 3, 0, 2),
        ("a", 9, 0, 1),
        ("b", 2, 0, 5),
    ]

    def make_hourly_records(rows: list, value_col: str, **constants) -> list[dict]:
        return [
            {
                "pollutant": "p",
                "site_code": s,
                "local_ts": march_ts(d, h),
                value_col: x,
                **constants,
            }
            for s, d, h, x in rows
        ]

    readings = [
        make_reading(sample_measurement=350.0),
        make_reading(sample_measurement=10.0, poc=2),
        make_reading(time_local="24:00"),
    ]
    readings += [
        make_reading(time_local="07:00", poc=None),
        make_reading(sample_measurement=NAN),
    ]
    write_tables(
        input_dir := tmp_path_factory.mktemp("by_hand"),
        readings=readings,
        allowed_sites=[{"site_code": SITE}],
        weather_hours=[
            weather("a", march_ts(1, 0), wind_speed=36.008),
            weather("a", march_ts(1, 1), wind_speed=40.0, temperature=59.0),
            weather("a", march_ts(1, 2), temperature=NAN),
            weather("a", march_ts(1, 3), temperature=96.0),
            weather("a", march_ts(2, 3, 2013), temperature=86.0, rel_hum=None),
            weather("b", march_ts(1, 0), dew_point=40.0),
        ],
        excluded_months=[{"site_code": "b", "bad_year": 2012, "bad_month": 3}] * 2
        + [{"site_code": "a"}],
        pollutant_hours=[
            concentration("a", march_ts(1, 2), NAN),
            *(
                concentration("a", march_ts(1, 0, year), 1.0)
                for year in (2009, 2010, 2011, 2013, 2014)
            ),
            concentration("a", march_ts(1, 1, 2010), -1.0),
        ],
        folder_files=[
            {
                "file_path": "v1.2/hourly_RH_DP_2012.csv",
                "folder": "raw",
                "size_bytes": 10,
            },
            {
                "file_path": "old/hourly_RH_DP_2012.csv.bak",
                "folder": "raw",
                "size_bytes": 5,
            },
            {"file_path": "hourly_TEMP_2012", "folder": "raw", "size_bytes": 1},
            {"file_path": "Hourly_WIND_2012.csv", "folder": "raw", "size_bytes": 100},
        ],
        model_hours=make_hourly_records(
            observed, "target", **dict.fromkeys(WEATHER, 1.0)
        ),
        forecasts=make_hourly_records(forecast, "y_pred", model="m", split="test"),
    )

    def run_job(job, **job_kwargs) -> list[tuple]:
        rows = collect_sorted_rows(job(spark, input_dir, **job_kwargs))
        return [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_job


def test_average_instruments_uses_unweighted_mean(result):
    by_hour = {2: (180, 2, 2, 10, 350), 7: (50, 1, 0, 50, 50)}
    expected = [
        ("TEMP", SITE, march_ts(11, hour), "Outdoor Temperature", *row)
        for hour, row in by_hour.items()
    ]
    assert result(quality.average_instruments) == expected


def test_coverage_reports_hour_counts_and_max_gap(result):
    assert result(quality.site_year_coverage) == [
        ("TEMP", SITE, 2012, 3, 2, march_ts(11, 2), march_ts(11, 7), 5, False, True)
    ]
    assert result(quality.allowed_site_summary) == [("TEMP", 3, 1, 1, 1)]


def test_validation_assigns_first_matching_outcome(result):
    shares = [("bad_time", 1, 0.2), ("no_value", 1, 0.2), ("ok", 3, 0.6)]
    assert result(quality.validate_readings) == [("TEMP", 2012, *row) for row in shares]


def test_missing_values_are_counted_by_column(result):
    actual = {
        name: stats for name, *stats in result(weather_review.missing_value_review)
    }
    assert actual["any"] == [6, 2, 2, 1, 2, 4 / 6] and actual["temperature"] == [
        6,
        2,
        1,
        1,
        1,
        5 / 6,
    ]
    assert actual["dew_point"] == [6, 2, 5, 1, 2, 1 / 6] and actual["pressure"] == [
        6,
        2,
        0,
        0,
        0,
        1,
    ]


def test_extreme_weather_rollup_uses_exclusive_thresholds(result):
    levels = [("*", 0, 0), ("a", 0, 0), ("a", 2012, 0), ("a", 2012, 3)]
    assert result(weather_review.extreme_weather_rollup) == [
        ("high_wind", *level, 1, 40) for level in levels
    ]


def test_jumps_skip_missing_readings_and_ignore_gaps(result):
    # The temperature changes are +9 (below the jump threshold), then +37 and -10, both at 03:00.
    assert result(weather_review.jump_summary) == [
        ("a", -1, 2, 0.5, 1),
        ("a", 3, 2, 0.5, 1),
    ]


def test_violin_profiles_report_quartiles_and_omit_density_for_constant_groups(result):
    actual = {row[1:5]: row[5:] for row in result(exploration.site_violin_profiles)}
    assert (
        actual["b", "hour", 0, 0] == (2, 5, 5, 5, 0, 5, None)
        and ("b", "hour", 0, 1) not in actual
    )
    # Site a has midnight values of 0, 10 and 20, with a sample standard deviation of 10.
    bandwidth = 10 * 3**-0.2
    for point, x in ((0, -2 * bandwidth), (99, 20 + 2 * bandwidth)):
        density = sum(NormalDist(value, bandwidth).pdf(x) for value in (0, 10, 20)) / 3
        assert actual["a", "hour", 0, point] == (3, 5, 10, 15, bandwidth, x, density)
    assert result(exploration.site_violin_profiles, year=2011) == []


def test_parameter_counts_include_invalid_times_and_missing_values(result):
    expected = [
        ("TEMP", 2012, site, "Outdoor Temperature", 5, 1, 1) for site in ("*", SITE)
    ]
    assert result(quality.parameter_counts) == expected


def test_units_are_converted_per_column(result):
    actual = {row[:2]: row[2:] for row in result(datasets.convert_weather_units)}
    assert len(actual) == 6 and actual["a", march_ts(1, 1)] == (
        0,
        20.576,
        77.760498,
        15,
        100_000,
        50,
    )
    assert actual["a", march_ts(1, 2)] == (0, 0.5144, 1.944012, None, 100_000, 50)


def test_attach_weather_preserves_unmatched_readings(result):
    actual = {row[2]: row[4:] for row in result(datasets.attach_weather)}
    assert len(actual) == 7 and actual[march_ts(1, 2)] == (
        None,
        True,
        0,
        1,
        None,
        1000,
        50,
    )
    assert actual[march_ts(1, 1, 2010)] == (-1, False, *[None] * 5)


def test_longest_year_runs_breaks_ties_by_latest_run(result):
    runs = [(2010, 2011, 2, 3, False), (2013, 2014, 2, 2, True)]
    assert result(datasets.longest_year_runs) == [("p", "a", *run) for run in runs]


def test_cleaning_rules_are_applied_sequentially(result):
    steps = [
        ("input", 6, 2, 0, 1),
        ("complete", 4, 2, 2, 4 / 6),
        ("excluded_months", 3, 1, 1, 0.5),
    ]
    steps += [("pressure", 3, 1, 0, 0.5), ("wind", 3, 1, 0, 0.5)]
    assert result(weather_review.cleaning_retention) == [
        (index, *step) for index, step in enumerate(steps)
    ]


def test_describe_weather_ignores_missing_values(result):
    actual = {row[:2]: row[2:] for row in result(weather_review.describe_weather)}
    # The temperatures 50, 50, 59, 86 and 96 have squared deviations that sum to 1,836.8.
    assert actual["all", "temperature"] == (
        5,
        68.2,
        (1836.8 / 4) ** 0.5,
        50,
        50,
        59,
        86,
        96,
    )
    assert actual["all", "wind_speed"][3:] == (1, 1, 1, 1 + 0.75 * 35.008, 40)
    assert (
        actual["high_wind", "wind_speed"] == (1, 40, None, 40, 40, 40, 40, 40)
        and len(actual) == 11
    )


def test_daily_mean_weights_sites_by_hour_count(result):
    days = [(1, 2, 2, 7.5), (2, 3, 2, 65 / 3), (3, 1, 1, 0)]
    expected = [
        ("p", date(2012, 3, day), n_rows, n_sites, *[1] * 5, mean)
        for day, n_rows, n_sites, mean in days
    ]
    assert result(exploration.daily_pooled_means) == expected


def test_short_series_appears_in_both_first_and_last_rows(result):
    ends = [
        ("first", 1, march_ts(1)),
        ("first", 2, march_ts(2)),
        ("last", 1, march_ts(2)),
        ("last", 2, march_ts(1)),
    ]
    assert result(exploration.series_ends)[8:] == [("p", "b", *end, 5) for end in ends]


def test_lags_require_exact_timestamp_match(result):
    expected_a = [
        (march_ts(1), 10, None, None),
        (march_ts(2), 20, 10, None),
        (march_ts(2, 1), 40, None, None),
        (march_ts(3), 0, 20, 10),
    ]
    expected_b = [(march_ts(1), 5, None, None), (march_ts(2), 5, 5, None)]
    assert result(features.target_lags) == [("p", "a", *row) for row in expected_a] + [
        ("p", "b", *row) for row in expected_b
    ]


def test_persistence_baseline_scores_only_rows_with_24h_lag(result):
    # Site a has predictions of 10 and 20 against observed values of 20 and 0.
    scores = [("a", 2, 15, 250, 15, -1.5, 10, 15), ("b", 1, 0, 0, 0, 1, 5, 5)]
    assert result(baselines.persistence_baseline) == [("p", *row) for row in scores]


def test_max_series_length_counts_all_rows_within_one_hour(spark):
    rows = [
        ("p", "a", march_ts(1).replace(minute=minute)) for minute in (0, 0, 1, 59)
    ] + [("p", "b", march_ts(1, 0, 1900))]
    df = create_df(
        spark, rows, "pollutant string, site_code string, local_ts timestamp_ntz"
    )
    assert (get_max_series_length(df), get_max_series_length(df.limit(0))) == (4, 0)


def test_site_with_long_pollutant_but_short_weather_history_is_not_long_running(result):
    assert result(quality.pollutant_site_overlap) == [("*", 1, 1, 0), ("p", 1, 1, 0)]
    assert result(quality.long_running_sites) == []


def test_outlier_clipping_drops_constant_site_unless_pooled(result):
    assert result(exploration.outlier_clip_report) == [
        ("p", "*", 6, 40 / 3 + 10 * (650 / 3) ** 0.5, 6, 40 / 3, 40),
        ("p", "a", 4, 17.5 + 10 * (875 / 3) ** 0.5, 4, 17.5, 40),
        ("p", "b", 2, 5, 0, None, None),
    ]


def test_previous_day_stats_are_joined_to_every_hour(result):
    first_day = date(2012, 3, 1)
    assert result(features.previous_day_features) == [
        ("p", "a", march_ts(1), *[None] * 6),
        ("p", "a", march_ts(2), first_day, 10, 10, 10, 10, 0),
        ("p", "a", march_ts(2, 1), first_day, 10, 10, 10, 10, 0),
        ("p", "a", march_ts(3), date(2012, 3, 2), 30, 60, 20, 40, 10),
        ("p", "b", march_ts(1), *[None] * 6),
        ("p", "b", march_ts(2), first_day, 5, 5, 5, 5, 0),
    ]


def test_split_sizes_round_down_and_only_training_rows_have_folds(result):
    assert result(features.time_splits_and_folds) == [
        ("p", "a", march_ts(1), 1, "train", "train", 0),
        ("p", "a", march_ts(2), 2, "train", "train", 1),
        ("p", "a", march_ts(2, 1), 3, "train", "train", 2),
        ("p", "a", march_ts(3), 4, "test", "holdout", None),
        ("p", "b", march_ts(1), 1, "train", "train", 0),
        ("p", "b", march_ts(2), 2, "test", "holdout", None),
    ]


def test_missing_wind_is_counted_by_site_by_year_and_by_both(spark, tmp_path):
    records = [
        weather("a", march_ts(1), wind_speed=NAN),
        weather("a", march_ts(2), wind_speed=None, wind_dir=NAN),
    ]
    write_tables(
        tmp_path,
        weather_hours=[
            *records,
            weather("a", march_ts(1, year=2013)),
            weather("b", march_ts(1)),
        ],
    )
    assert collect_sorted_rows(
        weather_review.missing_wind_breakdown(spark, tmp_path)
    ) == [
        ("*", 2012, 3, 2, 1, 2 / 3),
        ("a", 0, 3, 2, 1, 2 / 3),
        ("a", 2012, 2, 2, 1, 1),
    ]


def test_scalers_are_fit_on_training_rows_only(spark, tmp_path):
    records = [
        weather("a", march_ts(day), temperature=value)
        for day, value in enumerate([1.0, 3.0, 1.0, 3.0], 1)
    ]
    records += [
        weather("a", march_ts(5), temperature=7.0, pressure=1002.0),
        weather("b", march_ts(1)),
    ]
    write_tables(
        tmp_path,
        model_hours=[record | {"pollutant": "p", "target": 1.0} for record in records],
    )
    scaled_df = features.scale_features(spark, tmp_path)
    selected_df = scaled_df.select(
        "site_code",
        "local_ts",
        "split",
        "z_temperature",
        "mm_temperature",
        "z_pressure",
    )
    assert [row[2:] for row in collect_sorted_rows(selected_df)] == [
        *[("train", -1, 0, 0), ("train", 1, 1, 0)] * 2,
        ("test", 5, 3, 2),
        ("test", None, None, None),
    ]


def test_long_running_sites_min_years_is_inclusive(result):
    assert result(quality.long_running_sites, min_years=2) == [("a", ["p"])]


def test_build_features_requires_both_lags(result):
    def one_hot(position: int, length: int) -> list[int]:
        return [int(index == position) for index in range(length)]

    midnight_march_saturday = *one_hot(0, 24), *one_hot(2, 12), *one_hot(5, 7)
    prev_day_stats = (30, 60, 20, 40, 10)
    lags = (20, 10)
    expected = (
        "p",
        "a",
        march_ts(3),
        *[1] * 5,
        *midnight_march_saturday,
        *prev_day_stats,
        *lags,
        0,
        0,
    )
    assert result(features.build_features) == [expected]


def test_quadratic_target_has_perfect_spearman_but_not_pearson_correlation(
    spark, tmp_path
):
    records = [
        weather(
            "a", march_ts(day), temperature=float(day), pollutant="p", target=day**2.0
        )
        for day in (1, 2, 3)
    ]
    write_tables(tmp_path, model_hours=records)
    pearson = pytest.approx(4 * 3**0.5 / 7)
    spearman = pytest.approx(1)
    pairs = {
        row[1:3]: row[3:]
        for row in collect_sorted_rows(
            exploration.weather_target_correlations(spark, tmp_path)
        )
    }
    assert pairs.pop(("temperature", "target")) == (3, pearson, spearman, True)
    assert list(pairs.values()) == [(3, None, None, False)] * 14
    for by_rank, expected in ((False, pearson), (True, spearman)):
        actual = {
            row[2]: row[-1]
            for row in collect_sorted_rows(
                exploration.site_correlations(spark, tmp_path, by_rank)
            )
        }
        assert actual == dict.fromkeys(WEATHER) | {"temperature": expected}
