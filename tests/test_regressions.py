"""Test linear and Bayesian models on synthetic data with known coefficients."""

import numpy as np
import pandas as pd
import pytest
from hazeline.models.design import WEATHER_ONLY
from hazeline.models.hierarchical import hierarchical_regression
from hazeline.sources.inputs import SCHEMAS
from tests.network import series
from tests.support import create_df, to_pandas


def test_partial_pooling_outperforms_unpooled_fits_on_small_sites(spark):
    rng = np.random.default_rng(7)
    site_dfs = []
    reference_slopes = []
    for index, n in enumerate([400] * 10 + [5] * 50 + [1] * 3):
        df = series("p", f"s{index}", "2012-01-01", n, index, drop=0)
        a, b, c = rng.normal([20, 0.01, -2], [2, 0.002, 0.3])
        site_dfs.append(
            df.assign(
                target=a
                + b * df.wind_dir
                + c * (df.wind_speed - 3)
                + rng.normal(0, 3, n)
            )
        )
        unpooled_coefficients = np.linalg.lstsq(
            np.column_stack([np.ones(n), df.wind_dir, df.wind_speed]),
            site_dfs[-1].target,
        )[0]
        reference_slopes.append((f"s{index}", c, unpooled_coefficients[2]))
    posterior = to_pandas(
        hierarchical_regression(
            create_df(spark, pd.concat(site_dfs), SCHEMAS["model_hours"])
        )
    )
    slopes = posterior.query("term == 'c'").merge(
        pd.DataFrame(reference_slopes, columns=["site_code", "true", "alone"])
    )
    large_sites = slopes.query("n == 400")
    small_sites = slopes.query("n < 400")
    assert (
        np.abs(small_sites.post_mean - small_sites.true).mean()
        < 0.4 * np.abs(small_sites.alone - small_sites.true).mean()
    )
    assert np.abs(large_sites.post_mean - large_sites.alone).max() < 0.08
    assert large_sites.pooling.max() < 0.2 < 0.4 < small_sites.pooling.min()
    assert slopes.true.between(slopes.low, slopes.high).mean() > 0.85
    assert slopes.population_mean.iloc[0] == pytest.approx(-2, abs=0.25)
    assert slopes.between_site_sd.iloc[0] == pytest.approx(slopes.true.std(), rel=0.25)


def test_recovers_between_site_sd_with_many_sites(spark):
    rng = np.random.default_rng(8)
    true_sds = {"a": 0.26, "b": 0.38, "c": 0.44}
    pollutant_dfs = []
    for pollutant, true_sd in true_sds.items():
        df = series(pollutant, "", "2012-01-01", 300 * 60, 1, drop=0)
        site_ids = np.arange(300).repeat(60)
        draws = rng.normal(size=300)
        slopes = -2 + true_sd * draws / draws.std()
        target = 20 + slopes[site_ids] * (df.wind_speed - 3) + rng.normal(0, 1, len(df))
        pollutant_dfs.append(df.assign(site_code=site_ids.astype(str), target=target))
    posterior = hierarchical_regression(
        create_df(spark, pd.concat(pollutant_dfs), SCHEMAS["model_hours"])
    ).where("term = 'c'")
    assert dict(
        posterior.select("pollutant", "between_site_sd").collect()
    ) == pytest.approx(true_sds, rel=0.05)
