"""Bayesian linear regression without sampling.

The label is a linear function of the features plus Gaussian noise with standard deviation ``eps``. The intercept
and slopes have independent zero-mean normal priors, and ``eps`` has a half-Cauchy prior. The data's
:class:`~hazeline.models.moments.Moments` are sufficient statistics. Conditional on ``eps`` the coefficients are
exactly normal, so one integral over ``eps`` yields the full posterior deterministically.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.models.design import WIND_ONLY, FeatureSet
from hazeline.models.linear import solve, squared_error
from hazeline.models.moments import Moments, solve_groups
from hazeline.vocabulary import SERIES_KEYS

# The intercept and the slopes of wind direction and wind speed.
WIND_TERMS = ("a", "b", "c")

PRIOR_SD = 100.0
NOISE_PRIOR_SCALE = 5.0
MIN_ROWS = 30
INTERVAL = (0.025, 0.975)

POSTERIOR_COLUMNS = (
    "term string, n bigint, post_mean double, post_sd double, low double, high double"
)

_GRID_POINTS = 201
_NEGLIGIBLE_LOG_DENSITY = 25.0
_BISECTION_STEPS = 16
# A residual sum of squares below this fraction of the total sum of squares is an exact fit up to rounding error.
_EXACT_FIT_TOLERANCE = 1e-20

# Lookup table for the standard normal CDF, with an interpolation error below 1e-6.
_Z_SCORES = np.linspace(-8, 8, 4001)
_NORMAL_CDF = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _Z_SCORES])


def normal_mixture_summary(
    weights: np.ndarray, means: np.ndarray, sds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the mean, standard deviation and credible interval of Gaussian mixtures along the last axis."""
    mean = means @ weights
    sd = np.sqrt((sds**2 + (means - mean[..., None]) ** 2) @ weights)
    summary = {"post_mean": mean, "post_sd": sd}
    for name, probability in zip(("low", "high"), INTERVAL):
        # By Chebyshev's inequality, both interval endpoints lie within eight standard deviations of the mean.
        quantile, step = mean, 8 * sd
        for _ in range(_BISECTION_STEPS):
            step = step / 2
            cdf = (
                np.interp((quantile[..., None] - means) / sds, _Z_SCORES, _NORMAL_CDF)
                @ weights
            )
            quantile = quantile + np.sign(probability - cdf) * step
        summary[name] = quantile
    return summary


def _quadrature(
    log_density: Callable, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature points and weights, narrowing the interval until the density's mass spans most of the grid."""
    while True:
        points = np.linspace(low, high, _GRID_POINTS)
        log_weights = log_density(points)
        log_weights -= log_weights.max()
        first, last = np.flatnonzero(log_weights > -_NEGLIGIBLE_LOG_DENSITY)[[0, -1]]
        if last - first > _GRID_POINTS // 2:
            return points, np.exp(log_weights) / np.exp(log_weights).sum()
        low = points[max(first - 1, 0)]
        high = points[min(last + 1, _GRID_POINTS - 1)]


def _summarise_posterior(
    moments: Moments, min_rss: float, prior_sd: float, noise_scale: float
) -> list[dict[str, float]]:
    """Return posterior summaries for the intercept, the slopes and ``eps``, in that order."""
    n_coefs = len(moments.mean)
    # A small matrix with the same Gram matrix as the data rows (1, features, label).
    gram_factor = np.zeros((n_coefs + 1, n_coefs + 1))
    gram_factor[0] = math.sqrt(moments.n) * np.append(1.0, moments.mean)
    gram_factor[1 : len(moments.factor) + 1, 1:] = moments.factor
    u, singular_values, vt = np.linalg.svd(gram_factor[:, :-1])
    explained, residual = np.split(u.T @ gram_factor[:, -1], [n_coefs])
    signal_var = (prior_sd * singular_values) ** 2

    def log_density(log_eps: np.ndarray) -> np.ndarray:
        noise_var = np.exp(2 * log_eps)
        total_var = noise_var[:, None] + signal_var
        deviance = residual**2 / noise_var + (
            np.log(total_var) + explained**2 / total_var
        ).sum(axis=1)
        return (
            (n_coefs + 1 - moments.n) * log_eps
            - deviance / 2
            - np.log1p(noise_var / noise_scale**2)
        )

    min_log_eps, max_log_eps = (
        math.log(rss / moments.n) / 2
        for rss in (min_rss, gram_factor[:, -1] @ gram_factor[:, -1])
    )
    log_eps, weights = _quadrature(log_density, min_log_eps - 2, max_log_eps + 3)
    eps = np.exp(log_eps)
    total_var = eps[:, None] ** 2 + signal_var
    means = (prior_sd**2 * singular_values * explained / total_var) @ vt
    sds = np.sqrt((prior_sd**2 * eps[:, None] ** 2 / total_var) @ vt**2)
    low, high = np.interp(INTERVAL, np.cumsum(weights) - weights / 2, eps)
    eps_mean = weights @ eps
    eps_summary = {
        "post_mean": eps_mean,
        "post_sd": math.sqrt(weights @ (eps - eps_mean) ** 2),
        "low": low,
        "high": high,
    }
    return [
        *(
            normal_mixture_summary(weights, mean, sd)
            for mean, sd in zip(means.T, sds.T)
        ),
        eps_summary,
    ]


def bayesian_regression(
    df: DataFrame,
    features: FeatureSet = WIND_ONLY,
    terms: Sequence[str] = WIND_TERMS,
    label_col: str = "target",
    by: Sequence[str] = SERIES_KEYS,
    prior_sd: float = PRIOR_SD,
    noise_scale: float = NOISE_PRIOR_SCALE,
) -> DataFrame:
    """Return the posterior mean, standard deviation and 95% credible interval for each group and ``term``.

    ``terms`` names the intercept and the slopes; ``eps`` is appended. Groups with fewer than :data:`MIN_ROWS` rows
    are excluded, as are groups with an exact fit, whose posterior is improper.
    """
    if len(terms) != len(features.names) + 1:
        raise ValueError("terms must name the intercept and one slope per feature")

    def infer_posterior(summaries: pa.Table) -> Iterator[dict]:
        moments = Moments.from_table(summaries)
        min_rss = squared_error(moments, solve(moments)[0], moments)
        if (
            moments.n >= MIN_ROWS
            and min_rss > _EXACT_FIT_TOLERANCE * moments.scatter[-1]
        ):
            for term, summary in zip(
                [*terms, "eps"],
                _summarise_posterior(moments, min_rss, prior_sd, noise_scale),
            ):
                yield {"term": term, "n": moments.n} | summary

    return solve_groups(df, features, label_col, by, infer_posterior, POSTERIOR_COLUMNS)
