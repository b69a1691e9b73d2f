"""Hierarchical regression with partial pooling: sites with little data are shrunk towards their pollutant's mean.

With features standardised per pollutant, each site's coefficients are drawn from
``Normal(mu, diag(tau ** 2))``. ``mu`` has a vague normal prior and each ``tau`` a half-Cauchy prior, in units of
the label's standard deviation. A site's noise variance is its residual variance, shrunk towards the
pollutant's pooled variance with a prior weight of a few pseudo-observations.

Conditional on ``tau`` the model is Gaussian, so ``mu`` and the coefficients are marginalised analytically, and ``tau``
is integrated over a grid. Log evidence terms at each grid point are additive across sites. With many sites the
posterior of ``tau`` can be narrower than a grid step, so each pollutant's grid is refined until it resolves the
posterior. Fitting takes one pass over the hourly rows, a few aggregations over sites and one map over sites, with no MCMC.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.functions.arrow import (
    list_column_to_numpy,
    map_groups,
    build_output_schemas,
    iter_sorted_groups,
)
from hazeline.functions.sql import exprs, literal
from hazeline.models.bayes import (
    POSTERIOR_COLUMNS,
    PRIOR_SD,
    WIND_TERMS,
    normal_mixture_summary,
)
from hazeline.models.design import WIND_ONLY, FeatureSet
from hazeline.models.linear import solve, squared_error
from hazeline.models.moments import Moments, solve_groups
from hazeline.session import get_cpu_bound_partition_count
from hazeline.sources.workspace import broadcast_if_small, materialize
from hazeline.vocabulary import SERIES_KEYS

# Initial grid bounds for log2(tau), ranging from almost complete pooling to almost no pooling.
_INITIAL_GRID = {"grid_low": -9.0, "grid_high": 2.0}
_GRID_STEPS = 12
# A posterior is resolved once it spans this many grid steps along every axis.
_RESOLVED_STEPS = 6
_MAX_REFINEMENTS = 8
_SITES_PER_BATCH = 32
_NOISE_PRIOR_ROWS = 4
# Minimum noise variance as a fraction of the label variance, for pollutants whose sites all fit exactly.
_MIN_NOISE = 1e-9
_NEGLIGIBLE_WEIGHT = 1e-5
# Maximum number of shards that a pollutant's sites are split into.
_MAX_SHARDS = 512

_SITE_SCHEMA = (
    "n bigint, mean array<double>, scatter array<double>, rss double, dof bigint"
)
_EVIDENCE_COLUMNS = ("log_evidence", "shift", "precision")
_POPULATION_COLUMNS = ("weight", "tau", "mu", "mu_covariance")


def _array_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} array<double>" for name in names)


def _summarise_sites(df: DataFrame, features: FeatureSet, label: str) -> DataFrame:
    """Compute each site's moments and residual sum of squares, joined with per-pollutant scaling statistics."""

    def summarise_site(partial_moments: pa.Table) -> Iterator[dict]:
        moments = Moments.from_table(partial_moments)
        coefficients, rank = solve(moments)
        yield {
            "n": moments.n,
            "mean": moments.mean,
            "scatter": (moments.factor.T @ moments.factor).ravel(),
            "rss": squared_error(moments, coefficients, moments),
            "dof": moments.n - rank - 1,
        }

    sites_df = materialize(
        solve_groups(df, features, label, SERIES_KEYS, summarise_site, _SITE_SCHEMA)
    )
    n_columns = len(features.names) + 1
    means = [f"sum(n * mean[{index}]) / sum(n)" for index in range(n_columns)]
    mean_squares = [
        f"sum(scatter[{index * (n_columns + 1)}] + n * pow(mean[{index}], 2)) / sum(n)"
        for index in range(n_columns)
    ]
    stddevs = (
        f"IF({mean_square} - pow({mean}, 2) > 1e-12 * {mean_square}, sqrt({mean_square} - pow({mean}, 2)), 1)"
        for mean, mean_square in zip(means, mean_squares)
    )
    pollutant_stats_df = sites_df.groupBy("pollutant").agg(
        *exprs(
            f"array({', '.join(means)}) AS centre",
            f"array({', '.join(stddevs)}) AS spread",
            "try_divide(sum(rss), sum(dof)) AS pooled_noise",
        )
    )
    return sites_df.join(
        broadcast_if_small(materialize(pollutant_stats_df)), "pollutant"
    )


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(len(batch), -1)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _SITES_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _SITES_PER_BATCH)
    )


def _log_tau_axes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return a pollutant's ``log2(tau)`` grid axis for each term."""
    return np.linspace(
        *(rows[name][0].as_py() for name in _INITIAL_GRID), _GRID_STEPS
    ).T


def _tau_grid(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return 2.0 ** np.array(list(product(*_log_tau_axes(rows))))


def _likelihood(sites: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the precision and shift (precision-weighted mean) of each site's likelihood.

    Both refer to the standardised coefficients and include an axis for broadcasting over the grid.
    """
    n, rss, dof, pooled_noise = (
        sites[name].to_numpy(zero_copy_only=False)
        for name in ("n", "rss", "dof", "pooled_noise")
    )
    stddev = _rows(sites, "spread")
    mean = np.insert(
        (_rows(sites, "mean") - _rows(sites, "centre")) / stddev, 0, 1.0, axis=1
    )
    gram = n[:, None, None] * mean[:, :, None] * mean[:, None]
    scale = stddev[:, :, None] * stddev[:, None]
    gram[:, 1:, 1:] += _rows(sites, "scatter").reshape(scale.shape) / scale
    label_variance = stddev[:, -1] ** 2
    noise_variance = (
        rss
        + _NOISE_PRIOR_ROWS
        * np.where(np.isnan(pooled_noise), label_variance, pooled_noise)
    ) / (dof + _NOISE_PRIOR_ROWS)
    gram /= np.maximum(noise_variance / label_variance, _MIN_NOISE)[:, None, None]
    return gram[:, None, :-1, :-1], gram[:, None, :-1, -1:]


def _conditional_covariance(precision: np.ndarray, tau: np.ndarray) -> np.ndarray:
    return np.linalg.inv(precision + np.eye(tau.shape[1]) / tau[:, None] ** 2)


def _log_evidence_terms(sites: pa.RecordBatch) -> list[np.ndarray]:
    """Return the constant, linear and quadratic terms in ``mu`` of the sites' log marginal likelihood per grid point."""
    (precision, shift), tau = _likelihood(sites), _tau_grid(sites)
    covariance = _conditional_covariance(precision, tau)
    mean = covariance @ shift
    constant = (
        np.linalg.slogdet(covariance)[1] + (mean * shift).sum(axis=(2, 3))
    ) / 2 - np.log(tau).sum(axis=1)
    terms = (
        constant,
        mean / tau[:, :, None] ** 2,
        covariance @ precision / tau[:, :, None] ** 2,
    )
    return [term.sum(axis=0).ravel() for term in terms]


def _population_posterior(shares: pa.Table) -> Iterator[dict]:
    """Combine per-shard evidence into a pollutant's population posterior.

    Yields the non-negligible grid points with their weights and normal posteriors of ``mu``, plus refined grid bounds.
    """
    constant, shift, precision = (
        np.sum(list_column_to_numpy(shares[name]), axis=0) for name in _EVIDENCE_COLUMNS
    )
    axes = _log_tau_axes(shares)
    tau = _tau_grid(shares)
    shift = shift.reshape(tau.shape)
    covariance = np.linalg.inv(
        precision.reshape(*tau.shape, -1) + np.eye(tau.shape[1]) / PRIOR_SD**2
    )
    mu = np.einsum("gij,gj->gi", covariance, shift)
    log_prior = (np.log(tau) - np.log1p(tau**2)).sum(axis=1)
    log_weight = (
        log_prior
        + constant
        + (np.linalg.slogdet(covariance)[1] + (mu * shift).sum(axis=1)) / 2
    )
    weight = np.exp(log_weight - log_weight.max())
    support_mask = weight > _NEGLIGIBLE_WEIGHT
    grid_indices = np.argwhere(support_mask.reshape([_GRID_STEPS] * len(axes)))
    term_indices = np.arange(len(axes))
    refined_grid = {
        "grid_low": axes[term_indices, np.maximum(grid_indices.min(axis=0) - 1, 0)],
        "grid_high": axes[
            term_indices, np.minimum(grid_indices.max(axis=0) + 1, _GRID_STEPS - 1)
        ],
        "is_resolved": bool(np.ptp(grid_indices, axis=0).min() + 1 >= _RESOLVED_STEPS),
    }
    values = (weight / weight[support_mask].sum(), tau, mu, covariance)
    yield {
        name: value[support_mask].ravel()
        for name, value in zip(_POPULATION_COLUMNS, values)
    } | refined_grid


def _site_posteriors(
    sites: pa.RecordBatch, population: pa.RecordBatch, terms: Sequence[str]
) -> Iterator[dict]:
    """Yield the posterior summary columns for a batch of sites, one dict per term."""
    weight = _rows(population, "weight")[0]
    tau, mu = (
        _rows(population, name).reshape(len(weight), -1) for name in ("tau", "mu")
    )
    precision, shift = _likelihood(sites)
    covariance = _conditional_covariance(precision, tau)
    shrinkage = covariance / tau[:, None] ** 2
    mean = (covariance @ shift + shrinkage @ mu[:, :, None])[..., 0]
    covariance += (
        shrinkage
        @ _rows(population, "mu_covariance").reshape(shrinkage.shape[1:])
        @ shrinkage.mT
    )

    centre = _rows(sites, "centre")[0]
    stddev = _rows(sites, "spread")[0]
    to_original_units = stddev[-1] * np.diag(np.append(1.0, 1 / stddev[:-1]))
    to_original_units[0, 1:] = -stddev[-1] * centre[:-1] / stddev[:-1]
    for index, (term, row) in enumerate(zip(terms, to_original_units)):
        offset = 0.0 if index else centre[-1]
        summary = normal_mixture_summary(
            weight, mean @ row + offset, np.sqrt(covariance @ row @ row)
        )
        yield {name: sites[name] for name in (*SERIES_KEYS, "n")} | summary | {
            "term": [term] * len(sites),
            "population_mean": np.full(len(sites), weight @ mu @ row + offset),
            "between_site_sd": np.full(len(sites), weight @ np.sqrt(tau**2 @ row**2)),
            "pooling": shrinkage[..., index, index] @ weight,
        }


def hierarchical_regression(
    df: DataFrame,
    features: FeatureSet = WIND_ONLY,
    terms: Sequence[str] = WIND_TERMS,
    label: str = "target",
) -> DataFrame:
    """Return the posterior mean, standard deviation and 95% credible interval per pollutant, site and ``term``.

    Every site gets an estimate, even from a single row. ``population_mean`` and ``between_site_sd`` are
    pollutant-level estimates. ``pooling`` is the shrinkage factor, from 0 (no pooling) to 1 (complete
    pooling); for the intercept it is evaluated at the pollutant's mean feature values.
    """
    if len(terms) != len(features.names) + 1 or len(terms) > 4:
        raise ValueError(
            "terms must name the intercept and the slope of each of at most three features"
        )
    n_partitions = get_cpu_bound_partition_count(df.sparkSession)
    n_shards = min(n_partitions, _MAX_SHARDS)
    shard_keys = ["pollutant", "_share"]
    sites_df = _summarise_sites(df, features, label).selectExpr(
        "*", f"pmod(xxhash64(site_code), {n_shards}) AS _share"
    )
    evidence_schema, evidence_arrow_schema = build_output_schemas(
        sites_df,
        ["pollutant"],
        _array_columns_ddl([*_INITIAL_GRID, *_EVIDENCE_COLUMNS]),
    )
    result_ddl = f"{POSTERIOR_COLUMNS}, population_mean double, between_site_sd double, pooling double"
    result_schema, result_arrow_schema = build_output_schemas(
        sites_df, SERIES_KEYS, result_ddl
    )

    def sum_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, shard_keys):
            totals = [0.0] * len(_EVIDENCE_COLUMNS)
            for batch in _split_batches(shard):
                totals = list(map(np.add, totals, _log_evidence_terms(batch)))
            yield pa.RecordBatch.from_pylist(
                [batch[:1].to_pylist()[0] | dict(zip(_EVIDENCE_COLUMNS, totals))],
                evidence_arrow_schema,
            )

    def compute_posteriors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, shard_keys):
            # The population row has a null site_code, so it sorts before the site rows.
            first_batch = next(shard)
            for batch in _split_batches(chain([first_batch[1:]], shard)):
                for columns in _site_posteriors(batch, first_batch[:1], terms):
                    yield pa.RecordBatch.from_pydict(columns, result_arrow_schema)

    def partition_by_shard(input_df: DataFrame) -> DataFrame:
        return input_df.repartition(n_partitions, *shard_keys).sortWithinPartitions(
            *shard_keys, "site_code"
        )

    grid_bound_exprs = (
        f"array_repeat({literal(bound)}, {len(terms)}) AS {name}"
        for name, bound in _INITIAL_GRID.items()
    )
    unresolved_df = sites_df.selectExpr("*", *grid_bound_exprs)
    resolved_dfs = []
    for refinement in range(_MAX_REFINEMENTS + 1):
        evidence_df = partition_by_shard(unresolved_df).mapInArrow(
            sum_evidence, evidence_schema
        )
        population_ddl = f"{_array_columns_ddl([*_POPULATION_COLUMNS, *_INITIAL_GRID])}, is_resolved boolean"
        populations_df = materialize(
            map_groups(
                evidence_df, ["pollutant"], _population_posterior, population_ddl
            )
        )
        resolved_dfs.append(
            populations_df.filter(
                f"is_resolved OR {refinement} = {_MAX_REFINEMENTS}"
            ).select("pollutant", *_POPULATION_COLUMNS)
        )
        grids_df = populations_df.filter("NOT is_resolved").select(
            "pollutant", *_INITIAL_GRID
        )
        if not (n_grids := grids_df.count()):
            break
        unresolved_df = sites_df.join(
            broadcast_if_small(grids_df, n_grids), "pollutant"
        )
    replicated_populations_df = reduce(DataFrame.union, resolved_dfs).selectExpr(
        "*", f"explode(sequence(0L, {n_shards - 1})) AS _share"
    )
    return partition_by_shard(
        sites_df.unionByName(replicated_populations_df, allowMissingColumns=True)
    ).mapInArrow(compute_posteriors, result_schema)
