"""Exploratory analysis jobs for ``model_hours``: outliers, daily and seasonal cycles, and weather correlations."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.clock import CALENDAR_PARTS, YEAR, explode_calendar_parts
from hazeline.functions.sql import exprs, literal
from hazeline.operators import outliers, ranking
from hazeline.operators.correlation import (
    compare_correlations,
    pearson_matrix,
    spearman_matrix,
)
from hazeline.operators.distributions import box_stats, density_profile, violin_profile
from hazeline.operators.features import with_calendar_parts, daily_means
from hazeline.operators.quantiles import QUARTILES, exact_quantiles
from hazeline.operators.series import get_max_series_length, slice_series
from hazeline.sources.inputs import load
from hazeline.sources.tables import write_table
from hazeline.sources.workspace import (
    broadcast_if_small,
    materialize,
    resolve_output_dir,
)
from hazeline.vocabulary import ALL, CLIP_SIGMAS, SEED, SERIES_KEYS, WEATHER

_POOLED_KEYS = ("pollutant",)


def calendar_pattern_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics per pollutant and year by hour, weekday and month, excluding extreme outliers.

    Writes the counts of removed rows and of sites per pollutant to ``reports/pooled_clipping``.
    """
    hourly_df = outliers.with_clip_limit(
        load(spark, data_dir, "model_hours"), by=_POOLED_KEYS
    )
    is_inlier = "target < upper_limit"
    clip_report = hourly_df.groupBy(*_POOLED_KEYS).agg(
        *exprs(
            "count(*) AS n_rows",
            f"count(*) - count_if({is_inlier}) AS n_removed",
            "count(DISTINCT site_code) AS n_sites",
        )
    )
    write_table(
        clip_report, f"{resolve_output_dir(spark, out_dir)}/reports/pooled_clipping"
    )
    exploded = hourly_df.filter(is_inlier).selectExpr(
        *_POOLED_KEYS, f"{YEAR} AS year", "target", explode_calendar_parts()
    )
    return box_stats(
        exploded, "target", [*_POOLED_KEYS, "year", "calendar_part", "part_value"]
    )


def target_density_profile(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Compute each pollutant's smoothed density by hour, weekday and month, for violin plots."""
    inliers = outliers.sigma_clip(load(spark, data_dir, "model_hours"), by=_POOLED_KEYS)
    exploded = inliers.selectExpr(*_POOLED_KEYS, "target", explode_calendar_parts())
    return density_profile(
        exploded, "target", [*_POOLED_KEYS, "calendar_part", "part_value"], points
    )


def site_violin_profiles(
    spark: SparkSession, data_dir: str, year: int | None = None, points: int = 100
) -> DataFrame:
    """Compute per-site violin plot statistics by hour, weekday and month: count, quartiles and smoothed density.

    Extreme outliers are detected across all sites and years of a pollutant, before filtering by ``year``.
    """
    inliers = slice_series(
        outliers.sigma_clip(load(spark, data_dir, "model_hours"), by=_POOLED_KEYS),
        year=year,
    )
    exploded = inliers.selectExpr(*SERIES_KEYS, "target", explode_calendar_parts())
    return violin_profile(
        exploded, "target", [*SERIES_KEYS, "calendar_part", "part_value"], points
    )


def site_correlations(
    spark: SparkSession, data_dir: str, by_rank: bool = False
) -> DataFrame:
    """Correlate concentration with each weather column per site, to show where pooled correlations are misleading."""
    inliers = outliers.sigma_clip(load(spark, data_dir, "model_hours"))
    correlations = (spearman_matrix if by_rank else pearson_matrix)(
        inliers, [*WEATHER, "target"], SERIES_KEYS
    )
    return (
        correlations.filter("column_b = 'target'")
        .drop("column_b")
        .withColumnRenamed("column_a", "weather")
    )


def weather_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate weather and concentration per pollutant, flagging pairs where Spearman exceeds Pearson."""
    inliers = outliers.sigma_clip(load(spark, data_dir, "model_hours"), by=_POOLED_KEYS)
    return compare_correlations(inliers, [*WEATHER, "target"], _POOLED_KEYS)


def daily_pooled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of concentration and weather across all sites for each pollutant."""
    return daily_means(
        load(spark, data_dir, "model_hours"), [*WEATHER, "target"], _POOLED_KEYS
    )


def sampled_site_profile(
    spark: SparkSession, data_dir: str, draws: int = 3, seed: int = SEED
) -> DataFrame:
    """Randomly sample sites per pollutant, weighted by size, and compute their quartiles by hour of day."""
    hourly_df = load(spark, data_dir, "model_hours")
    keys = [*SERIES_KEYS, "hour"]
    sampled = materialize(ranking.sample_sites(hourly_df, draws, seed))
    inliers = outliers.sigma_clip(hourly_df, by=_POOLED_KEYS).join(
        broadcast_if_small(sampled), list(SERIES_KEYS), "left_semi"
    )
    quartiles = exact_quantiles(
        with_calendar_parts(inliers, ["hour"]),
        "target",
        keys,
        max_group_rows=get_max_series_length(hourly_df),
    )
    return (
        sampled.selectExpr(
            "*", f"explode(sequence(0, {max(CALENDAR_PARTS['hour'])})) AS hour"
        )
        .join(quartiles, keys, "left")
        .selectExpr(
            "pollutant", "draw", "hour", "site_code", "coalesce(n, 0) AS n", *QUARTILES
        )
    )


def series_ends(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """List the first and last ``n`` readings per pollutant and site, for inspection."""
    head_tail_df = ranking.series_ends(load(spark, data_dir, "model_hours"), n)
    return head_tail_df.select(*SERIES_KEYS, "side", "place", "local_ts", "target")


def outlier_clip_report(
    spark: SparkSession, data_dir: str, sigmas: float = CLIP_SIGMAS
) -> DataFrame:
    """Report retention after sigma clipping (ten sigma by default), per site and pooled per pollutant as site ``*``."""
    hourly_df = load(spark, data_dir, "model_hours")
    pooled = outliers.build_clip_report(
        hourly_df, sigmas=sigmas, by=_POOLED_KEYS
    ).selectExpr("*", f"{literal(ALL)} AS site_code")
    return outliers.build_clip_report(hourly_df, sigmas=sigmas).unionByName(pooled)


def repeated_outlier_clip(
    spark: SparkSession, data_dir: str, sigmas: float = CLIP_SIGMAS
) -> DataFrame:
    """Repeat sigma clipping per series until no rows are removed, so large outliers cannot mask smaller ones."""
    return outliers.build_iterative_clip_report(
        load(spark, data_dir, "model_hours"), sigmas=sigmas
    )
