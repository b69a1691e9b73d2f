"""Data quality jobs that profile the merged weather before cleaning: nulls, outliers and faulty sensors."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.clock import DATE
from hazeline.functions.sql import explode_with_rollup, literal
from hazeline.functions.units import celsius
from hazeline.operators import jumps, profiling
from hazeline.operators.cleaning import merge_exclusions, weather_retention
from hazeline.operators.correlation import approximate_correlations
from hazeline.operators.ranking import distinct_rows
from hazeline.sources.inputs import load
from hazeline.sources.tables import write_table
from hazeline.sources.workspace import resolve_output_dir
from hazeline.vocabulary import (
    MAX_WIND_KNOTS,
    MIN_PRESSURE_MBAR,
    RAW_WEATHER_COLUMNS,
    SITE_HOUR_KEYS,
    WEATHER,
)

# Thresholds in raw units. In each pair, the first flags readings for review; readings beyond the second are dropped.
EXTREME_THRESHOLDS = {
    "high_wind": ("wind_speed", ">", 36.008),
    "absurd_wind": ("wind_speed", ">", MAX_WIND_KNOTS),
    "low_pressure": ("pressure", "<", 800),
    "absurd_pressure": ("pressure", "<", MIN_PRESSURE_MBAR),
    "cold": ("temperature", "<", -31),
}

# Sentinel in the hour column for the rollup over all hours of the day.
_ALL_HOURS = -1


def missing_value_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weather column's null count, affected sites and years, and retention if nulls are dropped."""
    return profiling.null_profile(
        load(spark, data_dir, "weather_hours"), RAW_WEATHER_COLUMNS, any_of=WEATHER
    )


def missing_wind_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null wind speeds by site and year, including how many of those rows still have a wind direction."""
    weather_df = load(spark, data_dir, "weather_hours")
    return profiling.missing_breakdown(
        weather_df, "wind_speed", {"n_direction_only": "wind_dir IS NOT NULL"}
    )


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather rows and sites retained after each successive cleaning rule."""
    return weather_retention(
        load(spark, data_dir, "weather_hours"), load(spark, data_dir, "excluded_months")
    )


def describe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics per weather column for all, high-wind and low-pressure hours."""
    extreme_scope_exprs = (
        f"IF({column} {op} {literal(threshold)}, {literal(scope)}, NULL)"
        for scope, (column, op, threshold) in EXTREME_THRESHOLDS.items()
        if scope in ("high_wind", "low_pressure")
    )
    scope_expr = f"explode(array('all', {', '.join(extreme_scope_exprs)})) AS scope"
    scoped_df = load(spark, data_dir, "weather_hours").selectExpr("*", scope_expr)
    return profiling.describe(
        scoped_df.filter("scope IS NOT NULL"), RAW_WEATHER_COLUMNS, ["scope"]
    )


def extreme_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extreme wind, pressure and temperature in total and by site, year and month, to locate faults."""
    return profiling.exceedance_profile(
        load(spark, data_dir, "weather_hours"), EXTREME_THRESHOLDS
    )


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings that differ from their site's previous temperature by more than 5 degrees Celsius."""
    return jumps.detect_jumps(load(spark, data_dir, "weather_hours")).selectExpr(
        *SITE_HOUR_KEYS,
        "previous_ts",
        f"{celsius('temperature')} AS temperature_c",
        f"{celsius('previous_temperature')} AS previous_c",
        "jump_c",
        "severe",
    )


def jump_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count temperature jumps per site and hour of day (-1 for all); rises clustered at one hour suggest sunrise."""
    jumps_df = jumps.detect_jumps(load(spark, data_dir, "weather_hours"))
    by_hour_df = jumps_df.selectExpr(
        "*", f"{explode_with_rollup('hour(local_ts)', _ALL_HOURS)} AS hour"
    )
    return jumps.jump_summary(by_hour_df, ["site_code", "hour"])


def severe_jump_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest severe temperature jump per site and date, for validation against weather records."""
    severe_df = (
        temperature_jumps(spark, data_dir)
        .filter("severe")
        .selectExpr("*", f"{DATE} AS local_date")
    )
    max_jump_df = distinct_rows(
        severe_df, ["site_code", "local_date"], "jump_c DESC, local_ts"
    )
    return max_jump_df.select(
        "site_code", "local_date", "local_ts", "previous_c", "temperature_c", "jump_c"
    )


def faulty_month_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the site-months with temperature jumps above 20 degrees Celsius and flag those already excluded.

    Writes ``excluded_months.parquet``, a drop-in replacement for the input list with the detected months merged in.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    exclusions_df = load(spark, data_dir, "excluded_months")
    faulty_months_df = jumps.faulty_months(
        jumps.temperature_changes(load(spark, data_dir, "weather_hours"))
    )
    lookup_df = exclusions_df.selectExpr(
        "site_code", "bad_year AS year", "bad_month AS month", "true AS _listed"
    ).distinct()
    review_df = faulty_months_df.join(
        lookup_df, ["site_code", "year", "month"], "left"
    ).selectExpr(*faulty_months_df.columns, "_listed IS NOT NULL AS already_excluded")
    review_df = write_table(review_df, f"{out_dir}/reports/faulty_months")
    detected_df = review_df.selectExpr(
        "site_code",
        "year AS bad_year",
        "month AS bad_month",
        "'severe temperature jump' AS remark",
    )
    write_table(
        merge_exclusions(exclusions_df, detected_df),
        f"{out_dir}/excluded_months.parquet",
    )
    return review_df


def approx_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null-tolerant correlations of the raw weather columns: exact Pearson and Spearman to within 0.01."""
    return approximate_correlations(
        load(spark, data_dir, "weather_hours"), RAW_WEATHER_COLUMNS
    )
