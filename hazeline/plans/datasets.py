"""Jobs that build and write the weather panel and the modelling datasets."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.clock import YEAR
from hazeline.functions.units import legacy_wind_scale
from hazeline.operators.cleaning import clean_weather, convert_units
from hazeline.operators.coverage import year_runs
from hazeline.operators.panels import attach_target, pivot_parameters
from hazeline.operators.readings import filter_usable_readings
from hazeline.operators.series import slice_series
from hazeline.sources.inputs import load
from hazeline.sources.tables import overwrite_partitions, write_table
from hazeline.sources.workspace import resolve_output_dir
from hazeline.vocabulary import (
    FIRST_YEAR,
    LAST_YEAR,
    SITE_HOUR_KEYS,
    WEATHER_PARAMETERS,
)
from hazeline.workflows.layers import build_weather, write_datasets


def build_weather_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    legacy_wind: bool = False,
) -> DataFrame:
    """Pivot wind, temperature, pressure and humidity readings into one cleaned hourly panel in SI units.

    Writes ``weather`` and ``reports/weather_retention``.
    """
    pivoted = pivot_parameters(
        filter_usable_readings(load(spark, data_dir, "readings")), WEATHER_PARAMETERS
    )
    return build_weather(
        pivoted,
        load(spark, data_dir, "excluded_months"),
        resolve_output_dir(spark, out_dir),
        legacy_wind,
    )


def build_pollutant_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Join each pollutant with cleaned weather, keep each site's longest run of years, and write ``processed``."""
    weather = clean_weather(
        load(spark, data_dir, "weather_hours"), load(spark, data_dir, "excluded_months")
    )
    pollutants = load(spark, data_dir, "pollutant_hours")
    return write_datasets(
        convert_units(weather),
        pollutants,
        resolve_output_dir(spark, out_dir),
        first_year,
        last_year,
    )


def convert_weather_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert weather to SI units and add wind speed on the legacy scale used by older stored datasets."""
    weather = load(spark, data_dir, "weather_hours")
    converted = convert_units(
        weather.selectExpr(
            "*", f"{legacy_wind_scale('wind_speed')} AS wind_speed_legacy"
        )
    )
    return converted.select(
        *SITE_HOUR_KEYS,
        "wind_dir",
        "wind_speed",
        "wind_speed_legacy",
        "temperature",
        "pressure",
        "rel_hum",
    )


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw weather onto pollutant readings by site and hour, keeping unmatched readings."""
    return attach_target(
        load(spark, data_dir, "weather_hours"), load(spark, data_dir, "pollutant_hours")
    )


def longest_year_runs(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """List each series' runs of consecutive years with concentration data, and flag the run to keep."""
    return year_runs(
        load(spark, data_dir, "pollutant_hours").filter("concentration IS NOT NULL"),
        first_year,
        last_year,
    )


def slice_stored_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_year: int = 2016,
    start: str | None = "2016-01-01 00:00",
    end: str | None = "2017-12-31 23:00",
    pollutant: str | None = None,
    site: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Write ``model_hours`` partitioned by pollutant and year, overwrite one year's partitions, and read back a slice.

    Partition pruning limits the read to the partitions that the slice needs.
    """
    hourly_df = load(spark, data_dir, "model_hours")
    path = f"{resolve_output_dir(spark, out_dir)}/model_hours"
    df_with_year = hourly_df.selectExpr("*", f"{YEAR} AS year")
    partition_columns = ["pollutant", "year"]
    write_table(df_with_year, path, partition_columns)
    stored = overwrite_partitions(
        slice_series(df_with_year, year=refresh_year), path, partition_columns
    )
    return slice_series(stored, pollutant, site, year, start, end).select(
        *hourly_df.columns
    )
