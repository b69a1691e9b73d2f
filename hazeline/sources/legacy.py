"""Readers for panels and datasets stored with the legacy column names and wind speed scale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.sql import literal, with_columns
from hazeline.functions.units import metres_per_second
from hazeline.vocabulary import SERIES_HOUR_KEYS, WEATHER, WEATHER_PARAMETERS

# Maps legacy panel column names to their current names.
_LEGACY_COLUMN_NAMES = {
    "SiteCode": "site_code",
    "LocalDate": "local_ts",
    "WindDir": "wind_dir",
    "WindSpeed": "wind_speed",
    "Temperature": "temperature",
    "Pressure": "pressure",
    "RelHum": "rel_hum",
    "Dew Point": "dew_point",
}


def normalize_column_names(
    panel_df: DataFrame, drop: Sequence[str] = ("dew_point",)
) -> DataFrame:
    """Rename columns from legacy or full parameter names to their short names, then remove those in ``drop``."""
    parameter_to_column = {
        parameter: column for column, parameter in WEATHER_PARAMETERS.items()
    }
    return panel_df.withColumnsRenamed(_LEGACY_COLUMN_NAMES | parameter_to_column).drop(
        *drop
    )


def read_legacy_dataset(
    spark: SparkSession, path: str, pollutant: str, target: str | None = None
) -> DataFrame:
    """Read one pollutant's legacy dataset as hourly modelling data; ``target`` defaults to the last column.

    Legacy wind speeds were divided by the knot conversion factor instead of multiplied, so it is applied twice.
    Timestamps stored as UTC instants are read as wall-clock times, regardless of the session time zone.
    Nanosecond timestamps require ``spark.sql.legacy.parquet.nanosAsLong``.
    """
    legacy_df = spark.read.parquet(path)
    hourly_df = normalize_column_names(
        legacy_df.withColumnRenamed(target or legacy_df.columns[-1], "target")
    )
    wall_clock_exprs = {
        "timestamp": "TIMESTAMP_NTZ '1970-01-01' + CAST(unix_seconds(local_ts) AS INTERVAL SECOND)",
        "bigint": "TIMESTAMP_NTZ '1970-01-01' + CAST(local_ts DIV 1000000000 AS INTERVAL SECOND)",
    }
    converted_df = with_columns(
        hourly_df,
        pollutant=literal(pollutant),
        local_ts=wall_clock_exprs.get(dict(hourly_df.dtypes)["local_ts"], "local_ts"),
        wind_speed=metres_per_second(metres_per_second("wind_speed")),
    )
    return converted_df.select(*SERIES_HOUR_KEYS, *WEATHER, "target")
