"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.sql import with_columns
from hazeline.vocabulary import RAW_WEATHER_COLUMNS

_WEATHER_SCHEMA = "wind_dir double, wind_speed double, temperature double, pressure double, rel_hum double"

SCHEMAS = {
    "readings": (
        "dataset string, file_year int, state_name string, county_name string, site_num double, "
        "parameter_name string, poc int, date_local string, time_local string, sample_measurement double, "
        "units_of_measure string, qualifier string, method_name string, date_of_last_change string"
    ),
    "archives": "file_path string, landed_at timestamp_ntz, zip_bytes binary",
    "index_pages": "snapshot_id bigint, url string, fetched_at timestamp_ntz, html string",
    "folder_files": "file_path string, folder string, size_bytes bigint",
    "allowed_sites": "site_code string",
    "excluded_months": "site_code string, bad_year int, bad_month int, remark string",
    "weather_hours": f"site_code string, local_ts timestamp_ntz, {_WEATHER_SCHEMA}, dew_point double",
    "pollutant_hours": (
        "pollutant string, site_code string, local_ts timestamp_ntz, parameter_name string, concentration double"
    ),
    "model_hours": f"pollutant string, site_code string, local_ts timestamp_ntz, {_WEATHER_SCHEMA}, target double",
    "forecasts": (
        "model string, pollutant string, site_code string, local_ts timestamp_ntz, split string, y_pred double"
    ),
}

# Columns in which NaN means "missing". Raw readings keep their NaNs so that quarantined records stay unchanged.
_NAN_AS_NULL_COLUMNS = {
    "weather_hours": RAW_WEATHER_COLUMNS,
    "pollutant_hours": ("concentration",),
    "forecasts": ("y_pred",),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which is a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def nan_to_null(df: DataFrame, table_name: str) -> DataFrame:
    """Replace NaN with null where it denotes a missing value in a batch or streaming input table."""
    columns = [
        column
        for column in _NAN_AS_NULL_COLUMNS.get(table_name, ())
        if column in df.columns
    ]
    return (
        with_columns(df, **{column: f"nanvl({column}, NULL)" for column in columns})
        if columns
        else df
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its schema from :data:`SCHEMAS`."""
    return nan_to_null(
        spark.read.schema(SCHEMAS[table_name]).parquet(
            table_path(data_dir, table_name)
        ),
        table_name,
    )
