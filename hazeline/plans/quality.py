"""Jobs that validate and profile the raw readings and select the sites eligible for modelling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazeline.functions.clock import YEAR
from hazeline.functions.sql import explode_with_rollup, exprs, literal
from hazeline.functions.text import site_code
from hazeline.operators import coverage, profiling, readings
from hazeline.operators.readings import IS_OK, classify_readings, filter_usable_readings
from hazeline.session import run_concurrently
from hazeline.sources.inputs import SCHEMAS, load
from hazeline.sources.tables import write_table
from hazeline.sources.workspace import resolve_output_dir
from hazeline.vocabulary import ALL, COVERAGE_HOURS, MIN_YEARS, SERIES_KEYS

_YEARLY_FILE_KEYS = ("dataset", "file_year")
_TABLES_WITH_SITES = [name for name, schema in SCHEMAS.items() if "site_code" in schema]
_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# These sketch sizes give a 0.02% rank error for quantiles and a 0.8% standard error for distinct counts.
_QUANTILE_ACCURACY = 5_000
_DISTINCT_SKETCH_BITS = 14


def validate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every raw record and count the outcomes per yearly file.

    Records are classified once and written to ``validated_readings``, partitioned by outcome. ``ok`` records have a
    parsed site code and timestamp; all others are quarantined there with their raw fields preserved in ``original``.
    """
    raw_df = load(spark, data_dir, "readings")
    parsed_cols = (
        "site_code",
        "local_ts",
        "parameter_name",
        "poc",
        "sample_measurement",
        "units_of_measure",
    )
    original_expr = (
        f"IF({IS_OK}, NULL, struct({', '.join(raw_df.columns)})) AS original"
    )
    classified_df = classify_readings(raw_df).selectExpr(
        *_YEARLY_FILE_KEYS, *parsed_cols, original_expr, "outcome"
    )
    stored_df = write_table(
        classified_df,
        f"{resolve_output_dir(spark, out_dir)}/validated_readings",
        ["outcome"],
    )
    return profiling.value_counts(stored_df, "outcome", _YEARLY_FILE_KEYS).drop("place")


def allowed_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable readings and distinct sites, years and parameters per dataset after applying the allow-list."""
    daily_df = readings.pack_by_day(
        readings.filter_valid_measurements(load(spark, data_dir, "readings")),
        ["dataset", "parameter_name"],
    )
    allowed_df = readings.filter_allowed_sites(
        readings.filter_valid_site_hours(daily_df),
        load(spark, data_dir, "allowed_sites"),
    )
    distinct_exprs = {
        "n_sites": "site_code",
        "n_years": YEAR,
        "n_parameters": "parameter_name",
    }
    return profiling.distinct_counts(
        allowed_df, distinct_exprs, ["dataset"], weight="n_readings"
    )


def validate_site_codes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the site code format in every table so that join keys match; ``strict`` raises on malformed codes."""
    return profiling.validate_site_codes(
        {name: load(spark, data_dir, name) for name in _TABLES_WITH_SITES}, strict
    )


def parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by yearly file, site and parameter, with file-level totals, to trace gaps to their source."""
    counts_df = (
        load(spark, data_dir, "readings")
        .groupBy(
            *_YEARLY_FILE_KEYS,
            "state_name",
            "county_name",
            "site_num",
            "parameter_name",
        )
        .agg(expr("count(*) AS n"))
        .selectExpr("*", f"{explode_with_rollup(site_code(), ALL)} AS site_code")
        .filter("site_code IS NOT NULL")
    )
    return profiling.value_counts(
        counts_df, "parameter_name", [*_YEARLY_FILE_KEYS, "site_code"], weight="n"
    )


def average_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average readings across instruments per site, hour and parameter, and report their range."""
    raw_df = load(spark, data_dir, "readings")
    return readings.average_instruments(
        filter_usable_readings(raw_df), max_rows=raw_df.count()
    )


def site_year_coverage(
    spark: SparkSession, data_dir: str, more_than: int = COVERAGE_HOURS
) -> DataFrame:
    """Report whether each site-year passes the coverage threshold, its longest gap, and whether the site is allowed."""
    site_years_df = coverage.site_year_coverage(
        load(spark, data_dir, "readings"), more_than
    )
    allowed_sites_df = load(spark, data_dir, "allowed_sites").selectExpr(
        "site_code", "true AS _listed"
    )
    flagged_df = site_years_df.join(allowed_sites_df, "site_code", "left")
    return flagged_df.selectExpr(
        *site_years_df.columns, "_listed IS NOT NULL AS allowed"
    )


def select_eligible_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    more_than: int = COVERAGE_HOURS,
    min_years: int = MIN_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Flag sites with at least ``min_years`` covered years in every weather dataset and in at least one pollutant.

    Writes the eligible sites to ``allowed_sites.parquet`` for use by ingest, and the site code validation report to
    ``reports/site_code_check``. With ``strict``, a malformed code fails the job before the allow-list is written.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    site_years_df = coverage.covered_site_years(
        load(spark, data_dir, "readings"), more_than
    )
    sites_df = write_table(
        coverage.eligible_sites(site_years_df, min_years=min_years),
        f"{out_dir}/reports/site_eligibility",
    )
    validation_df = profiling.validate_site_codes({"readings": sites_df}, strict)
    run_concurrently(
        spark,
        [
            partial(write_table, validation_df, f"{out_dir}/reports/site_code_check"),
            partial(
                write_table,
                sites_df.filter("eligible").select("site_code"),
                f"{out_dir}/allowed_sites.parquet",
            ),
        ],
    )
    return sites_df


def pollutant_site_overlap(
    spark: SparkSession, data_dir: str, min_years: int = MIN_YEARS
) -> DataFrame:
    """Count sites with at least ``min_years`` years of both pollutant and weather data, per pollutant and overall."""
    weather_sites_df = coverage.sites_with_min_years(
        load(spark, data_dir, "weather_hours"), min_years
    )
    sites_df = (
        coverage.years_per_site(load(spark, data_dir, "pollutant_hours"), SERIES_KEYS)
        .withColumn("pollutant", expr(explode_with_rollup("pollutant", ALL)))
        .groupBy(*SERIES_KEYS)
        .agg(expr(f"max(n_years) >= {min_years} AS is_long"))
        .join(
            weather_sites_df.selectExpr("site_code", "true AS has_weather"),
            "site_code",
            "left",
        )
    )
    # Add a placeholder row with a null site code so the total is reported even when there is no pollutant data.
    placeholder_df = spark.range(1).selectExpr(f"{literal(ALL)} AS pollutant")
    return (
        sites_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("pollutant")
        .agg(
            *exprs(
                "count(site_code) AS n_sites",
                "count_if(is_long) AS n_long",
                "count_if(is_long AND has_weather) AS n_with_weather",
            )
        )
    )


def long_running_sites(
    spark: SparkSession, data_dir: str, min_years: int = MIN_YEARS
) -> DataFrame:
    """Return sites with at least ``min_years`` years of weather and pollutant data, and their qualifying pollutants."""
    series_df = coverage.sites_with_min_years(
        load(spark, data_dir, "pollutant_hours"), min_years, SERIES_KEYS
    )
    weather_sites_df = coverage.sites_with_min_years(
        load(spark, data_dir, "weather_hours"), min_years
    )
    eligible_df = series_df.join(
        coverage.common_sites(series_df, weather_sites_df), "site_code", "left_semi"
    )
    return eligible_df.groupBy("site_code").agg(
        expr("sort_array(collect_list(pollutant)) AS pollutants")
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles of raw values per yearly file and parameter in one pass."""
    probabilities = ", ".join(map(literal, _PERCENTILES.values()))
    return (
        readings.filter_valid_measurements(load(spark, data_dir, "readings"))
        .groupBy(*_YEARLY_FILE_KEYS, "parameter_name")
        .agg(
            *exprs(
                "count(*) AS n",
                "min(sample_measurement) AS min_value",
                "max(sample_measurement) AS max_value",
                f"percentile_approx(sample_measurement, array({probabilities}), {_QUANTILE_ACCURACY}) AS _found",
            )
        )
        .selectExpr(
            "* EXCEPT (_found)",
            *(f"_found[{index}] AS {name}" for index, name in enumerate(_PERCENTILES)),
        )
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site and site-hour counts per dataset and year, per dataset (year 0) and overall (``*``).

    Readings are aggregated into HyperLogLog sketches once; the rollup merges those sketches to avoid a second scan.
    """
    key_exprs = {
        "sites": "xxhash64(site_code)",
        "site_hours": "xxhash64(site_code, local_ts)",
    }
    sketch_exprs = (
        f"hll_sketch_agg({key}, {_DISTINCT_SKETCH_BITS}) AS {name}"
        for name, key in key_exprs.items()
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}"
        for name in key_exprs
    )
    return (
        filter_usable_readings(load(spark, data_dir, "readings"))
        .groupBy("dataset", expr(f"{YEAR} AS year"))
        .agg(*exprs("count(*) AS n_readings", *sketch_exprs))
        .rollup("dataset", "year")
        .agg(*exprs("sum(n_readings) AS n_readings", *estimate_exprs))
        .fillna({"dataset": ALL, "year": 0})
    )
