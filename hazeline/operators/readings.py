"""Key parsing, validation and hourly aggregation of raw instrument readings."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeline.functions.clock import WEEK, parse_local_ts
from hazeline.functions.sql import all_not_null, exprs, literal, stack, with_columns
from hazeline.functions.text import site_code
from hazeline.functions.weeks import N_FOLDED, fold_periods, gather_hours
from hazeline.sources.workspace import broadcast_if_small
from hazeline.vocabulary import SITE_HOUR_KEYS

OK = "ok"
IS_OK = f"outcome = {literal(OK)}"

_HAS_VALUE = "sample_measurement IS NOT NULL AND NOT isnan(sample_measurement)"
_WHOLE_HOURS = [f"{hour:02}:00" for hour in range(24)]
_DAYS_OF_EVERY_MONTH = [b"%02d" % day for day in range(1, 29)]


def add_site_code(df: DataFrame) -> DataFrame:
    """Add ``site_code`` from ``state_name``, ``county_name`` and ``site_num``."""
    return df.selectExpr("*", f"{site_code()} AS site_code")


def add_local_ts(df: DataFrame) -> DataFrame:
    """Add ``local_ts`` from ``date_local`` and ``time_local``; null where they are malformed."""
    return df.selectExpr("*", f"{parse_local_ts()} AS local_ts")


def add_site_hour_key(df: DataFrame) -> DataFrame:
    """Add both ``site_code`` and ``local_ts``.

    A single-row generator produces them to block predicate pushdown from filters and joins; as plain columns
    they would be re-parsed for every predicate that references them.
    """
    return df.selectExpr(
        "*", stack(("site_code", "local_ts"), [(site_code(), parse_local_ts())])
    )


def classify_readings(raw: DataFrame) -> DataFrame:
    """Add the site-hour key and ``outcome``: the first validation check a reading fails, or ``ok``."""
    midnight = parse_local_ts(time="'00:00'")
    outcome = f"""CASE
        WHEN site_code IS NULL THEN 'no_site'
        WHEN local_ts IS NULL THEN IF({midnight} IS NULL, 'bad_date', 'bad_time')
        WHEN parameter_name IS NULL THEN 'no_parameter'
        WHEN {_HAS_VALUE} THEN {literal(OK)}
        ELSE 'no_value'
    END"""
    return add_site_hour_key(raw).selectExpr("*", f"{outcome} AS outcome")


def filter_valid_measurements(raw: DataFrame) -> DataFrame:
    """Keep readings that have a parameter and a value."""
    return raw.filter(f"parameter_name IS NOT NULL AND {_HAS_VALUE}")


def filter_valid_site_hours(raw: DataFrame) -> DataFrame:
    """Add the site-hour key and keep rows that have a site and a valid timestamp."""
    return add_site_hour_key(raw).filter(all_not_null(SITE_HOUR_KEYS))


def filter_usable_readings(raw: DataFrame) -> DataFrame:
    """Keep readings whose outcome is ``ok`` and add their site-hour key."""
    return filter_valid_site_hours(filter_valid_measurements(raw))


def pack_by_day(raw: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate on-the-hour readings into one ``00:00`` row per site and day, counted in ``n_readings``.

    Bit ``h`` of ``mask`` marks a reading ``h`` hours after the row's ``time_local``; other times get separate rows.
    Grouping uses the raw fields, so sites and dates are later parsed once per day instead of once per reading.
    """
    whole_hours = ", ".join(map(literal, _WHOLE_HOURS))
    keys = (
        "state_name",
        "county_name",
        "site_num",
        "date_local",
        "IF(_hour >= 0, '00:00', time_local) AS time_local",
    )
    return (
        raw.selectExpr(
            "*", f"int(array_position(array({whole_hours}), time_local)) - 1 AS _hour"
        )
        .groupBy(*exprs(*by, *keys))
        .agg(
            *exprs(
                "bit_or(shiftleft(1, greatest(_hour, 0))) AS mask",
                "count(*) AS n_readings",
            )
        )
    )


def _truncate_to_month(raw: pa.Table) -> tuple[pa.Table, pa.ChunkedArray]:
    """Truncate days 1-28 to the 1st and whole hours to midnight; neither affects whether the string is valid."""
    dates = raw["date_local"].combine_chunks().dictionary_encode()
    times = raw["time_local"].combine_chunks()
    unique_dates = dates.dictionary
    day = pc.index_in(
        pc.binary_slice(unique_dates.cast(pa.binary()), 8, 11),
        pa.array(_DAYS_OF_EVERY_MONTH),
    )
    hour = pc.index_in(times, pa.array(_WHOLE_HOURS))
    truncated_dates = pc.if_else(
        day.is_valid(), pc.binary_replace_slice(unique_dates, 8, 10, "01"), unique_dates
    )
    keys = {
        "date_local": truncated_dates.take(dates.indices),
        "time_local": pc.if_else(hour.is_valid(), _WHOLE_HOURS[0], times),
        "_has_value": pc.invert(pc.is_nan(raw["sample_measurement"])),
    }
    offset_hours = (
        24 * day.take(dates.indices).fill_null(0).to_numpy()
        + hour.fill_null(0).to_numpy()
    )
    offsets = pa.chunked_array(
        [offset_hours * np.timedelta64(1, "h").astype("timedelta64[us]")]
    )
    return pa.table(dict(zip(raw.column_names, raw.columns)) | keys), offsets


def classify_packed_readings(
    raw: DataFrame, by: Sequence[str] = (), packed: bool = False
) -> DataFrame:
    """Apply :func:`classify_readings` to arrays of up to four weeks of readings, in the :func:`fold_weeks` layout.

    Grouping uses the raw fields, so sites and times are parsed once per grouped row instead of once per reading.
    ``packed`` rows are much smaller; they can be counted and pivoted, but not exploded back into readings.
    """
    fields = (
        "state_name",
        "county_name",
        "site_num",
        "parameter_name",
        "date_local",
        "time_local",
    )
    raw = raw.select(*by, *fields, "sample_measurement")
    key_schema = raw.selectExpr(*by, *fields, "true AS _has_value").schema
    grouped = fold_periods(
        raw, key_schema, ["sample_measurement"], _truncate_to_month, packed
    )
    grouped = with_columns(
        grouped,
        _values="sample_measurement",
        sample_measurement="IF(_has_value, 0D, NULL)",
    )
    period_columns = (
        "local_ts AS _start",
        "_values AS sample_measurement",
        "_offset",
        N_FOLDED,
    )
    return classify_readings(grouped).selectExpr(
        *by, "site_code", "parameter_name", "outcome", *period_columns
    )


def count_outcomes(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count readings as ``n_readings`` per group and :func:`classify_readings` outcome."""
    daily = pack_by_day(
        raw,
        [*by, "parameter_name", f"IF({_HAS_VALUE}, 0D, NULL) AS sample_measurement"],
    )
    return (
        classify_readings(daily)
        .groupBy(*by, "outcome")
        .agg(*exprs("sum(n_readings) AS n_readings"))
    )


def filter_allowed_sites(
    df: DataFrame, sites: DataFrame, n_sites: int | None = None
) -> DataFrame:
    """Keep rows whose ``site_code`` exactly matches an allowlist entry; pass ``n_sites`` to skip counting the list."""
    return df.join(
        broadcast_if_small(sites.select("site_code"), n_sites), "site_code", "left_semi"
    )


def average_instruments(
    readings: DataFrame,
    by: Sequence[str] = ("dataset", "site_code", "local_ts", "parameter_name"),
    max_rows: int | None = None,
) -> DataFrame:
    """Compute the arithmetic mean ``value``, min, max and counts of the usable readings in each group.

    Readings are weighted equally, and wind directions are not treated as angles: 350 and 10 average to 180.
    Pass ``max_rows``, an upper bound on the number of readings, to skip the counting pass.

    A distinct count of instruments would shuffle all rows twice. Instrument numbers are small, so they are
    tracked in a bitmask within the same aggregation; only numbers outside 0 to 127 are deduplicated separately.
    """
    measurements = readings.selectExpr(*by, "poc", "sample_measurement", "0 AS unusual")
    out_of_range_pocs = (
        readings.filter("poc < 0 OR poc > 127")
        .select(*by, "poc")
        .distinct()
        .selectExpr("*", "NULL", "1")
    )
    bit_counts = (
        f"bit_count(bit_or(IF(shiftright(poc, 6) = {word}, shiftleft(1L, poc), 0)))"
        for word in (0, 1)
    )
    rows = measurements.union(out_of_range_pocs)
    keys = list(by)
    if "local_ts" in by:
        keys.append("_week")
        rows = rows.selectExpr("*", f"{WEEK} AS _week")
        rows = gather_hours(
            rows, [name for name in keys if name != "local_ts"], max_rows
        )
    agg_exprs = exprs(
        "avg(sample_measurement) AS value",
        "count(sample_measurement) AS n_readings",
        f"sum(unusual) + {' + '.join(bit_counts)} AS n_instruments",
        "min(sample_measurement) AS min_value",
        "max(sample_measurement) AS max_value",
    )
    return rows.groupBy(*keys).agg(*agg_exprs).drop("_week")
