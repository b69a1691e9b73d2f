"""Weather data cleaning rules and row retention reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.functions import units
from hazeline.functions.clock import MONTH, YEAR
from hazeline.functions.sql import all_not_null, exprs, literal, stack, with_columns
from hazeline.vocabulary import MAX_WIND_KNOTS, MIN_PRESSURE_MBAR, WEATHER

Bounds = Mapping[str, tuple[float | None, float | None]]

PLAUSIBLE_WEATHER: Bounds = {
    "pressure": (MIN_PRESSURE_MBAR, None),
    "wind_speed": (None, MAX_WIND_KNOTS),
}

_IN_PERIOD = f"site_code = _bad_site AND {YEAR} = bad_year AND {MONTH} = bad_month"


def _within_bounds(column: str, low: float | None, high: float | None) -> str:
    conditions = [
        f"{column} {op} {literal(bound)}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    return " AND ".join(conditions) or "true"


def _periods(excluded_months: DataFrame) -> DataFrame:
    return excluded_months.selectExpr(
        "site_code AS _bad_site", "bad_year", "bad_month"
    ).distinct()


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(all_not_null(df.columns if columns is None else columns))


def range_filter(df: DataFrame, bounds: Bounds = PLAUSIBLE_WEATHER) -> DataFrame:
    """Keep rows within each column's inclusive ``(low, high)`` bounds; ``None`` means unbounded on that side."""
    return df.filter(
        " AND ".join(
            _within_bounds(column, *limits) for column, limits in bounds.items()
        )
        or "true"
    )


def exclude_periods(df: DataFrame, excluded_months: DataFrame) -> DataFrame:
    """Drop rows in the excluded site-months; duplicate or incomplete exclusions have no effect."""
    return df.join(_periods(excluded_months), expr(_IN_PERIOD), "left_anti")


def clean_weather(weather: DataFrame, excluded_months: DataFrame) -> DataFrame:
    """Drop incomplete rows, out-of-range rows and excluded months from a weather panel in raw units.

    Dew point is rarely measured, so that column is dropped before the null check.
    """
    complete_df = drop_incomplete(weather.drop("dew_point"), WEATHER)
    return range_filter(exclude_periods(complete_df, excluded_months))


def convert_units(weather: DataFrame, legacy_wind: bool = False) -> DataFrame:
    """Convert knots, Fahrenheit and millibars to SI units; ``legacy_wind`` uses the wind scale of older datasets."""
    convert_wind = units.legacy_wind_scale if legacy_wind else units.metres_per_second
    return with_columns(
        weather,
        wind_speed=convert_wind("wind_speed"),
        temperature=units.celsius("temperature"),
        pressure=units.pascals("pressure"),
    )


def retention_report(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows and sites remaining after each successive rule, in a single scan; step 0 is the input."""
    names = ["input", *rules]
    conditions = ["true", *(f"({condition})" for condition in rules.values())]
    steps = range(len(names))
    site_counts = df.groupBy("site_code").agg(
        *exprs(
            *(
                f"count_if({' AND '.join(conditions[: step + 1])}) AS left_{step}"
                for step in steps
            )
        )
    )
    totals = site_counts.selectExpr(
        *(f"coalesce(sum(left_{step}), 0) AS rows_{step}" for step in steps),
        *(f"count_if(left_{step} > 0) AS sites_{step}" for step in steps),
    )
    report_rows = (
        (
            str(step),
            literal(names[step]),
            f"rows_{step}",
            f"sites_{step}",
            f"rows_{max(step - 1, 0)} - rows_{step}",
            f"try_divide(rows_{step}, rows_0)",
        )
        for step in steps
    )
    return totals.selectExpr(
        stack(
            ("step", "rule", "n_rows", "n_sites", "n_dropped", "share_kept"),
            report_rows,
        )
    )


def weather_retention(weather: DataFrame, excluded_months: DataFrame) -> DataFrame:
    """Build the :func:`retention_report` for the rules applied by :func:`clean_weather`."""
    rules = {
        "complete": all_not_null(WEATHER),
        "excluded_months": "_bad_site IS NULL",
        "pressure": _within_bounds("pressure", *PLAUSIBLE_WEATHER["pressure"]),
        "wind": _within_bounds("wind_speed", *PLAUSIBLE_WEATHER["wind_speed"]),
    }
    return retention_report(
        weather.join(_periods(excluded_months), expr(_IN_PERIOD), "left"), rules
    )


def merge_exclusions(provided: DataFrame, detected: DataFrame) -> DataFrame:
    """Union two exclusion lists and deduplicate by site-month, preferring the remark from ``provided``."""
    keys = ("site_code", "bad_year", "bad_month")
    entries = provided.selectExpr(*keys, "remark", "0 AS origin").union(
        detected.selectExpr(*keys, "remark", "1 AS origin")
    )
    remark_expr = "min(struct(origin, remark IS NULL, remark)).remark AS remark"
    return drop_incomplete(entries, keys).groupBy(*keys).agg(expr(remark_expr))
