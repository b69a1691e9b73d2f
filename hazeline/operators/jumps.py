"""Temperature jump detection, used to distinguish sunrise effects from sensor faults."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.functions import units
from hazeline.functions.clock import DATE, MONTH, YEAR
from hazeline.functions.sql import exprs
from hazeline.operators.series import with_previous_row

# Temperature change thresholds, in Fahrenheit, for a jump (5 Celsius) and a severe jump (20 Celsius).
JUMP_FAHRENHEIT = 9
SEVERE_FAHRENHEIT = 36


def temperature_changes(
    weather: DataFrame,
    jump_above: float = JUMP_FAHRENHEIT,
    severe_above: float = SEVERE_FAHRENHEIT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compare each temperature with the site's previous reading, regardless of the time gap.

    Adds ``previous_ts``, ``previous_temperature`` and the previous value of the ``carry`` columns, the signed
    ``change`` in Fahrenheit, its magnitude ``jump_c`` in Celsius, and the flags ``is_jump`` and ``severe``. Rounding
    prevents floating-point error from flagging a change exactly equal to the threshold.
    """
    readings = weather.filter("temperature IS NOT NULL")
    return (
        with_previous_row(readings, ["temperature", *carry], ["site_code"])
        .selectExpr("*", "round(temperature - previous_temperature, 6) AS change")
        .selectExpr(
            "*",
            f"{units.celsius_difference('abs(change)')} AS jump_c",
            f"abs(change) > {jump_above} AS is_jump",
            f"abs(change) > {severe_above} AS severe",
        )
    )


def detect_jumps(
    weather: DataFrame,
    jump_above: float = JUMP_FAHRENHEIT,
    severe_above: float = SEVERE_FAHRENHEIT,
) -> DataFrame:
    """Return the rows that :func:`temperature_changes` flags as jumps."""
    return (
        temperature_changes(weather, jump_above, severe_above)
        .filter("is_jump")
        .drop("is_jump")
    )


def jump_summary(jumps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the jump count, fraction of upward jumps and severe jump count per group."""
    return jumps.groupBy(*by).agg(
        *exprs(
            "count(*) AS n_jumps",
            "count_if(change > 0) / count(*) AS share_rises",
            "count_if(severe) AS n_severe",
        )
    )


def faulty_months(changes: DataFrame) -> DataFrame:
    """Summarise the site-months in which :func:`temperature_changes` flags a severe jump, with the affected dates."""
    return (
        changes.groupBy(*exprs("site_code", f"{YEAR} AS year", f"{MONTH} AS month"))
        .agg(
            *exprs(
                "count(*) AS n_hours",
                "count_if(is_jump) AS n_jumps",
                "count_if(severe) AS n_severe",
                f"sort_array(collect_set({DATE}) FILTER (WHERE severe)) AS severe_dates",
                "max(jump_c) AS max_jump_c",
            )
        )
        .filter("n_severe > 0")
    )
