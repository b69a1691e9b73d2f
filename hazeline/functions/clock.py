"""SQL expressions for local time. They use no zoned timestamps, so results are independent of the session time zone."""

from collections.abc import Iterable
from itertools import groupby

from hazeline.functions.sql import literal, stack

YEAR = "year(local_ts)"
MONTH = "month(local_ts)"
DATE = "CAST(local_ts AS DATE)"
WEEK = f"unix_date({DATE}) DIV 7"
SECONDS = "CAST(local_ts - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"
SECONDS_PER_DAY = 86_400

# Each part is named after the Spark function that extracts it; Monday is weekday 0.
CALENDAR_PARTS = {"hour": range(24), "month": range(1, 13), "weekday": range(7)}


def parse_local_ts(date: str = "date_local", time: str = "time_local") -> str:
    """Parse a ``yyyy-MM-dd`` or ``yyyy/MM/dd`` date and ``HH:mm`` time; other formats and invalid values yield null.

    Once the lengths and date separators are validated, the cast rejects all other formats. This is much cheaper
    than running a regex on every reading.
    """
    separator = f"substr({date}, 5, 1)"
    is_well_formed = (
        f"octet_length({date}) = 10 AND octet_length({time}) = 5 AND {date} >= '0001' "
        f"AND {separator} IN ('-', '/') AND {separator} = substr({date}, 8, 1)"
    )
    timestamp_str = f"concat(replace({date}, '/', '-'), ' ', {time}, ':00')"
    return f"IF({is_well_formed}, try_cast({timestamp_str} AS TIMESTAMP_NTZ), NULL)"


def in_years(start_year: int, end_year: int) -> str:
    """Build a timestamp range predicate for an inclusive range of years, allowing Parquet predicate pushdown."""
    return f"local_ts >= TIMESTAMP_NTZ '{start_year:04}-01-01' AND local_ts < TIMESTAMP_NTZ '{end_year + 1:04}-01-01'"


def in_months(months: Iterable[tuple[int, int]]) -> str:
    """Build a predicate for ``(year, month)`` pairs as merged timestamp ranges, allowing Parquet predicate pushdown."""

    def month_start(index: int) -> str:
        return f"TIMESTAMP_NTZ '{index // 12:04}-{index % 12 + 1:02}-01'"

    indexed_months = enumerate(
        sorted({12 * year + month - 1 for year, month in months})
    )
    runs = (
        [index for _, index in run]
        for _, run in groupby(indexed_months, lambda pair: pair[1] - pair[0])
    )
    return (
        " OR ".join(
            f"(local_ts >= {month_start(run[0])} AND local_ts < {month_start(run[-1] + 1)})"
            for run in runs
        )
        or "false"
    )


def explode_calendar_parts() -> str:
    """Emit each row once per calendar part, as ``calendar_part`` and ``part_value``."""
    return stack(
        ("calendar_part", "part_value"),
        ((literal(part), f"{part}(local_ts)") for part in CALENDAR_PARTS),
    )
