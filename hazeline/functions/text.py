"""SQL expressions for building site codes, parsing file names, and parsing and formatting numbers."""

from hazeline.functions.sql import full_match

SITE_CODE_FORMAT = r"[^_]+_[^_]+_[0-9]+\.0"

_DECIMAL = r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*"


def site_code(
    state: str = "state_name", county: str = "county_name", site_num: str = "site_num"
) -> str:
    """Build a key like ``State_County_540.0``, as site numbers repeat across counties; null if any part is missing."""
    integer_code = (
        f"concat({state}, '_', {county}, '_', CAST(floor({site_num}) AS STRING), '.0')"
    )
    fractional_code = (
        f"concat({state}, '_', {county}, '_', CAST(nanvl({site_num}, NULL) AS STRING))"
    )
    return f"IF({site_num} = floor({site_num}), {integer_code}, {fractional_code})"


def file_stem(path: str) -> str:
    """Extract the file name from a path, up to its first dot."""
    return f"substring_index(substring_index({path}, '/', -1), '.', 1)"


def dataset_token(stem: str) -> str:
    """Extract the second ``_``-delimited token of a stem such as ``hourly_WIND_2010``; null if there is none."""
    return f"get(split({stem}, '_'), 1)"


def year_token(stem: str) -> str:
    """Extract the last ``_``-delimited token of a stem, without validating that it is a year."""
    return f"substring_index({stem}, '_', -1)"


def parse_finite_double(text: str) -> str:
    """Parse a decimal string as a double; null for malformed input, ``NaN`` and values outside the double range."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF(abs({number}) < double('Infinity') AND {full_match(text, _DECIMAL)}, {number}, NULL)"


def parse_int(text: str) -> str:
    """Parse a string as an int, accepting forms such as ``1.0``; null if it is not a valid int."""
    number = parse_finite_double(text)
    return f"IF({number} = floor({number}), try_cast({number} AS INT), NULL)"


def format_percent(fraction: str) -> str:
    """Format a fraction as ``12.34%``, ``12.5%`` or ``7.0%``, rounding half to even despite floating-point noise."""
    formatted = f"format_string('%.2f', bround(round({fraction} * 100, 9), 2))"
    return f"IF({fraction} IS NULL, NULL, concat(regexp_replace({formatted}, '0$', ''), '%'))"
