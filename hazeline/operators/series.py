"""Ordered time series operations that never process a whole series in a single task.

Each series is partitioned into blocks, normally calendar years, and windows run within a block. Values that
depend on the rest of the series (a mean, a row offset, the previous block's last reading) are computed by
regular aggregation and joined back on series *and* block. Operators that use the same blocks share one
shuffle of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from hazeline.functions.clock import DATE, SECONDS, SECONDS_PER_DAY, YEAR, in_years
from hazeline.functions.sql import all_not_null, exprs, literal, over
from hazeline.session import fits_one_wave, get_sort_partition_count
from hazeline.vocabulary import SERIES_KEYS

# Column that identifies a row's block once lookback rows have been copied into the following block.
BLOCK_COLUMN = "_block"

# Random orderings are partitioned into 2**6 blocks by the top bits of the sort key.
_SHUFFLE_BLOCK_BITS = 6

_MAX_POOLED_GROUPS = 1_000


def _drop_null_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    # Unless this filter is explicit, Catalyst infers it on only one side of a join, which prevents shuffle reuse.
    return df.filter(all_not_null([*by, "local_ts"]))


def _block_expr(df: DataFrame) -> str:
    return BLOCK_COLUMN if BLOCK_COLUMN in df.columns else YEAR


def _join_block_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], block: str
) -> DataFrame:
    """Left join a summary table that has one row per group and ``_summary_block``."""
    aliases = {name: f"_summary_{name}" for name in by}
    condition = " AND ".join(
        [
            *(f"{name} = {alias}" for name, alias in aliases.items()),
            f"{block} = _summary_block",
        ]
    )
    joined = df.join(
        summary.withColumnsRenamed(aliases).hint("shuffle_hash"),
        expr(condition),
        "left",
    )
    return joined.drop(*aliases.values(), "_summary_block")


def with_group_stats(df: DataFrame, by: Sequence[str], *stats: str) -> DataFrame:
    """Add group-level aggregates, such as ``"avg(target) AS mean"``, to every row.

    Groups that pool sites are usually few and very large. If the group count is small, their statistics are
    broadcast to avoid shuffling the rows. All other statistics are replicated per block and shuffled.
    """
    if not by:
        summary = df.agg(*exprs(*stats)).selectExpr("struct(*)")
        return df.withColumn("_stats", summary.scalar()).selectExpr(
            "* EXCEPT (_stats)", "_stats.*"
        )
    df = _drop_null_keys(df, by)
    if "site_code" not in by:
        summary = drop_lookback_rows(df).groupBy(*by).agg(*exprs(*stats))
        groups = summary.limit(_MAX_POOLED_GROUPS + 1).toArrow()
        if len(groups) <= _MAX_POOLED_GROUPS:
            return df.join(
                broadcast(df.sparkSession.createDataFrame(groups, summary.schema)),
                list(by),
                "left",
            )
    summary = (
        drop_lookback_rows(df)
        .groupBy(*by)
        .agg(*exprs(*stats, f"sequence(min({YEAR}), max({YEAR})) AS _years"))
        .selectExpr("* EXCEPT (_years)", "explode(_years) AS _summary_block")
    )
    # Provably unique keys let Catalyst eliminate the join from branches that do not use the statistics.
    return _join_block_summary(
        df, summary.dropDuplicates([*by, "_summary_block"]), by, _block_expr(df)
    )


def get_max_series_length(df: DataFrame, by: Sequence[str] = SERIES_KEYS) -> int:
    """Return the row count of the longest series, reading only the key columns; 0 for an empty table."""
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def with_lookback_rows(df: DataFrame, days: int) -> DataFrame:
    """Copy the last ``days`` days of each year into the following blocks, so windows can look back that far."""
    return df.selectExpr(
        "*",
        f"explode(sequence({YEAR}, year(date_add({DATE}, {days})))) AS {BLOCK_COLUMN}",
    )


def drop_lookback_rows(df: DataFrame) -> DataFrame:
    """Drop any copies added by :func:`with_lookback_rows`."""
    return (
        df.filter(f"{BLOCK_COLUMN} = {YEAR}").drop(BLOCK_COLUMN)
        if BLOCK_COLUMN in df.columns
        else df
    )


def lag_name(days: int) -> str:
    """Return the column name for a lag of ``days`` days."""
    return f"lag_{24 * days}h"


def build_lag_exprs(column: str, days: Sequence[int], by: Sequence[str]) -> list[str]:
    """Build the window expressions for :func:`lag_by_time`; the input must include lookback rows."""
    lag_exprs = []
    for lag_days in days:
        bound = f"{lag_days * SECONDS_PER_DAY} PRECEDING"
        window = over(
            [BLOCK_COLUMN, *by], SECONDS, f"RANGE BETWEEN {bound} AND {bound}"
        )
        lag_exprs.append(f"max({column}) {window} AS {lag_name(lag_days)}")
    return lag_exprs


def lag_by_time(
    df: DataFrame,
    column: str = "target",
    days: Sequence[int] = (1, 2),
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add the value from exactly N x 24 hours earlier as ``lag_24h``, ``lag_48h``, ...; null if it is missing."""
    return drop_lookback_rows(
        with_lookback_rows(df, max(days)).selectExpr(
            "*", *build_lag_exprs(column, days, by)
        )
    )


def with_previous_row(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``previous_ts`` and ``previous_<column>`` from the preceding row of the series, regardless of time gaps."""
    sources = {"previous_ts": "local_ts"} | {
        f"previous_{column}": column for column in columns
    }
    current_row = f"struct({', '.join(f'{column} AS {name}' for name, column in sources.items())})"
    last_row = f"struct({', '.join(f'max_by({column}, local_ts) AS {name}' for name, column in sources.items())})"
    boundary_rows = (
        df.groupBy(*by, expr(f"{YEAR} AS _summary_block"))
        .agg(expr(f"{last_row} AS _previous"))
        .selectExpr(
            *by,
            "_summary_block",
            f"lag(_previous) {over(by, '_summary_block')} AS _previous",
        )
    )
    return (
        _join_block_summary(df, boundary_rows, by, YEAR)
        .withColumn(
            "_previous",
            expr(
                f"coalesce(lag({current_row}) {over([*by, YEAR], 'local_ts')}, _previous)"
            ),
        )
        .selectExpr("* EXCEPT (_previous)", "_previous.*")
    )


def add_row_numbers(
    df: DataFrame, by: Sequence[str] = SERIES_KEYS, seed: int | None = None
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group and the group size ``n``.

    Rows are numbered chronologically or, given a seed, in random order. The random order hashes only the seed
    and the row's key, so it is deterministic regardless of partitioning and task retries.
    """
    df = _drop_null_keys(df, by)
    block = YEAR
    order = "local_ts"
    if seed is not None:
        df = df.selectExpr(
            "*", f"xxhash64({', '.join([literal(seed), *by, 'local_ts'])}) AS _draw"
        )
        block = f"shiftright(_draw, {64 - _SHUFFLE_BLOCK_BITS})"
        order = "_draw, local_ts"
    offsets = (
        df.groupBy(*by, expr(f"{block} AS _summary_block"))
        .agg(expr("count(*) AS _size"))
        .selectExpr(
            *by,
            "_summary_block",
            f"sum(_size) {over(by, '_summary_block')} - _size AS _offset",
            f"sum(_size) {over(by)} AS n",
        )
    )
    rows, n_rows = df.drop("row_no", "n"), df.count()
    if not fits_one_wave(df.sparkSession, n_rows):
        # This repartition replaces the join's shuffle, whose partitions would grow with the table.
        rows = rows.repartition(
            get_sort_partition_count(df.sparkSession, n_rows), *exprs(*by, block)
        )
    return (
        _join_block_summary(rows, offsets, by, block)
        .selectExpr(
            "*", f"_offset + row_number() {over([block, *by], order)} AS row_no"
        )
        .drop("_offset", "_draw")
    )


def slice_series(
    df: DataFrame,
    pollutant: str | None = None,
    site: str | None = None,
    year: int | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Filter by pollutant, site, calendar year or inclusive time range.

    If the table has a ``year`` partition column, it is also filtered to enable partition pruning.
    """
    keys = {"pollutant": pollutant, "site_code": site}
    conditions = [
        f"{name} = {literal(value)}"
        for name, value in keys.items()
        if value is not None
    ]
    partition_filters = []
    if year is not None:
        conditions.append(in_years(year, year))
        partition_filters.append(f"year = {year}")
    for comparison, bound in ((">=", start), ("<=", end)):
        if bound is not None:
            timestamp = f"TIMESTAMP_NTZ {literal(str(bound))}"
            conditions.append(f"local_ts {comparison} {timestamp}")
            partition_filters.append(f"year {comparison} year({timestamp})")
    if "year" in df.columns:
        conditions += partition_filters
    return df.filter(" AND ".join(conditions) or "true")
