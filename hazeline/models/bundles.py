"""Bin-pack short series into balanced tasks.

Each *work unit* is a whole series or, for longer series, a *shard* of its trees. Units are packed into *bundles* of
roughly equal cost using a cumulative sum, and a single shuffle routes the rows to their bundles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.functions.sql import literal, over
from hazeline.session import get_task_slots
from hazeline.sources.workspace import broadcast_if_small

# Target rows per bundle, enough to amortize the fixed per-bundle overhead of each tree level.
_BUNDLE_ROWS = 100_000
_SHARDS_PER_BUNDLE = 4
# Units are packed within hash buckets of about this many series to avoid a global window.
_SERIES_PER_BUCKET = 100_000


class SeriesBundles:
    """Assigns ``series`` with at most ``task_rows`` rows to bundles, splitting each into up to ``max_shards`` shards."""

    def __init__(
        self, series: DataFrame, by: Sequence[str], task_rows: int, max_shards: int
    ):
        fits_in_task = f"_rows <= {task_rows}"
        self._series = series.filter(fits_in_task)
        self._by = list(by)
        self._max_shares = max_shards
        n_series, n_rows, max_series_rows, self.n_left_out = series.selectExpr(
            "count(*)",
            f"sum(IF({fits_in_task}, _rows, 0))",
            f"max(IF({fits_in_task}, _rows, 0))",
            f"count_if(NOT {fits_in_task})",
        ).first()
        total_cost = max(1, n_rows or 0)
        n_slots = get_task_slots(series.sparkSession)
        n_bundles = n_slots * math.ceil(total_cost / _BUNDLE_ROWS / n_slots)
        self._budget = total_cost / n_bundles
        self._n_tasks = n_bundles
        self._most_units = n_series + n_bundles * _SHARDS_PER_BUNDLE
        self._n_lanes = max(1, math.ceil(n_series / _SERIES_PER_BUCKET))
        self.has_shares = (
            max_shards > 1
            and _SHARDS_PER_BUNDLE * (max_series_rows or 0) / self._budget > 1
        )
        self.left_out = series.filter(f"NOT {fits_in_task}")

    def _units(self) -> DataFrame:
        key_sql = ", ".join(self._by)
        budget = literal(self._budget)
        cost_window = over(
            ["_lane"], f"_cost DESC, {key_sql}, _share", "ROWS UNBOUNDED PRECEDING"
        )
        # Assign each unit by the midpoint of its cumulative cost range, so a unit over twice the budget gets its own bundle.
        bundle_index = f"floor((sum(_cost) {cost_window} - _cost / 2) / {budget})"
        return (
            self._series.selectExpr(
                "*",
                f"int(least({self._max_shares}, ceil({_SHARDS_PER_BUNDLE} * _rows / {budget}))) AS _shares",
                f"pmod(xxhash64({key_sql}), {self._n_lanes}) AS _lane",
            )
            .selectExpr(
                "*",
                "_rows DIV _shares + 1 AS _cost",
                "explode(sequence(0, _shares - 1)) AS _share",
            )
            .selectExpr(
                "* EXCEPT (_cost, _lane)",
                f"row_number() {cost_window} AS _unit",
                f"int({bundle_index} * {self._n_lanes} + _lane) AS _bundle",
            )
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Join the series columns, ``_unit``, ``_share`` and ``_shares`` onto ``df`` and repartition by ``_bundle``."""
        units = broadcast_if_small(self._units(), self._most_units)
        return df.join(units, self._by).repartitionById(self._n_tasks, "_bundle")
