"""Feature sets and design matrix construction."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.functions.clock import CALENDAR_PARTS
from hazeline.operators.features import LAGS, PREVIOUS_DAY
from hazeline.vocabulary import WEATHER

_ARROW_FUNCTIONS = {"hour": "hour", "month": "month", "weekday": "day_of_week"}


def indicator_names(part: str) -> list[str]:
    """Return the one-hot feature names for a calendar part."""
    return [f"{part}_{value}" for value in CALENDAR_PARTS[part]]


@dataclass(frozen=True)
class FeatureSet:
    """Model features: numeric columns followed by one-hot encoded calendar parts.

    Indicators are derived from ``local_ts`` inside the task that needs them, so they are never shuffled.
    """

    numeric: tuple[str, ...]
    calendar: tuple[str, ...] = ()

    @classmethod
    def from_names(cls, names: Sequence[str]) -> "FeatureSet":
        """Reconstruct a feature set from the :attr:`names` stored with a model."""
        first_indicators = {indicator_names(part)[0]: part for part in CALENDAR_PARTS}
        calendar = tuple(
            first_indicators[name] for name in names if name in first_indicators
        )
        return cls(tuple(names[: len(names) - len(cls((), calendar).names)]), calendar)

    @property
    def names(self) -> list[str]:
        """All feature names, in the same order as coefficients and feature importances."""
        return [
            *self.numeric,
            *(name for part in self.calendar for name in indicator_names(part)),
        ]

    def on_grid(self) -> "FeatureSet":
        """Return a copy that reads numeric features from their quantised ``_grid_*`` columns."""
        return FeatureSet(
            tuple(f"_grid_{name}" for name in self.numeric), self.calendar
        )

    def indicator_shift(self, part: str) -> int:
        """Return the offset that maps a calendar part's value to its indicator's index in :attr:`names`."""
        return self.names.index(indicator_names(part)[0]) - CALENDAR_PARTS[part].start

    def cells(self) -> str:
        """Build a SQL expression for a map of feature index to value, omitting inactive indicators."""
        numeric_entries = (
            f"{index}, float({name})" for index, name in enumerate(self.numeric)
        )
        indicator_entries = (
            f"{part}(local_ts) + {self.indicator_shift(part)}, 1F"
            for part in self.calendar
        )
        return f"map({', '.join([*numeric_entries, *indicator_entries])})"

    def active_indicators(self, table: pa.Table) -> np.ndarray:
        """Return the index in :attr:`names` of the active indicator for each calendar part and row."""
        active_indices = np.empty((len(self.calendar), len(table)), np.intp)
        for index, part in enumerate(self.calendar):
            values = pc.call_function(
                _ARROW_FUNCTIONS[part], [table["local_ts"]]
            ).to_numpy()
            active_indices[index] = values + self.indicator_shift(part)
        return active_indices

    def matrix(self, table: pa.Table, dtype: type = np.float64) -> np.ndarray:
        """Build a dense design matrix of shape ``(n_rows, n_features)``."""
        matrix = np.zeros((len(table), len(self.names)), dtype)
        for index, name in enumerate(self.numeric):
            matrix[:, index] = table[name].to_numpy()
        matrix[np.arange(len(table)), self.active_indicators(table)] = 1
        return matrix


WIND_ONLY = FeatureSet(("wind_dir", "wind_speed"))
WEATHER_ONLY = FeatureSet(WEATHER)
WEATHER_AND_WEEK = FeatureSet(WEATHER, ("hour", "weekday"))
WEATHER_AND_CALENDAR = FeatureSet(WEATHER, tuple(CALENDAR_PARTS))
WEATHER_AND_LAGS = FeatureSet((*WEATHER, *LAGS))
ALL_FEATURES = FeatureSet((*WEATHER, *LAGS, *PREVIOUS_DAY), tuple(CALENDAR_PARTS))
