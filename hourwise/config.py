"""Frozen settings shared by every job.

Column names, the local zone, the history length, the quantile levels, the
default temporal splits and the fixed category vocabularies live here, so a
job never derives a vocabulary or a window from the data it processes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Local zone of every series: days, clock labels and calendar fields use it.
ZONE = "Europe/Amsterdam"

# Versions stamped on derived rows.
PROCESSING_VERSION = "hourly_mean_v1"
FEATURE_VERSION = "calendar_load_v1"

# Days of history a forecast day may look at, and the fetch chunk length.
LOOKBACK_DAYS = 7
CHUNK_DAYS = 14

# Target coverage of the calibrated q10..q90 interval.
INTERVAL_COVERAGE = 0.80
QUANTILES = (0.1, 0.5, 0.9)

# Fixed-lead weather: suffix `_previous_dayN` with N in this range.
DEFAULT_WEATHER_LEAD = 2
WEATHER_LEAD_RANGE = (2, 7)
WEATHER_FIELDS = ("apparent_temperature", "dew_point_2m")
WEATHER_UNIT = "°C"
WEATHER_SOURCE = "open_meteo_previous_runs"

# Model inputs, in the order the models see them.
LOAD_FEATURES = (
    "load_lag_1d_same_clock_hour",
    "load_lag_7d_same_clock_hour",
    "load_mean_24_clock_hours_ending_1d_ago",
)
CALENDAR_FEATURES = ("hour", "day_of_week", "month", "weekend", "is_holiday", "holiday_name")
MODEL_FEATURES = LOAD_FEATURES + CALENDAR_FEATURES + WEATHER_FIELDS
LABEL = "actual_load_mw"

# Fixed vocabularies of the small-integer calendar categories (inclusive ranges).
CATEGORY_RANGES = {
    "hour": (0, 23),
    "day_of_week": (0, 6),
    "month": (1, 12),
    "weekend": (0, 1),
    "is_holiday": (0, 1),
}
NO_HOLIDAY = "none"
HOLIDAY_NAME_SEPARATOR = "; "

# Boosting settings of the point and quantile models.
LEARNING_RATE = 0.05
PATIENCE_ROUNDS = 50
POINT_ROUND_CAP = 1000
QUANTILE_ROUND_CAP = 2000


def _year_windows(first: int, last: int) -> list[tuple[dt.date, dt.date]]:
    return [(dt.date(y, 1, 1), dt.date(y + 1, 1, 1)) for y in range(first, last + 1)]


@dataclass(frozen=True)
class SplitDefinition:
    """Named lists of half-open local-date windows, in split order."""

    windows: tuple[tuple[str, tuple[tuple[dt.date, dt.date], ...]], ...]

    @classmethod
    def of(cls, mapping: dict[str, list[tuple[dt.date, dt.date]]]) -> "SplitDefinition":
        return cls(tuple((name, tuple(w)) for name, w in mapping.items()))

    def names(self) -> list[str]:
        return [name for name, _ in self.windows]

    def rows(self) -> list[tuple[str, int, dt.date, dt.date]]:
        """(split, split order, start, end) for every window."""
        return [
            (name, order, start, end)
            for order, (name, ws) in enumerate(self.windows)
            for start, end in ws
        ]


# Historical training windows: train on whole years, then validation,
# calibration and test quarters.
DEFAULT_SPLITS = SplitDefinition.of(
    {
        "train": _year_windows(2019, 2025),
        "val": [(dt.date(2026, 1, 1), dt.date(2026, 4, 1))],
        "calibration": [(dt.date(2026, 4, 1), dt.date(2026, 7, 1))],
        "test": [(dt.date(2026, 7, 1), dt.date(2026, 9, 16))],
    }
)

# Production refit: train on everything up to the calibration quarter, then
# recalibrate on the most recent weeks.
PRODUCTION_SPLITS = SplitDefinition.of(
    {
        "train": _year_windows(2019, 2025) + [(dt.date(2026, 1, 1), dt.date(2026, 7, 1))],
        "calibration": [(dt.date(2026, 7, 1), dt.date(2026, 9, 16))],
    }
)


@dataclass(frozen=True)
class BoostSettings:
    learning_rate: float = LEARNING_RATE
    patience: int = PATIENCE_ROUNDS
    point_cap: int = POINT_ROUND_CAP
    quantile_cap: int = QUANTILE_ROUND_CAP
    max_depth: int = 5
    least_rows: int = 20
    seed: int = 7
    # Rounds between two updates of the common model, the shares that boost in each such leg, and a share's most rows.
    leg_rounds: int = 50
    shares: int = 4
    share_rows: int = 1_000_000
