"""Monthly observation weights that downweight inactive periods and revenue outliers.

A single misdated sale can extend the calendar by years without sales, and many misdated sales can
create a spurious spike. Each month therefore gets a weight from 0 to 1 based on the total revenue
of the surrounding months, and the models are fitted to all months using these weights.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

# The minimum share of typical monthly revenue for a month to count as fully active.
_OPEN_SHARE = 0.1

# A month's weight falls from 1 to 0 between these two multiples of its baseline revenue.
_SUSPECT_FACTOR, _FREAK_FACTOR = 2, 6

# The minimum share of typical trading days for a month to count as complete.
_COMPLETE_SHARE = 0.9


@dataclass(frozen=True)
class TradingMonths:
    """Total ``revenue`` and trading ``days`` per month, starting at month index ``first``."""

    first: int
    revenue: np.ndarray
    days: np.ndarray

    @classmethod
    def of(cls, totals: DataFrame, last_month: int | None = None) -> TradingMonths:
        """Build from one row per ``month`` with sales, none after ``last_month``.

        The number of rows collected to the driver is bounded by the number of calendar months.
        """
        rows = np.array(
            totals.select("month", "revenue", "days").collect(), float
        ).reshape(-1, 3)
        months = rows[:, 0].astype(int)
        last_month = months.max(initial=0) if last_month is None else last_month
        first_month = int(months.min(initial=last_month))
        metrics = np.zeros((2, last_month - first_month + 1))
        metrics[:, months - first_month] = rows[:, 1:].T.clip(min=0)
        return cls(first_month, *metrics)

    def typical_revenue(self) -> float:
        """Return the square-root-weighted median, robust to many tiny months or one huge outlier."""
        sorted_revenue = np.sort(self.revenue)
        cumulative_weight = np.sqrt(sorted_revenue).cumsum()
        return sorted_revenue[cumulative_weight.searchsorted(cumulative_weight[-1] / 2)]

    def openness(self) -> np.ndarray:
        """Score each month from 0 to 1 by trading activity in the preceding and surrounding months."""
        windows = sliding_window_view(np.pad(self._fullness(), 12), 25)
        prior_activity = windows[:, 1:13].max(axis=1)
        nearby_activity = np.delete(windows, 12, 1).max(axis=1)
        # An isolated month has negligible weight unless there is no other sustained activity.
        openness = (prior_activity * nearby_activity.clip(min=1e-6)) ** 2
        return openness / openness.max()

    def weights(self) -> np.ndarray:
        """Return openness times Tukey's biweight for spikes above adjacent months and years."""
        windows = sliding_window_view(
            np.pad(self.revenue, 12, constant_values=np.nan), 25
        )
        baseline = np.fmax.reduce(
            windows[:, [0, 11, 13, 24]], axis=1, initial=self.typical_revenue()
        )
        has_baseline = ~np.isnan(windows[:, [0, 24]]).all(axis=1) & (baseline > 0)
        ratio = np.divide(
            self.revenue, baseline, out=np.ones(len(baseline)), where=has_baseline
        )
        excess = ((ratio - _SUSPECT_FACTOR) / (_FREAK_FACTOR - _SUSPECT_FACTOR)).clip(
            0, 1
        )
        return self.openness() * (1 - excess**2) ** 2

    def latest(self) -> tuple[int, float]:
        """Return the last active month and its share of the typical number of trading days."""
        activity = self.openness() * self._fullness()
        active_indices = np.flatnonzero(activity >= activity.max() / 2)
        month = self.first + int(active_indices[-1])
        days_in_month = calendar.monthrange(month // 12, month % 12 + 1)[1]
        typical_days = min(np.median(self.days[active_indices]), days_in_month)
        return month, float(
            min(1, max(self.days[active_indices[-1]], 1) / max(typical_days, 1))
        )

    def last_complete(self) -> int:
        """Return the last active month, or the previous month if it is incomplete."""
        month, coverage = self.latest()
        return month if coverage >= _COMPLETE_SHARE else month - 1

    def frame(self, spark: SparkSession, horizon: int) -> DataFrame:
        """Return ``openness``, ``weight`` and ``elapsed`` per ``month``, plus ``horizon`` future months.

        ``elapsed`` counts active months relative to the last observed one, so gaps accrue no growth.
        """
        openness = self.openness()
        elapsed = np.append(openness, np.ones(horizon)).cumsum() - openness.sum()
        columns = {
            "month": np.arange(len(elapsed), dtype=np.int32) + self.first,
            "openness": np.pad(openness, (0, horizon)),
            "weight": np.pad(self.weights(), (0, horizon)),
            "elapsed": elapsed,
        }
        return spark.createDataFrame(pa.table(columns))

    def _fullness(self) -> np.ndarray:
        threshold = _OPEN_SHARE * self.typical_revenue()
        return (
            (self.revenue / threshold).clip(max=1)
            if threshold
            else np.ones(len(self.revenue))
        )
