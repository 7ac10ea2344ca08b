"""Run parameters as plain frozen dataclasses.

The defaults describe a regular US equity session on one-minute bars:
the grid opens at 09:30 and holds 390 minutes (last bar 15:59); the sample
input covers the first 70 percent of the grid and the target window starts
at 75 percent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# The nine forecast quantiles, in the order every array of forecasts uses.
QUANTILES: tuple[float, ...] = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


@dataclass(frozen=True)
class SessionGrid:
    """A fixed intraday grid: `n_units` steps of `unit_minutes` from `open_minute`."""

    open_minute: int = 9 * 60 + 30
    n_units: int = 390
    unit_minutes: int = 1

    @property
    def last_minute(self) -> int:
        return self.open_minute + (self.n_units - 1) * self.unit_minutes


@dataclass(frozen=True)
class SampleSpec:
    """How a clean session becomes one sample.

    Fractions are binary doubles, so positions are `floor(n * fraction)` as
    Python (IEEE double) arithmetic gives them.
    """

    input_ratio: float = 0.7
    target_ratio: float = 0.75
    scale: float = 11.0
    clip: int = 21
    low_pct: float = 0.01
    high_pct: float = 0.99

    def input_len(self, n: int) -> int:
        return int(math.floor(n * self.input_ratio))

    def target_start(self, n: int) -> int:
        return int(math.floor(n * self.target_ratio))


@dataclass(frozen=True)
class SplitSpec:
    """Chronological split fractions: rank <= floor(n*train) is train,
    rank <= floor(n*val_end) is val, the rest test."""

    train: float = 0.8
    val_end: float = 1.0
