"""Robust exponential smoothing of a daily time series, tuned by backtesting.

No observations are discarded. The loss grows linearly for large errors, so an outlier such as a mistyped quantity
has no more influence than an ordinary busy day, while a persistent level shift soon outweighs older data.
"""

from __future__ import annotations

from itertools import product

import numpy as np

HALF_LIVES = (4, 8, 16, 32, 64, 128)
"""Candidate half-lives for the observation weights, in days."""

_WEEK, _YEAR = 7, 364
_BACKTEST_WEEKS = 26
_BACKTEST_HALF_LIFE_WEEKS = 8
_PATTERN_HALF_LIFE_WEEKS = 104


def forecast_days(series: np.ndarray, days: int) -> np.ndarray:
    """Forecast the next ``days`` values, choosing the half-life and optional yearly seasonality by recent backtests."""
    param_grid = list(product(reversed(HALF_LIVES), (False, True)))
    errors = np.zeros(len(param_grid))
    for weeks_ago, end in zip(
        range(_BACKTEST_WEEKS), range(len(series) - _WEEK, 0, -_WEEK)
    ):
        train, actual = series[:end], series[end : end + days]
        pattern = _weekly_pattern(train)
        fold_errors = [
            np.abs(_extrapolate(train, pattern, len(actual), *params) - actual).mean()
            for params in param_grid
        ]
        errors += 0.5 ** (weeks_ago / _BACKTEST_HALF_LIFE_WEEKS) * np.array(fold_errors)
    return _extrapolate(
        series, _weekly_pattern(series), days, *param_grid[errors.argmin()]
    )


def _extrapolate(
    series: np.ndarray, pattern: np.ndarray, days: int, half_life: int, seasonal: bool
) -> np.ndarray:
    factors = pattern[np.arange(-len(series), days) % _WEEK]

    def estimate_level(start: int, end: int, half_life: float) -> float:
        day_factors = factors[start:end]
        ratios = np.divide(
            series[start:end],
            day_factors,
            out=np.zeros(len(day_factors)),
            where=day_factors > 0,
        )
        return max(
            _robust_mean(
                ratios,
                day_factors * 0.5 ** (np.arange(len(day_factors))[::-1] / half_life),
            ),
            0.0,
        )

    level = estimate_level(0, len(series), half_life)
    year_ago = len(series) - _YEAR
    if (
        seasonal
        and year_ago > 0
        and (year_ago_level := estimate_level(0, year_ago, half_life))
    ):
        level *= (
            estimate_level(year_ago, min(year_ago + days, len(series)), np.inf)
            / year_ago_level
        )
    return level * factors[len(series) :]


def _weekly_pattern(series: np.ndarray) -> np.ndarray:
    """Return the seasonal factor of each weekday, starting with the day after the series ends."""
    weeks = np.abs(series[len(series) % _WEEK :]).reshape(-1, _WEEK)
    (active,) = weeks.sum(axis=1).nonzero()
    weights = 0.5 ** ((len(weeks) - active) / _PATTERN_HALF_LIFE_WEEKS)
    shares = np.array(
        [
            _robust_mean(day, weights)
            for day in weeks[active].T / weeks[active].sum(axis=1)
        ]
    )
    return shares / shares.mean() if shares.any() else np.ones(_WEEK)


def _robust_mean(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the value that minimises the weighted pseudo-Huber loss, scaled by the typical absolute deviation."""
    if not weights.sum():
        return 0.0
    centre = _quantile(values, weights, 0.5)
    scale = 2 * _quantile(np.abs(values - centre), weights, 0.8)
    for _ in range(10 if scale else 0):
        centre = np.average(
            values, weights=weights / np.hypot(1, (values - centre) / scale)
        )
    return float(centre)


def _quantile(values: np.ndarray, weights: np.ndarray, q: float) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, q * cumulative_weights[-1])]
    ]
