"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd


def simulate_reorders(
    demand: Sequence[int],
    forecast: Sequence[float],
    stock: int,
    lead_time: int = 2,
    safety_factor: float = 1.2,
) -> list[tuple[int, int, int]]:
    """Return the lost sales, order quantity and closing stock for each daily record."""
    results, deliveries = [], {}
    for today, (daily_demand, daily_forecast) in enumerate(zip(demand, forecast)):
        lost_sales = max(daily_demand - stock, 0)
        stock += lost_sales - daily_demand
        if not deliveries and stock < int((safety_factor * daily_forecast) * lead_time):
            deliveries[today + lead_time] = max(
                int((daily_forecast * lead_time) * safety_factor), 1
            )
        stock += deliveries.pop(today, 0)
        results.append((lost_sales, deliveries.get(today + lead_time, 0), stock))
    return results


def to_epoch_days(dates: pd.Series) -> np.ndarray:
    return (pd.to_datetime(dates) - pd.Timestamp(0)).dt.days.to_numpy(float)


def least_squares_rmse(
    days: np.ndarray, units: np.ndarray, waves: bool = False
) -> float:
    """Return the RMSE of a linear fit, with yearly and weekly Fourier terms if ``waves`` is set."""
    terms = [np.ones_like(days), days - days.mean()]
    for period, harmonics in [(365.25, 10), (7, 3)] if waves else []:
        angles = [2 * np.pi * k * days / period for k in range(1, harmonics + 1)]
        terms += [*map(np.sin, angles), *map(np.cos, angles)]
    design_matrix = np.column_stack(terms)
    return rmse(units, design_matrix @ np.linalg.lstsq(design_matrix, units)[0])


def rmse(actual: np.ndarray, fitted: np.ndarray) -> float:
    return float(np.sqrt(np.mean((actual - fitted) ** 2)))


def assert_valid_fit(days: np.ndarray, units: np.ndarray, fitted: np.ndarray) -> None:
    """Assert that a fit is finite, unbiased, constant per date and no worse than an OLS baseline."""
    assert np.isfinite(fitted).all()
    assert pd.Series(fitted).groupby(days).nunique().max() == 1
    assert abs(fitted.sum() - units.sum()) <= 0.01 * np.abs(units).sum()
    baseline_rmse = least_squares_rmse(days, units, waves=len(set(days)) >= 365)
    assert rmse(units, fitted) <= 0.01 + 1.02 * baseline_rmse


def assert_valid_fits(
    pdf: pd.DataFrame, by: list[str], actual_col: str = "units_sold"
) -> None:
    assert len(pdf)
    for _, group in pdf.groupby(by):
        units = group[actual_col].to_numpy(float)
        fitted = group["forecast"].to_numpy()
        assert_valid_fit(to_epoch_days(group["date"]), units, fitted)
