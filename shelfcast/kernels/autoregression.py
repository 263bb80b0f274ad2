"""Autoregressive forecasting of daily units for a single series."""

from __future__ import annotations

import numpy as np

from shelfcast.kernels.demand_curve import History


def autoregressive_forecast(history: History, day: np.ndarray, lags: int) -> np.ndarray:
    """Forecast future days recursively with an autoregressive model of order ``lags``.

    Missing days are interpolated. The coefficients solve the Yule-Walker equations, which always
    give a stable model, so a long-horizon forecast reverts to the mean instead of diverging.
    """
    last_day = history.day[-1]
    calendar = np.arange(history.day[0], last_day + 1)
    units = np.interp(calendar, history.day, history.mean)
    mean = units.mean()
    centered = np.concatenate([np.zeros(lags), units - mean])

    autocov = np.correlate(centered, centered[lags:], "valid")[::-1]
    lag_diffs = np.abs(np.subtract.outer(np.arange(lags), np.arange(lags)))
    coefs = np.linalg.solve(autocov[lag_diffs] + 1e-9 * np.eye(lags), autocov[1:])[::-1]

    horizons = (day - last_day).astype(int)
    forecast = np.append(centered[-lags:], np.zeros(horizons.max()))
    for step in range(lags, len(forecast)):
        forecast[step] = coefs @ forecast[step - lags : step]
    return mean + forecast[lags + horizons - 1]
