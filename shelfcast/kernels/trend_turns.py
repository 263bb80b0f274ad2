"""Detect trend changepoints that seasonality and noise cannot explain.

The demand curve's knots are unsuitable for this: they lie on a fixed grid, are shrunk toward zero,
and several can share one true changepoint. This module instead fits one, two and more unpenalised
knots at their best positions, and each model must beat the best model with fewer knots. Testing the
knots of a single fit is not enough: combined with yearly seasonality, two spurious knots a year
apart can mimic a true changepoint.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.kernels.demand_curve import Basis, History

_HARMONICS = {"yearly": 4, "weekly": 3}
_YEARLY_SCALE = 0.25
_CANDIDATE_SPACING = 7
_NOISE_BLOCK = 14
_CHI_SQUARED_95 = 3.84
_SPIKE_WINDOW_RADIUS = 10
_SPIKE_LIMIT = 4.0


class Changepoints(NamedTuple):
    """Each changepoint's day, its 95% confidence interval, slopes in units per day, and z-score."""

    day: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    slope_before: np.ndarray
    slope_change: np.ndarray
    score: np.ndarray


def detect_changepoints(
    history: History, min_days: int, min_score: float
) -> Changepoints:
    """Detect changepoints at least ``min_days`` reported days from each other and from both ends.

    Each flag in the history is a separate regressor, so campaigns are not reported as changepoints.
    """
    candidates = np.arange(min_days, len(history.day) - min_days, _CANDIDATE_SPACING)
    units = _clip_outliers(history.mean) if len(candidates) else np.zeros(1)
    if not np.ptp(units):
        return Changepoints(*np.empty((len(Changepoints._fields), 0)))

    basis = Basis(history.day[0], history.span, _HARMONICS, history.day[candidates])
    design = basis.design(history.day)
    fixed = np.column_stack(
        [design[:, : -len(candidates)], history.flags - history.flags.mean(axis=0)]
    )
    targets = np.column_stack([design[:, -len(candidates) :], units])
    ridge = np.diag(_ridge_penalty(units, fixed.shape[1]))
    fixed_coefs = np.linalg.solve(fixed.T @ fixed + ridge, fixed.T @ targets)
    residuals = targets - fixed @ fixed_coefs
    moments = targets.T @ residuals

    knot_sets = _search_changepoint_sets(moments, candidates, min_days)
    covariances = [np.linalg.inv(moments[np.ix_(knots, knots)]) for knots in knot_sets]
    weights = [
        covariance @ moments[knots, -1]
        for covariance, knots in zip(covariances, knot_sets)
    ]
    noise_var = _noise_variance(
        residuals[:, -1] - residuals[:, knot_sets[-1]] @ weights[-1]
    )
    noise_var = max(noise_var, 1e-6 * units.var())
    gains = [
        deltas @ moments[knots, -1] / noise_var
        for deltas, knots in zip(weights, knot_sets)
    ]
    n_knots = np.argmax(gains - min_score**2 * np.arange(len(knot_sets)))

    knots = knot_sets[n_knots]
    deltas = weights[n_knots]
    scores = np.abs(deltas) / np.sqrt(np.diag(covariances[n_knots]) * noise_var)
    initial_slope = fixed_coefs[1, -1] - fixed_coefs[1, knots] @ deltas
    slopes = (
        np.array([initial_slope + np.cumsum(deltas) - deltas, deltas]) / history.span
    )
    days = history.day[candidates]
    intervals = np.empty((n_knots, 2))
    for i in range(n_knots):
        gain = _candidate_gains(
            moments, knots[:i] + knots[i + 1 :], candidates, min_days
        )
        intervals[i] = days[gain >= gain[knots[i]] - _CHI_SQUARED_95 * noise_var][
            [0, -1]
        ]
    return Changepoints(days[knots], *intervals.T, *slopes, scores)


def _search_changepoint_sets(
    moments: np.ndarray, candidates: np.ndarray, min_days: int
) -> list[list[int]]:
    """Greedily select knot sets of size 0, 1 and so on, repositioning knots after each addition."""
    knot_sets: list[list[int]] = [[]]
    while True:
        gain = _candidate_gains(moments, knot_sets[-1], candidates, min_days)
        if np.isinf(gain.max()):
            return knot_sets
        knots = [*knot_sets[-1], gain.argmax()]
        for _ in knot_sets:
            knots = [
                *knots[1:],
                _candidate_gains(moments, knots[1:], candidates, min_days).argmax(),
            ]
        knot_sets.append(sorted(knots))


def _clip_outliers(units: np.ndarray) -> np.ndarray:
    """Clip bulk sales and recording errors to a band around the rolling median."""
    padded = np.pad(units, _SPIKE_WINDOW_RADIUS, "reflect")
    windows = np.lib.stride_tricks.sliding_window_view(
        padded, 2 * _SPIKE_WINDOW_RADIUS + 1
    )
    rolling_median = np.sort(windows, axis=1)[:, _SPIKE_WINDOW_RADIUS]
    max_deviation = _SPIKE_LIMIT * np.quantile(np.abs(units - rolling_median), 0.9)
    return np.clip(
        units, rolling_median - max_deviation, rolling_median + max_deviation
    )


def _ridge_penalty(units: np.ndarray, n_terms: int) -> np.ndarray:
    """Return per-term penalties that regularise yearly seasonality when the history is short."""
    noise_var = np.diff(units).var() / 2
    harmonic = np.arange(1, _HARMONICS["yearly"] + 1).repeat(2)
    yearly = noise_var / (_YEARLY_SCALE * np.abs(units).mean() / harmonic**2) ** 2
    return (
        np.concatenate([[0.0, 0.0], yearly, np.zeros(n_terms - 2 - len(yearly))]) + 1e-6
    )


def _candidate_gains(
    moments: np.ndarray, knots: list[int], candidates: np.ndarray, min_days: int
) -> np.ndarray:
    """Return each candidate's reduction in squared error, or -inf if it is too close to a knot."""
    eligible = np.all(
        np.abs(candidates[:, None] - candidates[knots]) >= min_days, axis=1
    )
    knot_moments = moments[knots]
    projection = np.linalg.solve(knot_moments[:, knots], knot_moments)
    partial_cov = moments[-1] - knot_moments[:, -1] @ projection
    partial_var = moments.diagonal() - (knot_moments * projection).sum(axis=0)
    return np.where(
        eligible, partial_cov[:-1] ** 2 / np.maximum(partial_var[:-1], 1e-12), -np.inf
    )


def _noise_variance(residuals: np.ndarray) -> float:
    """Estimate daily noise variance, inflated for autocorrelation using 14-day rolling sums."""
    rolling_sums = np.convolve(residuals, np.ones(_NOISE_BLOCK), "valid")
    return max(np.mean(residuals**2), np.mean(rolling_sums**2) / _NOISE_BLOCK)
