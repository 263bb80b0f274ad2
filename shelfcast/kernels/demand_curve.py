"""Fit the demand curve of one series: a piecewise-linear trend plus Fourier seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), and is fitted by maximum a
posteriori (MAP) estimation. Time is measured in days since 1970-01-01.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

PERIODS = {"yearly": 365.25, "weekly": 7.0, "daily": 1.0}

# Times of day that differ by less than this fraction of a day are treated as equal.
TIME_TOLERANCE = 1e-6

_INTERVAL_WIDTH = 0.8
_NOISE_SCALE = 0.5
_VARIANCE_FLOOR = 1e-10
_JITTER = 1e-12

# Iteration limits. A fit that exhausts them is returned as not converged.
_MAX_NOISE_UPDATES = 25
_MAX_LASSO_STEPS = 200


@dataclass(frozen=True)
class DemandModel:
    """Model hyperparameters. Prior scales apply to units divided by their maximum absolute value.

    Attributes:
        bends: Maximum number of trend changepoints, evenly spaced over the first ``bend_range``
            fraction of the rows.
        bend_scale: Laplace prior scale for each slope change; larger values make the trend more
            flexible.
        yearly, weekly, daily: Fourier order of each seasonality; 0 disables it.
        wave_scale: Normal prior scale for the seasonality coefficients.
        yearly_scale: If set, yearly harmonic k uses the prior scale ``yearly_scale / k`` instead,
            which favours smooth yearly seasonality.
        slope_scale: Normal prior scale for the initial trend slope per year; flat by default.
    """

    bends: int = 25
    bend_range: float = 0.8
    bend_scale: float = 0.05
    yearly: int = 10
    weekly: int = 3
    daily: int = 4
    wave_scale: float = 10.0
    yearly_scale: float | None = None
    slope_scale: float = float("inf")


# Used for in-sample fits.
IN_SAMPLE_MODEL = DemandModel()

# Used for out-of-sample forecasts. The default priors are so wide that a series with less than a
# year of data extrapolates wildly; these shrink the terms that the history cannot support.
FORECAST_MODEL = DemandModel(yearly_scale=0.03, slope_scale=0.3)


@dataclass(frozen=True)
class History:
    """Sufficient statistics for fitting a series, with one entry per distinct timestamp.

    Each entry holds the observation count (``reports``), the mean units, the sum of squared
    deviations from that mean (``scatter``) and the maximum absolute value (``peak``). ``flags`` has
    one column per requested flag, holding the fraction of observations with that flag set.
    """

    day: np.ndarray
    reports: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    peak: np.ndarray
    flags: np.ndarray

    @classmethod
    def from_sums(cls, day, counts, total, sum_squares, peak, *flag_counts) -> History:
        """Build a history from per-timestamp aggregates, given in any order.

        An entry with no observations has a mean of 0 and zero weight in a fit.
        """
        divisor = np.maximum(counts, 1.0)
        mean = total / divisor
        scatter = np.maximum(sum_squares - total * mean, 0.0)
        flags = (
            np.reshape(flag_counts, (len(flag_counts), len(day))).T / divisor[:, None]
        )
        return cls(day, counts, mean, scatter, peak, flags).take(np.argsort(day))

    @classmethod
    def from_reports(
        cls, day: np.ndarray, units: np.ndarray, *flags: np.ndarray
    ) -> History:
        unique_days, inverse, counts = np.unique(
            day, return_inverse=True, return_counts=True
        )
        peak = np.zeros(len(unique_days))
        np.maximum.at(peak, inverse, np.abs(units))
        total = np.bincount(inverse, units)
        sum_squares = np.bincount(inverse, units * units)
        flag_counts = [np.bincount(inverse, flag) for flag in flags]
        return cls.from_sums(
            unique_days, counts.astype(float), total, sum_squares, peak, *flag_counts
        )

    def take(self, indexer: np.ndarray) -> History:
        """Return the entries selected by an index array or a boolean mask."""
        return History(**{name: values[indexer] for name, values in vars(self).items()})

    @property
    def rows(self) -> float:
        return float(self.reports.sum())

    @property
    def level(self) -> float:
        """Mean units over all observations."""
        return float(self.reports @ self.mean) / self.rows

    @property
    def span(self) -> float:
        return float(self.day[-1] - self.day[0])

    def squared_error(self, fitted: np.ndarray | float) -> float:
        """Return the residual sum of squares over all observations, given each entry's fit."""
        return float(self.reports @ (self.mean - fitted) ** 2 + self.scatter.sum())


@dataclass(frozen=True)
class Basis:
    """Basis functions of the curve, in column order: intercept, slope, seasonality, changepoints."""

    start: float
    span: float
    harmonics: dict[str, int]
    bends: np.ndarray

    @classmethod
    def of(
        cls,
        model: DemandModel,
        start: float,
        end: float,
        is_subdaily: bool,
        changepoints,
    ) -> Basis:
        """Build the basis for a history from ``start`` to ``end``.

        Daily seasonality is included only for sub-daily data, as it would otherwise be constant.
        """
        harmonics = {
            name: getattr(model, name) * (is_subdaily or name != "daily")
            for name in PERIODS
        }
        interior_changepoints = np.unique(
            [day for day in changepoints if start < day < end]
        )
        return cls(start, end - start or 1.0, harmonics, interior_changepoints)

    @property
    def components(self) -> np.ndarray:
        """The component name of each design matrix column."""
        sizes = [2, *(2 * order for order in self.harmonics.values()), len(self.bends)]
        return np.repeat(["trend", *self.harmonics, "trend"], sizes)

    def design(self, day: np.ndarray) -> np.ndarray:
        """Build the design matrix for the given times."""
        columns = [np.ones_like(day), (day - self.start) / self.span]
        for seasonality, order in self.harmonics.items():
            if order:
                phasor = np.exp(
                    2j * np.pi * (day % PERIODS[seasonality]) / PERIODS[seasonality]
                )
                # Viewed as floats, the phasor's powers interleave each harmonic's cosine and sine.
                columns.append(
                    np.cumprod(np.tile(phasor[:, None], order), axis=1).view(float)
                )
        columns.append(np.maximum(day[:, None] - self.bends, 0.0) / self.span)
        return np.column_stack(columns)


@dataclass(frozen=True)
class Curve:
    """A fitted curve, with one weight per basis column and one fitted value per history entry."""

    basis: Basis
    weights: np.ndarray
    fitted: np.ndarray
    rmse: float
    converged: bool

    def predict(self, day: np.ndarray) -> np.ndarray:
        """Evaluate the curve at the given times. Equal times give bit-identical predictions."""
        unique_days, inverse = np.unique(day, return_inverse=True)
        return (self.basis.design(unique_days) @ self.weights)[inverse]

    def decompose(self, day: np.ndarray) -> dict[str, np.ndarray]:
        """Split the prediction at the given times into additive trend and seasonal components."""
        terms = self.basis.design(day) * self.weights
        components = self.basis.components
        return {
            name: terms[:, components == name].sum(axis=1)
            for name in ("trend", *PERIODS)
        }

    @property
    def slope_changes(self) -> np.ndarray:
        """Slope change at each changepoint, in units per day."""
        return (
            self.weights[len(self.weights) - len(self.basis.bends) :] / self.basis.span
        )

    def margin(self, history: History, day: np.ndarray) -> np.ndarray:
        """Return the half-width of the 80% prediction interval.

        In sample, this is the 80th percentile of the absolute residuals, capped at twice the RMSE.
        Out of sample, the trend is assumed to keep changing at its historical frequency and
        magnitude, which adds a variance that grows with the cube of the horizon.
        """
        residuals = np.abs(history.mean - self.fitted)
        noise = min(
            np.quantile(residuals, _INTERVAL_WIDTH, method="higher"), 2 * self.rmse
        )
        slope_variance_rate = np.sum(self.slope_changes**2) / self.basis.span
        trend_std = np.sqrt(
            slope_variance_rate * np.maximum(day - history.day[-1], 0.0) ** 3 / 3
        )
        rounding_tol = 1e-12 * history.peak.max()
        return (
            np.hypot(noise, NormalDist().inv_cdf((1 + _INTERVAL_WIDTH) / 2) * trend_std)
            + rounding_tol
        )


def fit_curve(history: History, model: DemandModel) -> Curve:
    """Fit the MAP curve to a history that is held entirely in memory."""
    day = history.day
    num_rows = history.rows
    level = history.level
    changepoints = day[
        np.searchsorted(
            np.cumsum(history.reports),
            changepoint_indices(num_rows, model),
            side="right",
        )
    ]
    basis = Basis.of(
        model, day[0], day[-1], bool(np.ptp(day % 1.0) > TIME_TOLERANCE), changepoints
    )
    design = basis.design(day)
    weighted_design = design * history.reports[:, None]
    weights, converged = posterior_mode(
        basis,
        model,
        gram=design.T @ weighted_design,
        target=weighted_design.T @ (history.mean - level),
        peak=history.peak.max(),
        squared_error=lambda weights: history.squared_error(level + design @ weights),
    )
    fitted = level + design @ weights
    weights[0] += level
    rmse = float(np.sqrt(history.squared_error(fitted) / num_rows))
    return Curve(basis, weights, fitted, rmse, converged)


def posterior_mode(
    basis: Basis,
    model: DemandModel,
    gram: np.ndarray,
    target: np.ndarray,
    peak: float,
    squared_error: Callable[[np.ndarray], float],
) -> tuple[np.ndarray, bool]:
    """Estimate the MAP weights from the normal equations of the mean-centered units.

    Alternates between updating the weights and the noise variance. Returns the weights and whether
    they converged.
    """
    num_rows, scale = gram[0, 0], peak or 1.0
    gram = gram + _JITTER * num_rows * np.eye(len(gram))
    precision = _prior_precision(basis, model)

    def estimate_noise_variance(weights: np.ndarray) -> float:
        loss = squared_error(weights * scale) / scale**2
        mode = 2 * loss / (num_rows + np.sqrt(num_rows**2 + 4 * loss / _NOISE_SCALE**2))
        return max(mode, _VARIANCE_FLOOR)

    weights, converged = np.zeros(len(gram)), False
    variance = estimate_noise_variance(weights)
    for _ in range(_MAX_NOISE_UPDATES):
        weights, solved = _penalised_fit(
            gram,
            target / scale,
            variance * precision,
            variance / model.bend_scale,
            weights,
        )
        prev_variance = variance
        variance = estimate_noise_variance(weights)
        if converged := bool(
            solved and abs(variance - prev_variance) <= 1e-3 * prev_variance
        ):
            break
    if not np.isfinite(weights).all():
        raise FloatingPointError("the fit is not finite")
    return weights * scale, converged


def changepoint_indices(num_rows: float, model: DemandModel) -> np.ndarray:
    """Return the zero-based row indices, in time order, of the candidate trend changepoints."""
    last_row = int(num_rows * model.bend_range) - 1
    return np.linspace(0, last_row, max(min(model.bends, last_row), 0) + 1)[1:].round()


def _prior_precision(basis: Basis, model: DemandModel) -> np.ndarray:
    """Return the prior precision of each non-changepoint term. The intercept has a flat prior."""
    scales = [np.inf, model.slope_scale * basis.span / PERIODS["yearly"]]
    for seasonality, order in basis.harmonics.items():
        for harmonic in range(1, order + 1):
            use_yearly_scale = (
                seasonality == "yearly" and model.yearly_scale is not None
            )
            scales += 2 * [
                model.yearly_scale / harmonic if use_yearly_scale else model.wave_scale
            ]
    return np.asarray(scales) ** -2.0


def _penalised_fit(
    gram, target, l2_penalty, l1_penalty, initial_weights
) -> tuple[np.ndarray, bool]:
    """Solve least squares with an L2 penalty on the leading terms and an L1 penalty on the rest."""
    split = len(l2_penalty)
    cross_gram = gram[:split, split:]
    solution = np.linalg.solve(
        gram[:split, :split] + np.diag(l2_penalty),
        np.column_stack([target[:split], cross_gram]),
    )
    ridge_weights = solution[:, 0]
    coupling = solution[:, 1:]
    deltas, converged = initial_weights[split:], True
    if len(deltas):
        reduced_gram = gram[split:, split:] - cross_gram.T @ coupling
        deltas, converged = _lasso(
            reduced_gram,
            target[split:] - cross_gram.T @ ridge_weights,
            l1_penalty,
            deltas,
        )
    return np.concatenate([ridge_weights - coupling @ deltas, deltas]), converged


def _lasso(gram, target, penalty, weights) -> tuple[np.ndarray, bool]:
    """Solve the lasso from a warm start.

    Uses the active-set method of Osborne, Presnell and Turlach (2000).
    """
    sign = np.sign(weights)
    for _ in range(_MAX_LASSO_STEPS):
        active = sign.nonzero()[0]
        candidate = np.zeros(len(weights))
        candidate[active] = np.linalg.solve(
            gram[active][:, active], (target - penalty * sign)[active]
        )
        flipped = (candidate * sign < 0).nonzero()[0]
        if len(flipped):
            step_sizes = weights[flipped] / (weights[flipped] - candidate[flipped])
            weights = weights + step_sizes.min() * (candidate - weights)
            leaving = flipped[step_sizes.argmin()]
            weights[leaving] = sign[leaving] = 0.0
            continue
        weights = candidate
        neg_gradient = np.where(sign == 0, target - gram @ weights, 0.0)
        entering = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering]) <= penalty * (1 + 1e-6):
            return weights, True
        sign[entering] = np.sign(neg_gradient[entering])
    return weights, False
