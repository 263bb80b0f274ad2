"""The fits that run inside tasks, on planted signals."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.kernels.autoregression import autoregressive_forecast
from shelfcast.kernels.demand_curve import (
    IN_SAMPLE_MODEL,
    FORECAST_MODEL,
    DemandModel,
    History,
    fit_curve,
)
from shelfcast.kernels.trend_turns import detect_changepoints
from tests.brute_force import assert_valid_fit, rmse

ELAPSED_DAYS = np.arange(731.0)
DAY = 19_000 + ELAPSED_DAYS
WEEKLY = 12 * np.sin(2 * np.pi * DAY / 7)
YEARLY = 20 * np.cos(2 * np.pi * DAY / 365.25)
PIECEWISE_TREND = 100 + 0.1 * ELAPSED_DAYS - 0.25 * np.maximum(ELAPSED_DAYS - 400, 0)


def make_noisy_history(signal: np.ndarray, seed: int = 0) -> History:
    return History.from_reports(
        DAY, signal + np.random.default_rng(seed).normal(0, 10, len(DAY))
    )


def test_a_planted_signal_is_recovered_part_by_part():
    curve = fit_curve(
        make_noisy_history(PIECEWISE_TREND + WEEKLY + YEARLY), IN_SAMPLE_MODEL
    )
    parts = curve.decompose(DAY)
    assert rmse(curve.predict(DAY), PIECEWISE_TREND + WEEKLY + YEARLY) < 3
    for name, planted in {
        "trend": PIECEWISE_TREND,
        "weekly": WEEKLY,
        "yearly": YEARLY,
    }.items():
        assert rmse(parts[name], planted) < 3


def test_the_fit_is_the_posterior_mode():
    history = make_noisy_history(PIECEWISE_TREND + WEEKLY + YEARLY)
    curve = fit_curve(history, IN_SAMPLE_MODEL)
    scale = history.peak.max()
    design = curve.basis.design(DAY)
    bends = len(curve.basis.bends)

    def loss(weights: np.ndarray) -> float:
        misfit = history.squared_error(design @ weights) / (2 * curve.rmse**2)
        waves = weights[2:-bends] / scale
        changes = weights[-bends:] / scale
        return misfit + np.sum(waves**2) / (2 * 10**2) + np.abs(changes).sum() / 0.05

    assert bends == 25
    for nudge in np.vstack([np.eye(design.shape[1]), -np.eye(design.shape[1])]):
        assert loss(curve.weights + 0.1 * nudge) > loss(curve.weights)


def test_without_bends_and_waves_the_fit_is_a_straight_line():
    history = make_noisy_history(PIECEWISE_TREND)
    fitted = fit_curve(history, DemandModel(bends=0, yearly=0, weekly=0)).predict(DAY)
    np.testing.assert_allclose(
        fitted, np.polyval(np.polyfit(ELAPSED_DAYS, history.mean, 1), ELAPSED_DAYS)
    )


@pytest.mark.parametrize("level", [0.0, 7.0, -2.0, 1e9])
def test_a_constant_stays_constant(level):
    curve = fit_curve(
        History.from_reports(DAY[:30], np.full(30, level)), FORECAST_MODEL
    )
    np.testing.assert_allclose(curve.predict(DAY[:60]), level)


def test_times_of_day_turn_on_the_daily_wave():
    moments = 19_000 + np.arange(240) / 4
    units = 10 + 5 * np.cos(2 * np.pi * moments)
    assert fit_curve(History.from_reports(moments, units), IN_SAMPLE_MODEL).rmse < 0.01


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    rows=st.integers(30, 1200),
    span=st.sampled_from([1, 2, 10, 40, 400, 760, 5000]),
    level=st.sampled_from([0.02, 3, 500]),
    spike=st.sampled_from([0, -50, 10**6]),
    seed=st.integers(0, 2**16),
)
def test_any_history_gets_a_sound_fit(rows, span, level, spike, seed):
    random = np.random.default_rng(seed)
    day = 19_000.0 + random.integers(0, span, rows)
    units = random.poisson(level * (1.5 + np.sin(day) * np.cos(day / 58))).astype(float)
    units[0] += spike
    fitted = fit_curve(History.from_reports(day, units), IN_SAMPLE_MODEL).predict(day)
    assert_valid_fit(day, units, fitted)


def test_autoregression_continues_a_weekly_cycle():
    history = History.from_reports(DAY[:700], 50 + WEEKLY[:700])
    assert (
        rmse(autoregressive_forecast(history, DAY[700:], lags=7), 50 + WEEKLY[700:]) < 1
    )


def test_real_turns_are_found_and_noise_gives_none():
    found = [
        detect_changepoints(
            make_noisy_history(PIECEWISE_TREND + WEEKLY + YEARLY, seed), 42, 4.0
        )
        for seed in range(20)
    ]
    for turns in found:
        assert turns.day == pytest.approx([DAY[400]], abs=45)
        assert turns.slope_change == pytest.approx([-0.25], abs=0.04)
    assert (
        sum(turns.earliest[0] <= DAY[400] <= turns.latest[0] for turns in found) >= 17
    )
    straight = [
        make_noisy_history(100 + 0.1 * ELAPSED_DAYS + WEEKLY + YEARLY, seed)
        for seed in range(20)
    ]
    assert not any(
        len(detect_changepoints(history, 42, 4.0).day) for history in straight
    )


def test_any_number_of_turns_is_found():
    age = np.arange(760.0)
    corners = 76 * np.arange(11)
    units = np.interp(age, corners, 200 + 150 * (np.arange(11) % 2))
    history = History.from_reports(
        19_000 + age, np.random.default_rng(0).normal(units, 5)
    )
    assert detect_changepoints(history, 42, 4.0).day == pytest.approx(
        19_000 + corners[1:-1], abs=7
    )


def test_autoregression_uses_the_oldest_days_and_never_freezes():
    day = 19_000 + np.arange(1_100.0)
    later = 21_000 + np.arange(7.0)
    units = 50 + 12 * np.sin(2 * np.pi * day / 7)
    usual, altered = (
        autoregressive_forecast(
            History.from_reports(day, units + rise * (day < 19_100)), later, 7
        )
        for rise in (0, 90)
    )
    assert np.ptp(usual) > 0.1 and abs(altered.mean() - usual.mean()) > 1


@pytest.mark.parametrize("limit", ["_MAX_NOISE_UPDATES", "_MAX_LASSO_STEPS"])
def test_a_fit_that_runs_out_of_steps_says_so(monkeypatch, limit):
    history = make_noisy_history(PIECEWISE_TREND + WEEKLY + YEARLY)
    assert fit_curve(history, IN_SAMPLE_MODEL).converged
    monkeypatch.setattr(
        f"shelfcast.kernels.demand_curve.{limit}", int("NOISE" in limit)
    )
    assert not fit_curve(history, IN_SAMPLE_MODEL).converged
