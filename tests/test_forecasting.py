"""Tests for Spark forecasting, validated against least-squares baselines and holdout data."""

from datetime import datetime, timedelta
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from shelfcast.kernels.demand_curve import (
    FORECAST_MODEL,
    DemandModel,
    History,
    fit_curve,
)
from shelfcast.operators import forecasting, trends
from shelfcast.plans import forecasting as plans
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.tables import store_days
from tests.brute_force import assert_valid_fits, to_epoch_days, least_squares_rmse
from tests.compare import assert_same_rows
from tests.helpers import (
    collect_column,
    day,
    make_df,
    read_reports_as_pandas,
    make_sales_df,
    series_rows,
)
from tests.odd_tables import PEAK_DAY

# The NaN prior makes the fit fail for any series long enough to have a changepoint.
NAN_CHANGEPOINT_MODEL = DemandModel(bend_scale=float("nan"))
SAWTOOTH_TREND = np.arange(60) + np.arange(60) % 5
LONG_AND_SHORT_SERIES = (
    series_rows(SAWTOOTH_TREND, "long"),
    series_rows(SAWTOOTH_TREND, "short")[-2:],
)


def read_fittable_reports(data_dir: str) -> pd.DataFrame:
    reports_by_series = read_reports_as_pandas(data_dir).groupby(SERIES_KEYS)
    return reports_by_series.filter(
        lambda group: len(group) >= 30 and group.date.notna().all()
    )


def absolute_error(pdf: pd.DataFrame, prediction_col: str) -> float:
    return (pdf[prediction_col] - pdf.units_sold).abs().sum()


def test_fits_all_eligible_series(spark, data_dir):
    fitted = plans.forecast_series_demand(spark, data_dir).toPandas()
    reports = read_fittable_reports(data_dir)
    assert len(fitted) == len(reports) == len(fitted.merge(reports))
    assert_valid_fits(fitted.merge(reports), SERIES_KEYS)


def test_splitting_oversized_series_preserves_fit(spark, splitting, odd_dir):
    assert_same_rows(
        *(plans.demand_anomalies(session, odd_dir) for session in (spark, splitting))
    )


def test_fit_report_includes_skip_reasons(spark, odd_dir):
    report = plans.series_fit_report(spark, odd_dir).toPandas().set_index(SERIES_KEYS)
    assert (
        report.row_count.to_dict()
        == read_reports_as_pandas(odd_dir).groupby(SERIES_KEYS).size().to_dict()
    )
    assert report.skip_reason["S2", "P1"] == "too few reports"
    assert report.skip_reason["S2", "P2"] == "undated report"
    assert report.fit_rmse["S1", "STEADY"] == 0
    assert report.converged.eq(True).equals(report.skip_reason.isna())


@pytest.mark.parametrize("session", ["spark", "splitting"])
def test_fit_failure_does_not_affect_other_series(request, session):
    sales_df = make_sales_df(request.getfixturevalue(session), *LONG_AND_SHORT_SERIES)
    report_df = forecasting.build_fit_report(
        forecasting.with_fitted_demand(sales_df, 2, NAN_CHANGEPOINT_MODEL)
    )
    skip_reasons = dict(report_df.select("product_id", "skip_reason").collect())
    assert skip_reasons["short"] is None and skip_reasons["long"].startswith(
        "fit failed"
    )


@pytest.mark.parametrize(
    "operator",
    [
        partial(forecasting.forecast_ahead, min_points=2),
        partial(forecasting.forecast_components, min_points=2),
        partial(forecasting.rolling_backtest, folds=1, horizon=1, min_points=1),
        partial(forecasting.forecast_totals_by, by=["product_id"], min_dates=2),
    ],
    ids=lambda operator: operator.func.__name__,
)
def test_fitting_operators_skip_and_report_failed_series(spark, operator):
    fit = partial(
        operator,
        make_sales_df(spark, *LONG_AND_SHORT_SERIES),
        model=NAN_CHANGEPOINT_MODEL,
    )
    assert {row.product_id for row in fit().collect()} == {"short"}
    (skipped,) = fit(keep_skipped=True).dropna(subset="skip_reason").collect()
    assert skipped.product_id == "long" and skipped.skip_reason.startswith("fit failed")


def test_preserves_minute_resolution_with_and_without_splitting(spark, splitting):
    start = datetime(2024, 1, 1)
    schema = "date timestamp_ntz, store_id string, product_id string, units_sold bigint"
    rows = [
        (start + timedelta(minutes=5 * n), "S", "P", 3 * n + n % 2) for n in range(600)
    ]
    unsplit_forecast, split_forecast = (
        collect_column(
            forecasting.forecast_series(make_df(session, rows, schema)),
            "forecast",
            "date",
        )
        for session in (spark, splitting)
    )
    np.testing.assert_allclose(np.diff(unsplit_forecast), 3, atol=0.1)
    np.testing.assert_allclose(split_forecast, unsplit_forecast, atol=1e-4)


def test_splitting_oversized_series_preserves_forecast(spark, splitting, odd_dir):
    sales_dfs = (store_days(session, odd_dir) for session in (spark, splitting))
    assert_same_rows(*map(forecasting.forecast_ahead, sales_dfs))


def test_yearly_seasonality_of_short_series_is_bounded_by_max_sales(spark, medium_dir):
    yearly = (
        plans.forecast_components(spark, medium_dir)
        .toPandas()
        .groupby(SERIES_KEYS)
        .yearly
    )
    max_units = (
        read_reports_as_pandas(medium_dir)
        .groupby(SERIES_KEYS)
        .units_sold.agg(lambda x: x.abs().max())
    )
    amplitudes = yearly.agg(lambda x: x.abs().max())[yearly.size() < 365]
    assert len(amplitudes) > 10 and (amplitudes <= max_units[amplitudes.index]).all()


def test_linear_trend_rmse_is_numerically_stable_for_large_values(spark):
    (trend,) = trends.fit_linear_trend(
        make_sales_df(spark, series_rows(10**9 + SAWTOOTH_TREND))
    ).collect()
    assert trend.rmse == pytest.approx(
        least_squares_rmse(np.arange(60.0), SAWTOOTH_TREND), rel=1e-6
    )


@pytest.mark.parametrize("session", ["spark", "splitting"])
def test_changepoint_detection_is_robust_to_promotions(request, session):
    elapsed_days = np.arange(730)
    noise = np.random.default_rng(0).normal(0, 3, 730)
    in_campaign = (elapsed_days >= 300) & (elapsed_days < 500)
    sales_df = make_sales_df(
        request.getfixturevalue(session),
        series_rows(200 - 0.3 * abs(elapsed_days - 400) + noise, "always", is_promo=1),
        series_rows(
            100 + 60 * in_campaign + noise,
            "campaign",
            is_promo=(2 * in_campaign).tolist(),
        ),
    )
    (changepoint,) = trends.detect_trend_changepoints(sales_df).collect()
    assert (
        changepoint.product_id == "always"
        and abs((changepoint.change_date - day(400)).days) <= 7
    )


def test_anomaly_scores_are_residuals_normalized_by_rmse(spark, odd_dir):
    result = plans.demand_anomalies(spark, odd_dir).toPandas()
    residual = result.units_sold - result.forecast
    rmse = (residual**2).groupby([result.store_id, result.product_id]).transform(
        "mean"
    ) ** 0.5
    np.testing.assert_allclose(
        result.score, (residual / rmse).where(rmse >= 0.01, 0), atol=1e-9
    )
    assert result.is_anomaly.any() and result.is_anomaly.equals(result.score.abs() > 3)


def test_components_sum_to_valid_fit(spark, data_dir):
    components = plans.forecast_components(spark, data_dir).toPandas()
    reports = read_fittable_reports(data_dir)
    assert len(components) == len(reports.drop_duplicates(SERIES_DAY_KEYS))
    np.testing.assert_allclose(
        components.trend + components.weekly + components.yearly, components.forecast
    )
    assert_valid_fits(reports.merge(components), SERIES_KEYS)
    by_weekday = components.assign(weekday=to_epoch_days(components.date) % 7).groupby(
        [*SERIES_KEYS, "weekday"]
    )
    np.testing.assert_allclose(
        by_weekday.weekly.min(), by_weekday.weekly.max(), atol=1e-9
    )
    weekly_effects = by_weekday.weekly.first().groupby(SERIES_KEYS)
    np.testing.assert_allclose(
        weekly_effects.sum()[weekly_effects.size() == 7], 0, atol=1e-7
    )


def test_total_forecast_covers_history_and_30_day_horizon(spark, data_dir):
    result = plans.forecast_total_demand(spark, data_dir).toPandas().sort_values("date")
    totals = (
        pd.read_parquet(f"{data_dir}/store_days.parquet")
        .groupby("date")
        .units_sold.sum()
    )
    history, future = result[:-30], result[-30:]
    assert dict(zip(history.date, history.total_units)) == totals.to_dict()
    assert list(future.date) == [
        totals.index[-1] + timedelta(days) for days in range(1, 31)
    ]
    assert future.total_units.isna().all() and np.isfinite(future.forecast).all()
    assert_valid_fits(history.assign(chain=1), ["chain"], "total_units")


def test_total_forecast_requires_at_least_two_dates(spark):
    with pytest.raises(ValueError, match="two dates"):
        forecasting.forecast_total(
            make_sales_df(spark, series_rows([1]), series_rows([2], "Q"))
        )


def test_category_prediction_intervals_meet_coverage_and_width_bounds(spark, data_dir):
    result = plans.forecast_category_demand(spark, data_dir).toPandas()
    assert result.forecast.between(result.forecast_low, result.forecast_high).all()
    assert set(result.total_units.isna().groupby(result.category).sum()) == {30}
    history = result.dropna()
    assert_valid_fits(history, ["category"], "total_units")
    assert (
        history.total_units.between(history.forecast_low, history.forecast_high).mean()
        >= 0.7
    )
    for _, group in history.groupby("category"):
        linear_rmse = least_squares_rmse(
            to_epoch_days(group.date), group.total_units.to_numpy()
        )
        assert (
            group.forecast_high - group.forecast_low
        ).mean() <= 0.01 + 4 * linear_rmse


def test_forecast_ahead_beats_mean_baseline_on_holdout(spark, data_dir):
    reports = read_reports_as_pandas(data_dir).dropna(subset="date")
    cutoff = reports.date.max() - timedelta(30)
    train_units = reports[reports.date <= cutoff].groupby(SERIES_KEYS).units_sold
    train_df = store_days(spark, data_dir).where(col("date") <= cutoff)
    forecasts = forecasting.forecast_ahead(train_df).toPandas()
    assert len(forecasts) == 30 * (train_units.size() >= 30).sum()
    holdout = (
        reports[reports.date > cutoff]
        .merge(forecasts)
        .join(train_units.mean().rename("usual"), SERIES_KEYS)
    )
    assert absolute_error(holdout, "forecast") <= 0.9 * absolute_error(holdout, "usual")


def test_forecast_ahead_starts_after_last_date_of_each_series(spark, odd_dir):
    forecasts = plans.forecast_series_ahead(spark, odd_dir).toPandas()
    steady = forecasts[forecasts.product_id == "STEADY"].sort_values("days_ahead")
    assert list(steady.date) == [day(offset) for offset in range(130, 160)]
    np.testing.assert_allclose(steady.forecast, 9)
    assert np.isfinite(forecasts.forecast).all()


def test_backtest_beats_baseline_without_data_leakage(spark, data_dir):
    result = plans.forecast_rolling_backtest(spark, data_dir).toPandas()
    last_date = read_reports_as_pandas(data_dir).date.dropna().max()
    assert {(last_date - cutoff).days for cutoff in result.cutoff_date} == {30, 60, 90}
    assert result.row_id.is_unique
    assert absolute_error(result, "forecast") <= 0.85 * absolute_error(
        result, "baseline"
    )

    cutoff = last_date - timedelta(60)
    perturbed_units = when(col("date") > cutoff, 999).otherwise(col("units_sold"))
    sales_df = store_days(spark, data_dir).withColumn("units_sold", perturbed_units)
    actual = forecasting.rolling_backtest(sales_df).toPandas().set_index("row_id")
    expected = result[result.cutoff_date <= cutoff].set_index("row_id")[
        ["baseline", "forecast"]
    ]
    pd.testing.assert_frame_equal(
        actual.loc[expected.index, expected.columns], expected
    )


def test_backtest_trains_on_reports_up_to_each_cutoff(spark, long_dir):
    reports = read_reports_as_pandas(long_dir).dropna(subset="date")
    expected = {}
    reports["day"] = to_epoch_days(reports.date)
    cutoffs = reports.day.max() - np.array([30, 60, 90])
    for cutoff, (_, group) in product(cutoffs, reports.groupby(SERIES_KEYS)):
        train = group[group.day <= cutoff]
        holdout = group[group.day.between(cutoff + 1, cutoff + 30)]
        if len(train) >= 365:
            history = History.from_reports(
                train.day.to_numpy(), train.units_sold.to_numpy()
            )
            forecast = fit_curve(history, FORECAST_MODEL).predict(
                holdout.day.to_numpy()
            )
            expected.update(zip(holdout.row_id, forecast))
    actual_df = plans.forecast_rolling_backtest(spark, long_dir).select(
        "row_id", "forecast"
    )
    assert expected and dict(actual_df.collect()) == pytest.approx(expected)


def test_detects_changepoint_only_in_series_with_trend_change(spark, long_dir):
    (changepoint,) = plans.trend_changepoints(spark, long_dir).collect()
    assert (
        changepoint.product_id == "PEAKED"
        and abs((changepoint.change_date - day(PEAK_DAY)).days) <= 21
    )
    assert changepoint.earliest_date <= day(PEAK_DAY) <= changepoint.latest_date
    assert (changepoint.slope_before, changepoint.slope_after) == pytest.approx(
        (0.2, -0.2), abs=0.03
    )
