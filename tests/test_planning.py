"""Tests for selected-model forecasts, planned orders and the end-to-end planning job."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfcast.jobs import plan
from shelfcast.kernels.demand_curve import IN_SAMPLE_MODEL, History, fit_curve
from shelfcast.operators import forecasting, planning
from shelfcast.operators.series import get_latest_inventory
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.csv import read_table_csv
from shelfcast.sources.tables import store_days, table_path
from tests.compare import assert_same_rows
from tests.helpers import (
    day,
    make_df,
    read_reports_as_pandas,
    make_sales_df,
    series_rows,
)

MODEL_CHOICES_SCHEMA = "store_id string, product_id string, model string, settings string, skip_reason string"
FORECAST_COLUMNS = ("forecast", "forecast_ending_inventory")


def write_sales(sales, tmp_path) -> str:
    sales.write.parquet(path := str(tmp_path / "sales"))
    return path


def test_selected_models_beat_recent_mean_on_holdout(spark, medium_dir, tmp_path):
    sales = store_days(spark, medium_dir).fillna({"units_sold": 0})
    is_training = col("date") <= sales.agg(F.max("date")).first()[0] - timedelta(30)
    output_dir = str(tmp_path / "out")
    forecasts = plan.forecast_with_chosen_models(
        spark, write_sales(sales.where(is_training), tmp_path), output_dir
    )
    inventory = get_latest_inventory(sales.where(is_training), 7)
    assert (
        forecasts.select(*SERIES_DAY_KEYS).distinct().count() == 30 * inventory.count()
    )

    holdout = (
        sales.where(~is_training)
        .join(forecasts, SERIES_DAY_KEYS)
        .join(inventory, SERIES_KEYS)
    )
    error_exprs = [
        expr(f"sum(abs({name} - units_sold))") for name in ("forecast", "recent_mean")
    ]
    model_error, baseline_error = holdout.agg(*error_exprs).first()
    assert model_error < 0.95 * baseline_error

    model_choices = spark.read.parquet(f"{output_dir}/model_choices.parquet").fillna(
        {"model": "fallback"}
    )
    assert_same_rows(
        forecasts.select(*SERIES_KEYS, "model").distinct(),
        model_choices.select(*SERIES_KEYS, "model"),
    )
    fallbacks = read_table_csv(spark, f"{output_dir}/chosen_forecast_fallbacks.csv")
    assert fallbacks.count() == model_choices.where("model = 'fallback'").count()


def test_pooled_model_forecasts_weekly_seasonality_and_failed_models_fall_back(spark):
    def failing_model(history, day):
        raise ArithmeticError("made up")

    weekly_units = [10, 20, 30, 40, 50, 60, 70]
    models = {
        ("own", "fails"): failing_model,
        ("own", "wild"): lambda history, day: day * np.inf,
    }
    model_choices = [
        ("S", "weekly", "pooled", "linear", None),
        ("S", "fails", "own", "fails", None),
        ("S", "wild", "own", "wild", None),
        ("S", "short", None, None, "too few reports"),
    ]
    fallback_series = [
        series_rows([99, None, 1, 2, 3, 4, 5, 6], product)
        for _, product, *_ in model_choices[1:]
    ]
    sales = make_sales_df(
        spark, series_rows((weekly_units * 30)[:200], "weekly"), *fallback_series
    )
    forecasts = planning.forecast_with_selected_models(
        sales, make_df(spark, model_choices, MODEL_CHOICES_SCHEMA), models=models
    )
    by_product = {row.product_id: row for row in forecasts.collect()}
    assert by_product.pop("weekly").outlook == pytest.approx(
        (weekly_units * 40)[200:230], abs=1
    )
    assert all(
        (row.model, row.outlook) == ("fallback", [3.0] * 30)
        for row in by_product.values()
    )
    assert {product: row.fallback_reason for product, row in by_product.items()} == {
        "fails": "fit failed: made up",
        "wild": "no finite forecast",
        "short": "too few reports",
    }


def test_replenishment_plan_matches_hand_computed_example(spark, tmp_path):
    # A daily forecast of 2.5 gives a reorder point and order quantity of 6; 7 units are on hand.
    source = write_sales(
        make_sales_df(spark, series_rows([2, 3], inventory_level=10)), tmp_path
    )
    daily_plan = plan.plan_replenishment(spark, source, str(tmp_path), horizon=6)
    assert sorted(row[2:] for row in daily_plan.collect()) == [
        (day(2), 2.5, 0.0, 6, day(4), 4.5),
        (day(3), 2.5, 0.0, 0, None, 2.0),
        (day(4), 2.5, 0.5, 0, None, 6.0),
        (day(5), 2.5, 0.0, 6, day(7), 3.5),
        (day(6), 2.5, 0.0, 0, None, 1.0),
        (day(7), 2.5, 1.5, 0, None, 6.0),
    ]
    orders = read_table_csv(spark, str(tmp_path / "planned_orders.csv"))
    assert sorted(row[2:] for row in orders.collect()) == [
        (day(2), 6, day(4)),
        (day(5), 6, day(7)),
    ]
    with pytest.raises(ValueError, match="lead time"):
        plan.plan_replenishment(spark, source, str(tmp_path), lead_time_days=0)


def test_replenishment_plans_match_reference_simulation(spark, data_dir, tmp_path):
    daily_plan = plan.plan_replenishment(
        spark, table_path(data_dir, "store_days"), str(tmp_path), 3, 1.1
    )
    forecasts = forecasting.forecast_ahead(store_days(spark, data_dir)).select(
        *SERIES_DAY_KEYS, "forecast"
    )
    assert_same_rows(
        daily_plan.join(forecasts, SERIES_KEYS, "left_semi").select(*forecasts.columns),
        forecasts,
    )

    sales_pdf = (
        read_reports_as_pandas(data_dir)
        .dropna(subset="date")
        .sort_values(["date", "row_id"])
    )
    plans_by_series = daily_plan.toPandas().sort_values("date").groupby(SERIES_KEYS)
    for key, history in sales_pdf.groupby(SERIES_KEYS):
        latest, series_plan = history.iloc[-1], plans_by_series.get_group(key)
        assert list(series_plan.date) == [
            latest.date + timedelta(n) for n in range(1, 31)
        ]
        stock = max(float(latest.inventory_level - latest.units_sold), 0.0)
        open_orders = {}
        for row in series_plan.itertuples():
            demand, order_qty = max(row.forecast, 0.0), 0
            sold = min(stock, demand)
            stock -= sold
            if not open_orders and stock < int((1.1 * row.forecast) * 3):
                order_qty = open_orders[row.date + timedelta(3)] = max(
                    int((row.forecast * 3) * 1.1), 1
                )
            stock += open_orders.pop(row.date, 0)
            actual = row.stockout_qty, row.order_qty, row.ending_inventory
            assert actual == (demand - sold, order_qty, stock)


@pytest.mark.parametrize("session", ["spark", "splitting"])
def test_skip_missing_excludes_null_units_from_fit(request, session):
    units = [
        None if n % 3 == 0 or n > 90 else 50 + n + n % 7 + n * n % 5 for n in range(100)
    ]
    sparse_rows = series_rows([4, *[None] * 99], "sparse")
    sales = make_sales_df(
        request.getfixturevalue(session), series_rows(units), sparse_rows
    )
    fitted = sorted(forecasting.with_fitted_demand(sales, skip_missing=True).collect())
    observed_days = np.array(
        [(day(n) - day(0)).days for n, sold in enumerate(units) if sold is not None]
    )
    start = np.datetime64(day(0)).astype(float)
    curve = fit_curve(
        History.from_reports(
            start + observed_days, np.array(units, float)[observed_days]
        ),
        IN_SAMPLE_MODEL,
    )
    expected = curve.predict(start + np.arange(100))
    assert [row.forecast for row in fitted[:100]] == pytest.approx(expected, rel=1e-3)
    assert [row.units_sold for row in fitted[:100]] == units
    assert {(row.forecast, row.skip_reason) for row in fitted[100:]} == {
        (None, "too few known units")
    }
