"""Example-based tests for the relational operators."""

import pytest
from pyspark.sql.functions import lit

from shelfcast.operators import (
    exploration,
    forecasting,
    pairing,
    replenishment,
    series,
)
from shelfcast.operators.ordering import forward_fill
from shelfcast.schema import SERIES_DAY_KEYS, TABLES
from tests.compare import assert_same_rows
from tests.helpers import collect_column, day, make_df, make_sales_df, series_rows


def test_lookup_filters_dates_after_computing_fallback_forecast(spark):
    sales_df = make_sales_df(
        spark, series_rows(range(1, 9)), series_rows([50] * 9, "other")
    )
    result_df = pairing.lookup_forecast(
        pairing.fill_forecast(sales_df), "S", "P", "2024-01-03", day(3)
    )
    assert result_df.collect() == [(day(2), 3, 2.0), (day(3), 4, 2.5)]


def test_forward_fill_handles_large_id_gaps(spark):
    ids = [-(2**63), -1, 2**16, 2**17, 2**41, 2**42, 2**63 - 1]
    weather = [None, "Sun", None, None, None, "Rain", None]
    df = make_df(spark, list(zip(ids, weather)), "row_id bigint, weather string")
    filled = collect_column(forward_fill(df, "weather", ["row_id"]), "weather")
    assert filled == [None, "Sun", "Sun", "Sun", "Sun", "Rain", "Rain"]


def test_box_plot_whiskers_do_not_end_inside_iqr(spark):
    sales_df = make_sales_df(spark, series_rows([1, 2, 3, 10], weather="Sun"))
    assert exploration.sales_distribution(sales_df).first() == (
        "Sun",
        4,
        1.75,
        2.5,
        4.75,
        1,
        4.75,
        1,
    )


@pytest.mark.parametrize(
    "limit, positions", [(1, set()), (2, {2}), (0, {2, 3}), (None, {2, 3})]
)
def test_short_series_are_dropped_after_applying_limit(spark, limit, positions):
    sales_df = make_sales_df(
        spark, *map(series_rows, ([1] * 29, [1] * 30, [1] * 31), "ABC")
    )
    assert (
        set(
            collect_column(
                series.select_first_series(sales_df, limit, 30), "series_position"
            )
        )
        == positions
    )


def test_stores_and_products_are_listed_in_order(spark):
    keys = [("b", "S2"), ("a", "S2"), (None, "S2"), ("c", "S1"), ("d", None)]
    sales_df = make_sales_df(spark, *(series_rows([1, 1], *key) for key in keys))
    assert series.list_stores(sales_df).collect() == [("S1",), ("S2",)]
    assert series.list_products(sales_df, "S2").collect() == [("a",), ("b",)]


def test_attach_forecast_overwrites_existing_forecast_column(spark):
    sales_df = make_sales_df(spark, series_rows([5] * 30)).withColumn(
        "forecast", lit(99.0)
    )
    joined_df = pairing.attach_forecast(sales_df, forecasting.forecast_series(sales_df))
    assert collect_column(joined_df, "forecast") == [5] * 30


def test_suggest_reorders_accepts_forecast_ahead_output(spark):
    sales_df = make_sales_df(spark, series_rows([10] * 30, inventory_level=15))
    row = replenishment.suggest_reorders(
        sales_df, forecasting.forecast_ahead(sales_df)
    ).first()
    assert (row.from_plan, row.on_hand, row.order_qty) == (True, 5, 24)


def test_file_order_accepts_any_position_column_and_raises_if_missing(spark):
    sales_df = make_sales_df(spark, series_rows([1, 1], weather=["Sun", None]))
    renamed_df = sales_df.withColumnRenamed("row_id", "line_id")
    for fill_fn in (exploration.sales_features, exploration.fill_weather_by_store):
        assert collect_column(fill_fn(renamed_df), "weather", order_by="line_id") == [
            "Sun",
            "Sun",
        ]
    with pytest.raises(ValueError, match="which came first"):
        series.deduplicate_daily_reports(sales_df.drop("row_id"))


def test_calendar_with_zero_horizon_contains_only_observed_dates(spark):
    sales_df = make_sales_df(spark, series_rows([1, 1]), series_rows([1], "Q"))
    calendar_df = forecasting.build_forecast_calendar(sales_df, horizon=0)
    assert sorted(calendar_df.collect()) == [(day(0), False), (day(1), False)]


def test_skew_join_on_duplicate_keys_matches_plain_join(splitting):
    sales_dates = [day(0)] * 30 + [day(1)] * 3 + [day(2)] + [None] * 20
    sales_df = make_sales_df(splitting, series_rows(range(54), date=sales_dates))
    plan_dates = [day(0)] * 4 + [day(1)] * 50 + [day(3), None]
    plan_rows = [
        (n, date, "S", "P", None, None, n) for n, date in enumerate(plan_dates)
    ]
    plans_df = make_df(splitting, plan_rows, TABLES["plan_forecasts"]).drop(
        "category", "region"
    )
    joined_df = pairing.attach_forecast(sales_df, plans_df)
    assert_same_rows(
        joined_df,
        sales_df.join(plans_df, SERIES_DAY_KEYS, "left").select(*joined_df.columns),
    )
