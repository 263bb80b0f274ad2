"""Tests that run queries on small inputs and compare the output with hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfcast.operators.pairing import build_forecast_steps
from shelfcast.operators.replenishment import best_safety_factor
from shelfcast.plans import named_queries
from shelfcast.schema import TABLES
from tests.helpers import make_arrow_table, day, make_sales_df, series_rows

# A forecast of 10 gives a reorder point and order quantity of 24. Ending inventory is 15 (reorder), 5,
# 24 (stockout of 5, delivery), 14 (reorder) and 4. Costs: 6.2 holding, 5 stockout and 20 ordering.
STEADY = series_rows([10] * 5, inventory_level=25)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query: str, sales_rows: list[dict], expected: list[tuple], **tables: list
    ) -> None:
        rows_with_ids = [
            {"row_id": row_id, **record} for row_id, record in enumerate(sales_rows)
        ]
        for name, rows in {"store_days": rows_with_ids, **tables}.items():
            pq.write_table(
                make_arrow_table(rows, TABLES[name]), tmp_path / f"{name}.parquet"
            )
        actual = [
            tuple(row) for row in named_queries()[query](spark, str(tmp_path)).collect()
        ]
        assert len(actual) == len(expected)
        assert all(pytest.approx(row) in actual for row in expected), actual

    return assert_query_result


def test_monthly_revenue_growth(check):
    months = [
        date(2023, 1, 1),
        date(2023, 2, 1),
        *(date(2024, month, 1) for month in (1, 2, 3)),
    ]
    dates = [months[index].replace(day=9) for index in (0, 1, 2, 2, 3, 4)]
    sales_rows = series_rows(
        [2, 1, 3, 3, 4, 1], date=dates, price=[5, None, 5, 5, 2.5, 1]
    )
    metrics = [
        (10, 10, None, None),
        (0, 10, None, None),
        (30, 30, 10, 3),
        (10, 40, 0, None),
    ]
    expected = [
        ("S", month, *row)
        for month, row in zip(months, [*metrics, (1, 41, None, None)])
    ]
    check("monthly_revenue_growth", sales_rows, expected)


def test_forecast_coverage(check):
    forecasts = [(0, 1.0), (0, float("nan")), (0, None), (1, float("nan")), (5, 2.0)]
    plans = [
        (n, day(offset), "S", "P", None, None, value)
        for n, (offset, value) in enumerate(forecasts)
    ]
    sales_rows = series_rows([1] * 4, date=list(map(day, (0, 0, 1, 2))))
    check(
        "forecast_coverage",
        sales_rows,
        [("S", "P", 3, 1, 2, 1, 2 * 2)],
        plan_forecasts=plans,
    )


def test_replenishment_order_book(check):
    orders = [(1, day(0), 24, True, day(2), 5), (2, day(3), 24, False, None, 0)]
    check("replenishment_order_book", STEADY, [("S", "P", *order) for order in orders])


def test_best_safety_factor(check):
    # Every factor gives 5 stockout units and two orders. At 1.0, ending inventory is 15, 5, 20, 10 and 0.
    check("best_safety_factor", STEADY, [("S", "P", 1.0, 30, 5, 2, 31.2)])


def test_best_safety_factor_is_selected_from_candidates_only(spark):
    # At a safety factor of 2.0, ending inventory is 15, 5, 40, 30 and 20.
    best = best_safety_factor(
        build_forecast_steps(make_sales_df(spark, STEADY)), factors=[2.0, 3.0]
    )
    assert best.first()[2:] == pytest.approx((2.0, 36, 5, 2, 31.2))


def test_compare_reorder_policies(check):
    policies = [
        {"policy_id": 1},
        {"policy_id": 2, "initial_inventory": 100, "holding_cost": 1},
        {"policy_id": 3, "lead_time_days": 0},
    ]
    expected = [
        (1, True, 31.2, 5, 2, 0.9),
        (2, True, 350, 0, 0, 1),
        (3, False, *[None] * 4),
    ]
    check("compare_reorder_policies", STEADY, expected, reorder_policies=policies)


def test_series_grain_audit(check):
    sales_rows = series_rows(
        [1, 1, None, 0, 1, 1, 1], date=[*map(day, (0, 0, 1, 1, 5, 7)), None]
    )
    check(
        "series_grain_audit", sales_rows, [("S", "P", 7, 1, 4, 2, 1, 3 + 1, 3, False)]
    )


def test_fill_calendar_gaps(check):
    dates = list(map(day, (0, 0, 3, 5)))
    sales_rows = series_rows(
        [1, 3, 9, None], date=dates, inventory_level=[1, 10, 4, None]
    )
    daily_values = [
        (3, 10, False),
        (0, 7, True),
        (0, 7, True),
        (9, 4, False),
        (0, 0, True),
        (0, 0, False),
    ]
    check(
        "fill_calendar_gaps",
        sales_rows,
        [("S", "P", day(n), *row) for n, row in enumerate(daily_values)],
    )
