"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from shelfcast.plans.common_sql import (
    DEFAULT_RUNS_CTE,
    FORECAST_PAIRS_CTE,
    HAS_SERIES_KEY,
    LEDGER_TOTALS,
    REORDER_LEDGER_CTE,
    SALES_CTE,
)

DAILY_UNITS_AND_LATE_ROWS = f"""
WITH {SALES_CTE}
SELECT date, category, count(*) AS row_count, sum(units_sold)::BIGINT AS total_units,
       count(*) FILTER (received_at::DATE > date + 1) AS late_rows
FROM sales WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

ROLLING_WEEK_UNITS = f"""
WITH {SALES_CTE}, windowed AS (
    SELECT *, date - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day
    FROM sales WHERE date IS NOT NULL AND store_id IS NOT NULL
)
SELECT store_id, first_day, first_day + 6 AS last_day, count(*) AS row_count,
       sum(units_sold)::BIGINT AS total_units,
       avg((units_sold > inventory_level)::INT) AS stockout_rate
FROM windowed GROUP BY store_id, first_day"""

LATEST_STOCK = f"""
WITH {SALES_CTE}
SELECT store_id, product_id, row_id, date, inventory_level, units_sold,
       inventory_level - units_sold AS ending_inventory, ending_inventory < 0 AS stockout,
       count(*) OVER series AS report_count
FROM sales WHERE {HAS_SERIES_KEY} AND date IS NOT NULL
WINDOW series AS (PARTITION BY store_id, product_id)
QUALIFY row_number() OVER (series ORDER BY date DESC, row_id DESC) = 1"""

REGION_KPIS = f"""
WITH {SALES_CTE}
SELECT region, avg((units_sold > inventory_level)::INT) AS stockout_rate,
       avg((inventory_level - units_sold > 2 * (SELECT avg(units_sold) FROM sales))::INT)
           AS overstock_rate,
       sum(units_sold)::BIGINT AS total_sales, avg(inventory_level - units_sold) AS avg_inventory
FROM sales WHERE region IS NOT NULL GROUP BY region"""

DAILY_FORECAST_ERROR = f"""
WITH {FORECAST_PAIRS_CTE}
SELECT date, count(*) AS n, sum(units_sold)::BIGINT AS total_units, sum(forecast) AS total_forecast,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM pairs GROUP BY date"""

LIVE_REORDER_STATE = f"""
WITH RECURSIVE {SALES_CTE}, in_order AS (
    SELECT *, count(*) OVER series AS received FROM sales
    WINDOW series AS (PARTITION BY store_id, product_id)
    QUALIFY date > coalesce(max(date) OVER (
        series ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), DATE '-infinity')
), history AS (
    SELECT *, avg(units_sold) OVER recent AS forecast, row_number() OVER recent AS step
    FROM in_order
    WINDOW recent AS (PARTITION BY store_id, product_id ORDER BY row_id ROWS 6 PRECEDING)
), {DEFAULT_RUNS_CTE}, {REORDER_LEDGER_CTE}
SELECT store_id, product_id, max(date) AS last_date, arg_max(stock, step) AS ending_inventory,
       arg_max(open_qty, step) AS open_order_qty, {LEDGER_TOTALS},
       max(received) - count(*) AS skipped_rows
FROM ledger GROUP BY store_id, product_id"""
