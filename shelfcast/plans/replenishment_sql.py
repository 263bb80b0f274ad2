"""DuckDB SQL for the replenishment queries, with the reorder policy as a recursive CTE."""

from shelfcast.plans.common_sql import (
    DEFAULT_RUNS_CTE,
    HISTORY_WITH_PLANS_CTE,
    HISTORY_WITH_RECENT_MEAN_CTE,
    HAS_SERIES_KEY,
    LEDGER_TOTALS,
    PLANS_CTE,
    REORDER_LEDGER_CTE,
)

_DISTINCT_SERIES = "(SELECT DISTINCT store_id, product_id FROM history)"

DEFAULT_REORDER_LEDGER = f"""
WITH RECURSIVE {HISTORY_WITH_PLANS_CTE}, {DEFAULT_RUNS_CTE}, {REORDER_LEDGER_CTE}
SELECT store_id, product_id, step, date, units_sold AS demand, forecast, start_inventory,
       sold AS sales, lost AS stockout_qty, order_qty, stock AS ending_inventory,
       stock / 10 AS holding_cost, lost::DOUBLE AS stockout_cost,
       if(order_qty > 0, 10, 0)::DOUBLE AS order_cost, cost_in_tenths / 10 AS total_cost
FROM ledger"""

REORDER_TOTALS = f"""
WITH RECURSIVE {HISTORY_WITH_PLANS_CTE}, {DEFAULT_RUNS_CTE}, {REORDER_LEDGER_CTE}
SELECT store_id, product_id, {LEDGER_TOTALS} FROM ledger GROUP BY ALL"""

FORECAST_ERROR_COST = f"""
WITH RECURSIVE {HISTORY_WITH_PLANS_CTE}, runs AS (
    SELECT 0 AS run_id, *, 2 AS lead_time, 1.2::DOUBLE AS factor, NULL::BIGINT AS opening,
           unnest([false, true]) AS foresight
    FROM {_DISTINCT_SERIES}
), {REORDER_LEDGER_CTE}
SELECT store_id, product_id,
       sum(cost_in_tenths) FILTER (NOT foresight) / 10 AS plan_cost,
       (sum(lost) FILTER (NOT foresight))::BIGINT AS plan_lost,
       sum(cost_in_tenths) FILTER (foresight) / 10 AS foresight_cost,
       (sum(lost) FILTER (foresight))::BIGINT AS foresight_lost
FROM ledger GROUP BY ALL"""

REORDER_SUGGESTIONS = f"""
WITH {HISTORY_WITH_RECENT_MEAN_CTE}, {PLANS_CTE}, latest AS (
    SELECT store_id, product_id, date AS last_date, date + 1 AS date, forecast AS recent_mean,
           greatest(inventory_level - units_sold, 0) AS on_hand
    FROM history WHERE {HAS_SERIES_KEY} AND date IS NOT NULL
    QUALIFY step = max(step) OVER (PARTITION BY store_id, product_id)
), newest_plans AS (
    SELECT store_id, product_id, date, arg_max(forecast, forecast_id) AS planned
    FROM plans WHERE forecast IS NOT NULL GROUP BY ALL
)
SELECT store_id, product_id, last_date, on_hand, coalesce(planned, recent_mean) AS forecast,
       planned IS NOT NULL AS from_plan,
       trunc((1.2::DOUBLE * forecast) * 2)::BIGINT AS reorder_point,
       if(on_hand < reorder_point, greatest(trunc((forecast * 2) * 1.2::DOUBLE), 1), 0)::BIGINT
           AS order_qty
FROM latest LEFT JOIN newest_plans USING (store_id, product_id, date)"""

REORDER_POLICY_COMPARISON = f"""
WITH RECURSIVE {HISTORY_WITH_RECENT_MEAN_CTE}, policies AS (
    SELECT policy_id AS run_id, coalesce(lead_time_days, 2) AS lead_time,
           coalesce(safety_stock_factor, 1.2) AS factor, initial_inventory AS opening,
           coalesce(holding_cost, 0.1) AS per_held, coalesce(stockout_cost, 1) AS per_lost,
           coalesce(order_cost, 10) AS per_order,
           lead_time >= 1 AND isfinite(factor) AND isfinite(per_held) AND isfinite(per_lost)
               AND isfinite(per_order) AS valid
    FROM reorder_policies
), runs AS (
    SELECT store_id, product_id, false AS foresight,
           unnest((SELECT list(policies) FROM policies WHERE valid), recursive := true)
    FROM {_DISTINCT_SERIES}
), {REORDER_LEDGER_CTE}
SELECT run_id AS policy_id, valid,
       CASE WHEN valid THEN coalesce(
           sum(stock * per_held + lost * per_lost + if(order_qty > 0, per_order, 0)), 0)
       END AS total_cost,
       CASE WHEN valid THEN coalesce(sum(lost), 0)::BIGINT END AS total_stockout,
       CASE WHEN valid THEN count(*) FILTER (order_qty > 0) END AS orders_placed,
       sum(sold) / nullif(sum(units_sold), 0) AS fill_rate
FROM policies LEFT JOIN ledger USING (run_id) GROUP BY run_id, valid"""

BEST_SAFETY_FACTOR = f"""
WITH RECURSIVE {HISTORY_WITH_RECENT_MEAN_CTE}, runs AS (
    SELECT *, 2 AS lead_time, run_id / 10 AS factor, NULL::BIGINT AS opening, false AS foresight
    FROM (SELECT *, unnest(generate_series(10, 30)) AS run_id FROM {_DISTINCT_SERIES})
), {REORDER_LEDGER_CTE}, totals AS (
    SELECT store_id, product_id, factor AS safety_stock_factor, {LEDGER_TOTALS}
    FROM ledger GROUP BY ALL
)
SELECT *, max(total_cost) FILTER (safety_stock_factor = 1.2::DOUBLE)
          OVER (PARTITION BY store_id, product_id) AS default_cost
FROM totals
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id ORDER BY total_cost, safety_stock_factor) = 1"""

LEAD_TIME_SENSITIVITY = f"""
WITH RECURSIVE {HISTORY_WITH_RECENT_MEAN_CTE}, runs AS (
    SELECT 0 AS run_id, *, unnest(generate_series(1, 30))::INT AS lead_time, 1.2::DOUBLE AS factor,
           NULL::BIGINT AS opening, false AS foresight
    FROM {_DISTINCT_SERIES}
), {REORDER_LEDGER_CTE}
SELECT store_id, lead_time AS lead_time_days, {LEDGER_TOTALS} FROM ledger GROUP BY ALL"""

POLICY_VERSUS_RECORDED_STOCK = f"""
WITH RECURSIVE {HISTORY_WITH_RECENT_MEAN_CTE}, {DEFAULT_RUNS_CTE}, {REORDER_LEDGER_CTE}
SELECT store_id, date_trunc('month', date)::DATE AS month_start, sum(lost)::BIGINT AS policy_lost,
       sum(stock)::BIGINT AS policy_held, sum(cost_in_tenths) / 10 AS policy_cost,
       sum(greatest(units_sold - inventory_level, 0))::BIGINT AS recorded_lost,
       sum(greatest(inventory_level - units_sold, 0))::BIGINT AS recorded_held
FROM ledger WHERE date IS NOT NULL GROUP BY ALL"""

REPLENISHMENT_ORDER_BOOK = f"""
WITH RECURSIVE {HISTORY_WITH_RECENT_MEAN_CTE}, {DEFAULT_RUNS_CTE}, {REORDER_LEDGER_CTE}
SELECT store_id, product_id,
       row_number() OVER (PARTITION BY store_id, product_id ORDER BY due) AS order_no,
       max(date) FILTER (order_qty > 0) AS order_date, max(order_qty) AS order_qty,
       bool_or(step = due) AS received, max(date) FILTER (step = due) AS receipt_date,
       coalesce(sum(lost) FILTER (ledger.order_qty = 0), 0)::BIGINT AS lost_while_open
FROM ledger WHERE step <= due GROUP BY store_id, product_id, due"""

FORECAST_REQUEST_ANSWERS = f"""
WITH {HISTORY_WITH_PLANS_CTE}
SELECT request_id, row_id, forecast_id, date, units_sold, forecast
FROM forecast_requests JOIN history USING (store_id, product_id)
WHERE (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)"""

REORDER_REQUEST_ANSWERS = f"""
WITH RECURSIVE {HISTORY_WITH_PLANS_CTE}, requests AS (
    SELECT request_id AS run_id, store_id, product_id, coalesce(lead_time_days, 2) AS lead_time,
           coalesce(safety_stock_factor, 1.2) AS factor, NULL::BIGINT AS opening,
           false AS foresight, lead_time >= 1 AND isfinite(factor) AS valid
    FROM reorder_requests
), runs AS (FROM requests WHERE valid), {REORDER_LEDGER_CTE},
totals AS (SELECT run_id, {LEDGER_TOTALS} FROM ledger GROUP BY run_id)
SELECT run_id AS request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN total_cost IS NULL THEN 'unknown' ELSE 'ok' END
           AS status,
       total_cost, total_stockout, orders_placed
FROM requests LEFT JOIN totals USING (run_id)"""
