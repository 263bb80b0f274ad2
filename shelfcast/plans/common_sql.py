"""Common table expressions shared by the DuckDB reference queries."""

# ``sales``: daily sales records, with null counts and null or non-finite prices replaced by 0.
SALES_CTE = """
sales AS (
    SELECT * REPLACE (
        coalesce(units_sold, 0) AS units_sold,
        coalesce(inventory_level, 0) AS inventory_level,
        CASE WHEN isfinite(price) THEN price ELSE 0 END AS price)
    FROM store_days
)"""

HAS_SERIES_KEY = "store_id IS NOT NULL AND product_id IS NOT NULL"

# ``days``: sales deduplicated to the latest record per series and date.
DEDUPLICATED_DAYS_CTE = f"""{SALES_CTE},
days AS (
    SELECT * FROM sales WHERE {HAS_SERIES_KEY} AND date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY store_id, product_id, date)
)"""

# ``plans``: the planning system's forecasts, with non-finite values replaced by null.
PLANS_CTE = """
plans AS (
    SELECT forecast_id, date, store_id, product_id,
           CASE WHEN isfinite(forecast) THEN forecast END AS forecast
    FROM plan_forecasts
)"""

# ``pairs``: each sales record joined to every non-null forecast for the same series and date.
FORECAST_PAIRS_CTE = f"""{SALES_CTE}, {PLANS_CTE},
pairs AS (
    SELECT *, forecast - units_sold AS error
    FROM sales JOIN plans USING (date, store_id, product_id)
    WHERE forecast IS NOT NULL
)"""

# ``history``: sales left-joined to plan forecasts and numbered within each series.
# Missing forecasts fall back to the rolling mean.
HISTORY_WITH_PLANS_CTE = f"""{SALES_CTE}, {PLANS_CTE},
history AS (
    SELECT * REPLACE (
               CASE WHEN {HAS_SERIES_KEY} THEN coalesce(forecast, avg(units_sold) OVER recent) END
               AS forecast),
           row_number() OVER recent AS step
    FROM sales LEFT JOIN plans USING (date, store_id, product_id)
    WINDOW recent AS (
        PARTITION BY store_id, product_id ORDER BY date NULLS LAST, row_id, forecast_id
        ROWS 6 PRECEDING)
)"""

# ``history``: a variant that always uses the rolling mean as the forecast.
HISTORY_WITH_RECENT_MEAN_CTE = f"""{SALES_CTE},
history AS (
    SELECT *, avg(units_sold) OVER recent AS forecast, row_number() OVER recent AS step
    FROM sales
    WINDOW recent AS (
        PARTITION BY store_id, product_id ORDER BY date NULLS LAST, row_id ROWS 6 PRECEDING)
)"""

# ``ledger``: simulates the reorder policy over ``history`` for each row of ``runs``, which has
# run_id, store_id, product_id, lead_time, factor, opening (null to use the recorded inventory) and
# foresight. An open order is tracked by its quantity and the step at which it is due.
REORDER_LEDGER_CTE = """
replay AS (
    SELECT run_id, store_id, product_id, lead_time, factor, foresight, 0::BIGINT AS step,
           0::BIGINT AS start_inventory, 0::BIGINT AS sold, 0::BIGINT AS order_qty,
           coalesce(opening, inventory_level)::BIGINT AS stock,
           0::BIGINT AS open_qty, 0::BIGINT AS due
    FROM runs JOIN history USING (store_id, product_id)
    WHERE step = 1
    UNION ALL
    SELECT run_id, store_id, product_id, lead_time, factor, foresight, today,
           stock, served, ordered,
           stock - served + CASE WHEN due = today THEN open_qty ELSE 0 END,
           CASE WHEN due > today THEN open_qty ELSE ordered END,
           CASE WHEN ordered > 0 THEN today + lead_time ELSE due END
    FROM (
        SELECT r.*, h.step AS today, least(r.stock, h.units_sold) AS served,
               CASE WHEN r.foresight THEN h.units_sold::DOUBLE ELSE h.forecast END AS f,
               CASE WHEN r.open_qty = 0 AND r.stock - served < trunc((r.factor * f) * r.lead_time)
                    THEN greatest(trunc((f * r.lead_time) * r.factor), 1)::BIGINT
                    ELSE 0 END AS ordered
        FROM replay r JOIN history h
          ON h.store_id = r.store_id AND h.product_id = r.product_id AND h.step = r.step + 1
    )
),
ledger AS (
    SELECT *, units_sold - sold AS lost,
           stock + 10 * lost + 100 * (order_qty > 0)::INT AS cost_in_tenths
    FROM replay JOIN history USING (store_id, product_id, step)
)"""

# ``runs``: the default reorder policy for every series.
DEFAULT_RUNS_CTE = """
runs AS (
    SELECT DISTINCT 0 AS run_id, store_id, product_id, 2 AS lead_time, 1.2::DOUBLE AS factor,
           NULL::BIGINT AS opening, false AS foresight
    FROM history
)"""

LEDGER_TOTALS = """
    sum(cost_in_tenths) / 10 AS total_cost, sum(lost)::BIGINT AS total_stockout,
    count(*) FILTER (order_qty > 0) AS orders_placed"""

# Summary statistics of ``value``. The enclosing query must group by ``column_name``.
VALUE_STATISTICS = """
    count(value) AS n, avg(value) AS mean,
    CASE WHEN column_name <> 'date' THEN stddev_samp(value) END AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""
