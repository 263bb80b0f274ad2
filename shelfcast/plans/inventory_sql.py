"""DuckDB reference SQL for the inventory queries."""

from shelfcast.plans.common_sql import (
    HISTORY_WITH_PLANS_CTE,
    HAS_SERIES_KEY,
    DEDUPLICATED_DAYS_CTE,
    PLANS_CTE,
    SALES_CTE,
    VALUE_STATISTICS,
)

_POSITIONS_CTE = """
positions AS (
    SELECT row_id, forecast_id, date, store_id, product_id, category, region, units_sold,
           inventory_level, forecast, inventory_level - units_sold AS ending_inventory,
           inventory_level - forecast AS forecast_ending_inventory,
           ending_inventory < 0 AS stockout,
           ending_inventory > 2 * (SELECT avg(units_sold) FROM history) AS overstock
    FROM history
)"""

_KPI_AGGREGATES = """
    count(*) FILTER (stockout) / count(*) AS stockout_rate,
    count(*) FILTER (overstock) / count(*) AS overstock_rate,
    coalesce(sum(units_sold), 0)::BIGINT AS total_sales,
    coalesce(sum(forecast), 0) AS total_forecast, avg(ending_inventory) AS avg_inventory"""

_KPIS_AT_ALL_LEVELS = f"""
SELECT 'product' AS kpi_level, store_id, product_id, NULL AS category, NULL AS region, {_KPI_AGGREGATES}
FROM positions WHERE {HAS_SERIES_KEY} GROUP BY store_id, product_id
UNION ALL
SELECT 'category', NULL, NULL, category, NULL, {_KPI_AGGREGATES}
FROM positions WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'region', NULL, NULL, NULL, region, {_KPI_AGGREGATES}
FROM positions WHERE region IS NOT NULL GROUP BY region"""

INVENTORY_POSITIONS = f"WITH {HISTORY_WITH_PLANS_CTE}, {_POSITIONS_CTE} FROM positions"

SERIES_KPIS = f"""
WITH {HISTORY_WITH_PLANS_CTE}, {_POSITIONS_CTE}
SELECT store_id, product_id, {_KPI_AGGREGATES} FROM positions WHERE {HAS_SERIES_KEY} GROUP BY ALL"""

INVENTORY_KPI_TABLES = (
    f"WITH {HISTORY_WITH_PLANS_CTE}, {_POSITIONS_CTE} {_KPIS_AT_ALL_LEVELS}"
)

KPI_TABLES_WITHOUT_FALLBACK = f"""
WITH {PLANS_CTE}, history AS (
    SELECT * REPLACE (coalesce(inventory_level, 0) AS inventory_level)
    FROM store_days LEFT JOIN plans USING (date, store_id, product_id)
), {_POSITIONS_CTE} {_KPIS_AT_ALL_LEVELS}"""

MONTHLY_KPI_CUBE = f"""
WITH {SALES_CTE}, reports AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start, inventory_level - units_sold AS stock,
           2 * avg(units_sold) OVER () AS threshold
    FROM sales
)
SELECT month_start, region, category, count(*) AS row_count,
       avg((stock < 0)::INT) AS stockout_rate, avg((stock > threshold)::INT) AS overstock_rate,
       sum(units_sold)::BIGINT AS total_sales, sum(units_sold * price) AS revenue,
       avg(stock) AS avg_inventory
FROM reports GROUP BY CUBE (month_start, region, category)
HAVING count(*) > 0 AND (month_start IS NULL) = (grouping(month_start) = 1)
   AND (region IS NULL) = (grouping(region) = 1)
   AND (category IS NULL) = (grouping(category) = 1)"""

SERIES_SUMMARY = f"""
WITH {HISTORY_WITH_PLANS_CTE}, numbers AS (
    SELECT store_id, product_id, date - DATE '1970-01-01' AS date, units_sold, inventory_level,
           forecast
    FROM history WHERE {HAS_SERIES_KEY}
)
SELECT store_id, product_id, column_name, {VALUE_STATISTICS}
FROM numbers
UNPIVOT INCLUDE NULLS (value FOR column_name IN (date, units_sold, inventory_level, forecast))
GROUP BY store_id, product_id, column_name"""

CURRENT_OVERSTOCK_VALUE = f"""
WITH {SALES_CTE}, latest AS (
    SELECT *, inventory_level - units_sold - 2 * (SELECT avg(units_sold) FROM sales) AS excess
    FROM sales WHERE {HAS_SERIES_KEY} AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id ORDER BY date DESC, row_id DESC) = 1
)
SELECT store_id, count(*) AS series_count, count(*) FILTER (excess > 0) AS overstocked_count,
       coalesce(sum(excess) FILTER (excess > 0), 0) AS excess_units,
       coalesce(sum(excess * price) FILTER (excess > 0), 0) AS excess_value
FROM latest GROUP BY store_id"""

STOCKOUT_SPELLS = f"""
WITH {DEDUPLICATED_DAYS_CTE}, stockouts AS (
    SELECT *, date - 1 IS DISTINCT FROM
              lag(date) OVER (PARTITION BY store_id, product_id ORDER BY date) AS opens
    FROM days WHERE units_sold > inventory_level
), spells AS (
    SELECT *, max(date) FILTER (opens) OVER (PARTITION BY store_id, product_id ORDER BY date)
              AS start_date
    FROM stockouts
)
SELECT store_id, product_id, start_date, max(date) AS end_date, count(*) AS day_count,
       sum(units_sold - inventory_level)::BIGINT AS shortfall
FROM spells GROUP BY ALL"""

WORST_STOCKOUT_PRODUCTS = f"""
WITH {SALES_CTE}, rates AS (
    SELECT store_id, product_id,
           count(*) FILTER (units_sold > inventory_level) / count(*) AS stockout_rate,
           sum(greatest(units_sold - inventory_level, 0))::BIGINT AS shortfall
    FROM sales WHERE {HAS_SERIES_KEY} GROUP BY ALL HAVING count(*) >= 30 AND shortfall > 0
)
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY stockout_rate DESC, product_id)
           AS position,
       product_id, stockout_rate, shortfall
FROM rates QUALIFY position <= 5"""

TOP_STOCKOUT_PRODUCTS = f"""
WITH {SALES_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id) AS position, product_id,
       count(*) AS stockout_rows
FROM sales WHERE product_id IS NOT NULL AND units_sold > inventory_level
GROUP BY product_id QUALIFY position <= 20"""

STOCKOUTS_COVERABLE_BY_TRANSFER = f"""
WITH {DEDUPLICATED_DAYS_CTE}
SELECT date, region, product_id, count(*) FILTER (units_sold > inventory_level) AS short_stores,
       sum(greatest(units_sold - inventory_level, 0))::BIGINT AS shortfall,
       count(*) FILTER (units_sold < inventory_level) AS spare_stores,
       sum(greatest(inventory_level - units_sold, 0))::BIGINT AS spare_units,
       least(shortfall, spare_units) AS coverable_units
FROM days WHERE region IS NOT NULL GROUP BY date, region, product_id HAVING short_stores > 0"""
