"""DuckDB SQL for the series queries."""

from shelfcast.plans.common_sql import HAS_SERIES_KEY, DEDUPLICATED_DAYS_CTE, PLANS_CTE

SORTED_STORE_DAYS = """
SELECT row_id,
       row_number() OVER (
           ORDER BY store_id NULLS LAST, product_id NULLS LAST, date NULLS LAST, row_id
       ) AS position,
       store_id, product_id, date, units_sold, inventory_level
FROM store_days"""

STORE_PRODUCT_LISTS = f"""
WITH stores AS (
    SELECT store_id, row_number() OVER (ORDER BY store_id) AS store_position
    FROM store_days WHERE store_id IS NOT NULL GROUP BY store_id
), products AS (
    SELECT store_id, product_id,
           row_number() OVER (PARTITION BY store_id ORDER BY product_id) AS product_position
    FROM store_days WHERE {HAS_SERIES_KEY} GROUP BY store_id, product_id
)
SELECT store_id, product_id, store_position, product_position
FROM stores LEFT JOIN products USING (store_id)"""

SERIES_WITH_ENOUGH_HISTORY = f"""
SELECT row_id, date, store_id, product_id, units_sold,
       count(*) OVER (PARTITION BY store_id, product_id) AS series_rows
FROM store_days WHERE {HAS_SERIES_KEY} QUALIFY series_rows >= 30"""

FIRST_SERIES_TRIAL = f"""
SELECT row_id, dense_rank() OVER (ORDER BY store_id, product_id) AS series_position,
       store_id, product_id, date, units_sold
FROM store_days WHERE {HAS_SERIES_KEY}
QUALIFY series_position <= 20 AND count(*) OVER (PARTITION BY store_id, product_id) >= 30"""

FIRST_ROW_SERIES_CHART = f"""
WITH {PLANS_CTE}, chosen AS (SELECT store_id, product_id FROM store_days ORDER BY row_id LIMIT 1)
SELECT row_id, forecast_id, store_id, product_id, date, units_sold, forecast
FROM store_days JOIN chosen USING (store_id, product_id)
LEFT JOIN plans USING (date, store_id, product_id)"""

FIRST_ATTRIBUTES = f"""
SELECT row_id, date, store_id, product_id,
       first_value(category) OVER series AS category, first_value(region) OVER series AS region
FROM store_days WHERE {HAS_SERIES_KEY}
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date NULLS LAST, row_id)"""

SERIES_GRAIN_AUDIT = f"""
WITH days AS (
    SELECT store_id, product_id, date, count(*) AS reports,
           count(DISTINCT [units_sold, inventory_level]) AS versions,
           date - lag(date) OVER (PARTITION BY store_id, product_id ORDER BY date) - 1 AS gap
    FROM store_days WHERE {HAS_SERIES_KEY} GROUP BY store_id, product_id, date
)
SELECT store_id, product_id, sum(reports)::BIGINT AS row_count,
       coalesce(sum(reports) FILTER (date IS NULL), 0)::BIGINT AS null_dates,
       count(date) AS distinct_dates, count(date) FILTER (reports > 1) AS repeated_dates,
       count(date) FILTER (versions > 1) AS conflicting_dates,
       coalesce(max(date) - min(date) + 1 - count(date), 0) AS missing_days,
       coalesce(max(gap), 0) AS longest_gap, row_count >= 30 AND null_dates = 0 AS can_fit
FROM days GROUP BY store_id, product_id"""

CALENDAR_WITHOUT_GAPS = f"""
WITH {DEDUPLICATED_DAYS_CTE}, calendar AS (
    SELECT store_id, product_id,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY store_id, product_id
)
SELECT c.store_id, c.product_id, c.date, if(c.date = d.date, units_sold, 0) AS units_sold,
       if(c.date = d.date, inventory_level, greatest(inventory_level - d.units_sold, 0))
           AS inventory_level,
       c.date <> d.date AS is_gap
FROM calendar c
ASOF JOIN days d ON c.store_id = d.store_id AND c.product_id = d.product_id AND c.date >= d.date"""
