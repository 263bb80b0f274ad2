"""DuckDB reference SQL for the exploration queries."""

from shelfcast.plans.common_sql import HAS_SERIES_KEY, SALES_CTE, VALUE_STATISTICS
from shelfcast.schema import TABLES


def _build_column_profile_sql(table: str, column: str, data_type: str) -> str:
    data_type = data_type.removesuffix("_ntz")
    metadata = f"'{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type"
    if data_type in ("string", "boolean"):
        return f"""
            SELECT {metadata}, coalesce(sum(copies), 0)::BIGINT AS n, count(*) AS distinct_count,
                   first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
            FROM (SELECT {column}::VARCHAR AS value, count(*) AS copies FROM {table}
                  WHERE {column} IS NOT NULL GROUP BY ALL)"""
    is_temporal = data_type in ("date", "timestamp")
    value_expr = (
        f"epoch_us({column}::TIMESTAMP) / 86400e6"
        if is_temporal
        else f"{column}::DOUBLE"
    )
    return f"""
        SELECT * REPLACE (if({is_temporal}, NULL, std) AS std) FROM (
            SELECT about.*, {VALUE_STATISTICS}
            FROM (SELECT {metadata}) about
            LEFT JOIN (SELECT {value_expr} AS value FROM {table}) ON isfinite(value)
            GROUP BY table_name, column_name, data_type)"""


EVERY_COLUMN_PROFILE = " UNION ALL BY NAME ".join(
    _build_column_profile_sql(table, *column_ddl.split())
    for table in ("store_days", "feed_rows", "plan_forecasts", "restated_days")
    for column_ddl in TABLES[table].split(",")
)

_FILLED_WEATHER = "last_value(weather IGNORE NULLS) OVER (ORDER BY row_id) AS weather"
_PRICE_WITHOUT_NAN = "CASE WHEN NOT isnan(price) THEN price END AS price"

EXPLORATION_TABLE = f"""
SELECT *, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       dayname(date) AS weekday, (inventory_level <= 0)::INT AS zero_stock,
       units_sold / nullif(inventory_level + units_sold, 0) AS sell_through_rate
FROM (
    SELECT * EXCLUDE (received_at) REPLACE (
        coalesce(inventory_level, 0) AS inventory_level, coalesce(is_promo, 0) AS is_promo,
        coalesce(is_holiday, 0) AS is_holiday, {_PRICE_WITHOUT_NAN}, {_FILLED_WEATHER})
    FROM store_days
)"""

TABLE_OVERVIEW = """
SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE store_days))::INT AS column_count,
       min(date) AS first_date, max(date) AS last_date
FROM store_days"""

FIRST_ROWS = f"""
SELECT * EXCLUDE (received_at) REPLACE ({_PRICE_WITHOUT_NAN})
FROM store_days ORDER BY row_id LIMIT 5"""

MISSING_VALUE_RATES = f"""
WITH counts AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT * REPLACE ({_PRICE_WITHOUT_NAN}) FROM store_days)
)
SELECT column_name, missing_count,
       missing_count / (SELECT count(*) FROM store_days) AS missing_rate,
       row_number() OVER (ORDER BY missing_count DESC, column_name) AS position
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
WHERE missing_count > 0"""

NUMERIC_COLUMN_PROFILE = f"""
WITH kinds(column_name, data_type) AS (
    VALUES ('date', 'date'), ('units_sold', 'bigint'), ('inventory_level', 'bigint'),
           ('price', 'double'), ('is_promo', 'int'), ('is_holiday', 'int')
), numbers AS (
    SELECT (date - DATE '1970-01-01')::DOUBLE AS date, units_sold, inventory_level,
           CASE WHEN isfinite(price) THEN price END AS price, is_promo, is_holiday
    FROM store_days
)
SELECT column_name, data_type, {VALUE_STATISTICS}
FROM kinds
LEFT JOIN (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE value) USING (column_name)
GROUP BY column_name, data_type"""

TEXT_COLUMN_PROFILE = """
WITH counts AS (
    SELECT column_name, value, count(*) AS copies
    FROM store_days
    UNPIVOT (value FOR column_name IN (store_id, product_id, category, region, weather))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(copies), 0)::BIGINT AS n, count(value) AS distinct_count,
       first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
FROM (SELECT unnest(['store_id', 'product_id', 'category', 'region', 'weather']) AS column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name"""

DAILY_UNITS = """
SELECT date, coalesce(sum(units_sold), 0)::BIGINT AS total_units
FROM store_days WHERE date IS NOT NULL GROUP BY ALL"""

DAILY_UNITS_BY_CATEGORY = """
SELECT date, category, coalesce(sum(units_sold), 0)::BIGINT AS total_units
FROM store_days WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

PROMO_MEAN_UNITS = """
SELECT coalesce(is_promo, 0) AS is_promo, count(*) AS row_count, avg(units_sold) AS mean_units
FROM store_days GROUP BY 1"""

PROMO_LIFT_BY_PRODUCT = f"""
WITH reports AS (
    SELECT *, avg(units_sold) FILTER (coalesce(is_promo, 0) = 0)
              OVER (PARTITION BY store_id, product_id) AS baseline
    FROM store_days WHERE {HAS_SERIES_KEY} AND units_sold IS NOT NULL
)
SELECT product_id, count(DISTINCT store_id) AS store_count, count(*) AS promo_rows,
       sum(units_sold)::BIGINT AS promo_units, sum(baseline) AS baseline_units,
       CASE WHEN sum(baseline) > 0 THEN sum(units_sold) / sum(baseline) END AS lift
FROM reports WHERE is_promo <> 0 AND baseline IS NOT NULL GROUP BY product_id"""

WEATHER_BOX_STATS = f"""
WITH reports AS (
    FROM (SELECT units_sold::DOUBLE AS units, {_FILLED_WEATHER} FROM store_days)
    WHERE weather IS NOT NULL AND units IS NOT NULL
), boxes AS (
    SELECT weather, count(*) AS n, quantile_cont(units, 0.25) AS q1,
           quantile_cont(units, 0.5) AS median, quantile_cont(units, 0.75) AS q3
    FROM reports GROUP BY weather
)
SELECT weather, n, q1, median, q3,
       least(q1, min(units) FILTER (units >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(units) FILTER (units <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (units < q1 - 1.5 * (q3 - q1) OR units > q3 + 1.5 * (q3 - q1)) AS outliers
FROM reports JOIN boxes USING (weather) GROUP BY weather, n, q1, median, q3"""

WEATHER_FILLED_BY_STORE = """
WITH carried AS (
    SELECT *, last_value(weather IGNORE NULLS) OVER earlier AS given,
           max(date) FILTER (weather IS NOT NULL) OVER earlier AS given_on
    FROM store_days WINDOW earlier AS (PARTITION BY store_id ORDER BY date, row_id)
), marked AS (
    SELECT *, weather IS NULL AND given IS NOT NULL AND store_id IS NOT NULL AND date IS NOT NULL
              AS was_filled
    FROM carried
)
SELECT row_id, store_id, date, if(was_filled, given, weather) AS weather, was_filled,
       CASE WHEN was_filled THEN (date - given_on)::INT END AS age_days
FROM marked"""

ZERO_STOCK_RATE_BY_REGION = f"""
WITH {SALES_CTE}
SELECT region, count(*) FILTER (inventory_level <= 0) / count(*) AS zero_stock_rate,
       row_number() OVER (ORDER BY zero_stock_rate DESC, region) AS position
FROM sales WHERE region IS NOT NULL GROUP BY region"""

WEEKDAY_SELL_THROUGH = """
WITH reports AS (
    SELECT category, dayname(date) AS weekday, units_sold, coalesce(inventory_level, 0) AS stock,
           avg(units_sold) OVER (PARTITION BY category) AS overall
    FROM store_days WHERE date IS NOT NULL AND category IS NOT NULL AND units_sold IS NOT NULL
)
SELECT category, weekday, avg(units_sold) AS mean_units,
       avg(units_sold) / nullif(any_value(overall), 0) AS demand_index,
       avg(units_sold / nullif(stock + units_sold, 0)) AS mean_sell_through,
       avg((stock <= 0)::INT) AS zero_stock_rate
FROM reports GROUP BY category, weekday"""

MONTHLY_REVENUE_GROWTH = f"""
WITH {SALES_CTE}, months AS (
    SELECT store_id, date_trunc('month', date)::DATE AS month_start,
           sum(units_sold * price) AS revenue
    FROM sales WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.store_id, year(m.month_start) ORDER BY m.month_start)
           AS year_to_date,
       p.revenue AS prior_year_revenue,
       CASE WHEN p.revenue >= 0.005 THEN m.revenue / p.revenue END AS growth_ratio
FROM months m
LEFT JOIN months p ON p.store_id = m.store_id AND p.month_start + INTERVAL 1 YEAR = m.month_start"""
