"""DuckDB reference SQL for the forecasting queries that have exact results."""

from shelfcast.plans.common_sql import (
    FORECAST_PAIRS_CTE,
    HAS_SERIES_KEY,
    PLANS_CTE,
    SALES_CTE,
)

FORECAST_CALENDAR = f"""
WITH observed AS (
    SELECT DISTINCT store_id, product_id, date FROM store_days
    WHERE {HAS_SERIES_KEY} AND date IS NOT NULL
)
SELECT *, false AS is_future FROM observed
UNION ALL
SELECT store_id, product_id, max(date) + unnest(generate_series(1, 30))::INT, true
FROM observed GROUP BY store_id, product_id"""

SERIES_LINEAR_TREND = f"""
WITH {SALES_CTE}, points AS (
    SELECT *, date - min(date) OVER (PARTITION BY store_id, product_id) AS age FROM sales
), lines AS (
    SELECT store_id, product_id, count(*) AS n, min(date) AS first_date,
           if(max(age) = 0, 0, regr_slope(units_sold, age)) AS slope,
           avg(units_sold) - slope * avg(age) AS intercept
    FROM points GROUP BY store_id, product_id HAVING n >= 30 AND count(date) = n
)
SELECT store_id, product_id, n, first_date, slope, intercept,
       sqrt(avg((units_sold - intercept - slope * age) ** 2)) AS rmse
FROM points JOIN lines USING (store_id, product_id) GROUP BY ALL"""

FORECAST_ACCURACY = f"""
WITH {FORECAST_PAIRS_CTE}
SELECT count(*) AS n, avg(error * error) AS mse, sqrt(mse) AS rmse,
       avg(abs(error) / greatest(abs(units_sold)::DOUBLE, 2.220446049250313e-16)) AS mape
FROM pairs"""

FORECAST_ACCURACY_BY_SERIES = f"""
WITH {FORECAST_PAIRS_CTE}
SELECT store_id, product_id, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, sum(abs(error)) / nullif(sum(abs(units_sold)), 0) AS wape
FROM pairs GROUP BY ALL"""

FORECAST_COVERAGE = f"""
WITH {PLANS_CTE}, sold AS (
    SELECT store_id, product_id, date, count(*) AS reports FROM store_days GROUP BY ALL
), planned AS (
    SELECT store_id, product_id, date, count(*) AS versions, count(forecast) AS usable
    FROM plans GROUP BY ALL
)
SELECT store_id, product_id, count(reports) AS sales_days,
       count(reports) FILTER (usable > 0) AS covered_days,
       sales_days - covered_days AS fallback_days,
       count(*) FILTER (usable > 0 AND reports IS NULL) AS unused_plan_days,
       coalesce(sum(reports * (versions - 1)), 0)::BIGINT AS extra_rows
FROM sold FULL JOIN planned USING (store_id, product_id, date)
WHERE {HAS_SERIES_KEY} AND date IS NOT NULL GROUP BY store_id, product_id"""

FORECAST_GAIN_OVER_ROLLING_MEAN = f"""
WITH {SALES_CTE}, {PLANS_CTE}, scored AS (
    SELECT *, avg(units_sold) OVER (
        PARTITION BY store_id, product_id ORDER BY date, row_id
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM sales WHERE date IS NOT NULL
)
SELECT category, count(*) AS n, avg(abs(forecast - units_sold)) AS plan_mae,
       avg(abs(baseline - units_sold)) AS baseline_mae,
       plan_mae / nullif(baseline_mae, 0) AS error_ratio
FROM scored JOIN plans USING (date, store_id, product_id)
WHERE category IS NOT NULL AND baseline IS NOT NULL AND forecast IS NOT NULL GROUP BY category"""
