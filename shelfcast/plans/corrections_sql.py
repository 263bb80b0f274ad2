"""DuckDB reference SQL for the correction queries that have exact results."""

from shelfcast.plans.common_sql import HAS_SERIES_KEY

_REPORT_COLUMNS = """
    date, store_id, product_id, category, region, units_sold, inventory_level,
    CASE WHEN NOT isnan(price) THEN price END AS price"""

_MERGED_CTE = f"""
originals AS (
    SELECT {_REPORT_COLUMNS} FROM store_days WHERE {HAS_SERIES_KEY} AND date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY store_id, product_id, date)
), versions AS (
    SELECT *, NULL::BIGINT AS restatement_id, false AS withdrawn FROM originals
    UNION ALL
    SELECT {_REPORT_COLUMNS}, restatement_id, coalesce(withdrawn, false)
    FROM restated_days WHERE {HAS_SERIES_KEY} AND date IS NOT NULL
), merged AS (
    SELECT * EXCLUDE (withdrawn),
           CASE WHEN restatement_id IS NULL THEN 'original'
                WHEN bool_or(restatement_id IS NULL) OVER one_day THEN 'updated'
                ELSE 'inserted' END AS origin
    FROM versions WINDOW one_day AS (PARTITION BY store_id, product_id, date)
    QUALIFY row_number() OVER (one_day ORDER BY restatement_id DESC NULLS LAST) = 1
        AND NOT withdrawn
)"""


def _build_series_kpis_sql(table: str) -> str:
    return f"""
    SELECT store_id, product_id, avg((stock < 0)::INT) AS stockout_rate,
           avg((stock > threshold)::INT) AS overstock_rate, sum(units)::BIGINT AS total_sales,
           avg(stock) AS avg_inventory
    FROM (
        SELECT *, coalesce(units_sold, 0) AS units, coalesce(inventory_level, 0) - units AS stock,
               2 * avg(units) OVER () AS threshold
        FROM {table})
    GROUP BY ALL"""


MERGED_REPORTS = f"WITH {_MERGED_CTE} FROM merged"

KPIS_AFTER_RESTATEMENT = f"""
WITH {_MERGED_CTE}, refreshed AS ({_build_series_kpis_sql("merged")}), previous AS ({_build_series_kpis_sql("originals")})
SELECT refreshed.*, previous.total_sales AS previous_total_sales,
       previous.overstock_rate AS previous_overstock_rate
FROM refreshed LEFT JOIN previous USING (store_id, product_id)"""
