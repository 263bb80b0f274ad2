"""Column names and schemas of the library's input tables."""

SERIES_KEYS = ["store_id", "product_id"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "date"]
COUNT_COLUMNS = ["units_sold", "inventory_level"]
FLAG_COLUMNS = ["is_promo", "is_holiday"]
DIMENSION_COLUMNS = ["category", "region"]

# Columns that identify a row's position in its source. Those present in a table are used, in
# this order, as tiebreakers between records with the same date.
POSITION_COLUMNS = ["file_id", "record_no", "line_id", "row_id", "forecast_id"]

CLEAN_COLUMNS = [
    "date",
    *SERIES_KEYS,
    *DIMENSION_COLUMNS,
    *COUNT_COLUMNS,
    "price",
    *FLAG_COLUMNS,
    "revenue",
    "stockout_flag",
]

# Data types of the non-string columns, shared across all typed tables.
COLUMN_TYPES = {
    **dict.fromkeys([*POSITION_COLUMNS, *COUNT_COLUMNS], "bigint"),
    **dict.fromkeys(FLAG_COLUMNS, "int"),
    **dict.fromkeys(["price", "revenue", "forecast"], "double"),
    "date": "date",
    "received_at": "timestamp_ntz",
    "stockout_flag": "boolean",
}

# ``date`` may have any of these types because cleaned feeds keep their time of day.
DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

TABLES = {
    "store_days": """
        row_id bigint, date date, store_id string, product_id string, category string,
        region string, units_sold bigint, inventory_level bigint, price double, is_promo int,
        is_holiday int, weather string, received_at timestamp_ntz""",
    "feed_rows": """
        line_id bigint, date string, store_id string, product_id string, category string,
        region string, inventory_level string, units_sold string, price string,
        weather_condition string, holiday_promotion string, remark string""",
    "export_files": "file_id bigint, file_name string, received_at timestamp_ntz, body string",
    "plan_forecasts": """
        forecast_id bigint, date date, store_id string, product_id string, category string,
        region string, forecast double""",
    "restated_days": """
        restatement_id bigint, date date, store_id string, product_id string, category string,
        region string, units_sold bigint, inventory_level bigint, price double,
        withdrawn boolean""",
    "forecast_requests": """
        request_id bigint, requested_at timestamp_ntz, store_id string, product_id string,
        start_date date, end_date date""",
    "reorder_requests": """
        request_id bigint, requested_at timestamp_ntz, store_id string, product_id string,
        lead_time_days int, safety_stock_factor double""",
    "reorder_policies": """
        policy_id bigint, policy_name string, lead_time_days int, safety_stock_factor double,
        holding_cost double, stockout_cost double, order_cost double, initial_inventory bigint""",
}
