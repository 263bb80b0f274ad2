"""Process a batch of single-series requests with one join instead of one lookup per request.

Forecasts are joined to sales, and missing ones filled, as in ``pairing.build_sales_with_forecast``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from shelfcast.operators.pairing import attach_forecast_by_size, number_and_fill_steps
from shelfcast.operators.reorder_policy import RUN_PARAM_COLUMNS, with_policy_defaults
from shelfcast.operators.replenishment import TOTAL_COLUMNS, compute_policy_totals
from shelfcast.operators.rolling import drop_step_columns
from shelfcast.operators.series import (
    SERIES_HASH,
    copartition_series,
    get_position_columns,
)
from shelfcast.schema import SERIES_KEYS
from shelfcast.skew import (
    SkewSplit,
    join_summary,
    salt_by_request_count,
    split_by_joined_size,
)


def answer_forecast_requests(
    sales: DataFrame, forecasts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the reports that match each request's series and date range.

    Both date bounds are optional and inclusive. Reports with a null date only match requests
    that have neither bound.
    """
    date, start, end = map(col, ("date", "start_date", "end_date"))
    queries = requests.select("request_id", *SERIES_KEYS, start, end)
    in_range = (start.isNull() | (date >= start)) & (end.isNull() | (date <= end))
    results = drop_step_columns(
        _join_requests_to_steps(queries, sales, forecasts)
    ).filter(in_range)
    return results.select(
        "request_id", *get_position_columns(results), date, "units_sold", "forecast"
    )


def answer_reorder_requests(
    sales: DataFrame, forecasts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each request's ``status`` and the backtest totals for its policy parameters.

    The status is "invalid" for invalid parameters, "unknown" for a series without reports and
    "ok" otherwise. Requests are deduplicated, so each distinct backtest runs only once.
    """
    query_keys = [*SERIES_KEYS, *RUN_PARAM_COLUMNS]
    requests = with_policy_defaults(requests)
    queries = requests.filter("valid").select(*query_keys).distinct()
    status = (
        when(~col("valid"), "invalid")
        .when(isnull("orders_placed"), "unknown")
        .otherwise("ok")
    )
    totals = compute_policy_totals(_join_requests_to_steps(queries, sales, forecasts))
    results = join_summary(requests, totals, query_keys, "left")
    return results.select("request_id", status.alias("status"), *TOTAL_COLUMNS)


def _join_requests_to_steps(
    queries: DataFrame, sales: DataFrame, forecasts: DataFrame
) -> SkewSplit:
    """Join each query to every step of its series.

    Salting happens before the sales-forecast join, so each table is shuffled only once for all
    downstream steps. Skewed series already span many tasks and do not need to be replicated.
    """
    tables = split_by_joined_size(sales, forecasts)
    salted_queries, *replicas = salt_by_request_count(
        queries, *(table.ordinary for table in tables)
    )
    salted_tables = [replace(table, ordinary=df) for table, df in zip(tables, replicas)]
    salted_queries = copartition_series(salted_queries).hint("merge")
    return number_and_fill_steps(attach_forecast_by_size(*salted_tables)).map(
        whole=lambda steps: steps.join(salted_queries, [SERIES_HASH, *SERIES_KEYS]),
        split=lambda steps: join_summary(steps, queries, SERIES_KEYS),
    )
