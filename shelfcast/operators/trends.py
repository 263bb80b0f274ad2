"""Fit linear sales trends and detect trend changepoints per series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
)

from shelfcast.functions.dates import epoch_day
from shelfcast.functions.measures import all_not_null
from shelfcast.kernels.demand_curve import History
from shelfcast.kernels.trend_turns import detect_changepoints
from shelfcast.operators.histories import (
    epoch_days_to_dates,
    drop_skipped_rows,
    map_series,
)
from shelfcast.operators.series import MIN_POINTS, has_series_key, zero_missing_counts
from shelfcast.schema import FLAG_COLUMNS, SERIES_KEYS


def fit_linear_trend(sales: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Fit a least-squares line to each series with at least ``min_points`` rows and no null dates.

    ``slope`` is in units per day and ``intercept`` is the fitted value on ``first_date``. Both are
    computed from central moments, which are numerically stable for large unit counts.
    """
    day = epoch_day().cast("double")
    units = col("units_sold").cast("double")
    n = count("*")
    sxy = regr_sxy(units, day)
    slope = coalesce(try_divide(sxy, regr_sxx(units, day)), lit(0.0))
    residual_sum_squares = greatest(regr_syy(units, day) - slope * sxy, lit(0.0))
    trends = (
        zero_missing_counts(sales)
        .filter(has_series_key())
        .groupBy(*SERIES_KEYS)
        .agg(
            n.alias("n"),
            F.min("date").alias("first_date"),
            slope.alias("slope"),
            (avg(units) - slope * (F.sum(day) - n * F.min(day)) / n).alias("intercept"),
            sqrt(residual_sum_squares / n).alias("rmse"),
            ((n >= min_points) & (count("date") == n)).alias("eligible"),
        )
    )
    return trends.filter("eligible").drop("eligible")


def detect_trend_changepoints(
    sales: DataFrame,
    min_days: int = 42,
    min_score: float = 4.0,
    keep_skipped: bool = False,
) -> DataFrame:
    """Return each series' trend changepoints, with the slope before and after each one.

    Promotions and holidays are fitted as covariates, and reports with null units are ignored.
    A changepoint needs ``min_days`` reported days on both sides and a z-score of at least
    ``min_score``. With under two years of history, a small slope change is indistinguishable from
    seasonality and is not reported. The exact date of a changepoint is uncertain, so the earliest
    and latest plausible dates are included. With ``keep_skipped``, a series that cannot be
    analysed gets a row with its ``skip_reason``.
    """

    def detect_for_series(history: History) -> dict[str, np.ndarray]:
        changepoints = detect_changepoints(history, min_days, min_score)
        return {
            "change_date": epoch_days_to_dates(changepoints.day),
            "earliest_date": epoch_days_to_dates(changepoints.earliest),
            "latest_date": epoch_days_to_dates(changepoints.latest),
            "slope_before": changepoints.slope_before,
            "slope_after": changepoints.slope_before + changepoints.slope_change,
            "slope_change": changepoints.slope_change,
            "z_score": changepoints.score,
        }

    valid_sales = sales.filter(all_not_null("date", "units_sold"))
    flags = [flag for flag in FLAG_COLUMNS if flag in sales.columns]
    output_schema = (
        "change_date date, earliest_date date, latest_date date, slope_before double, "
        "slope_after double, slope_change double, z_score double"
    )
    return drop_skipped_rows(
        map_series(valid_sales, detect_for_series, output_schema, 2 * min_days, flags),
        keep_skipped,
    )
