"""Put forecasts beside the sales that they predict.

Rows pair on store, product and date. Null keys never match, and a key that occurs several times on
both sides gives every combination. A forecast that is not finite counts as missing.

Series that are large, or whose repeats multiply, are set apart first, and their much repeated days
are shared among tasks. Adaptive execution would miss them: their skew lies in the join's output.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from shelfcast.functions.measures import all_not_null, finite_or_null, sum_or_zero
from shelfcast.operators import rolling, series
from shelfcast.operators.rolling import DEFAULT_WINDOW_SIZE
from shelfcast.operators.series import SERIES_HASH
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.skew import (
    SHARE,
    SHARE_PARTITION,
    SkewSplit,
    colocate_series,
    split_by_size,
    split_by_joined_size,
    salt_duplicate_keys,
)
from shelfcast.sources.scratch import materialize


def attach_forecast(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """All sales rows, with ``forecast`` where there is one, in place of any that they had."""
    # Rows that travel and are stored with the rest of their series compress better.
    paired = attach_forecast_by_size(*split_by_joined_size(sales, forecasts))
    return paired.map(lambda part: part.drop(SERIES_HASH)).union()


def join_sales_to_forecasts(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Only the sales rows that have a forecast, with it."""
    return _join_by_size(
        sales,
        _select_forecast_columns(forecasts).filter(isnotnull("forecast")),
        "inner",
    )


def count_forecast_pairs(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The keys, units and forecasts of ``forecast_pairs``, each row standing for ``copies`` pairs.

    Equal rows of an oversized series are counted before the join, so they are not multiplied out.
    """

    def whole(reports: DataFrame, plans: DataFrame) -> DataFrame:
        return _join_on_series_day(reports, plans, "inner").withColumn("copies", lit(1))

    def split(*tables: DataFrame) -> DataFrame:
        reports, plans = (
            table.groupBy(*table.columns).agg(count("*").alias(name))
            for table, name in zip(tables, ("reports", "plans"))
        )
        pairs = _join_oversized(reports, plans, "inner")
        return pairs.withColumn("copies", expr("reports * plans")).drop(
            "reports", "plans"
        )

    usable = forecasts.select(*SERIES_DAY_KEYS, "forecast").filter(
        finite_or_null("forecast").isNotNull()
    )
    reports, plans = split_by_joined_size(
        sales.select(*SERIES_DAY_KEYS, "units_sold"), usable
    )
    return reports.map(whole, split, plans).union()


def fill_forecast(rows: DataFrame, window: int = DEFAULT_WINDOW_SIZE) -> DataFrame:
    """Where ``forecast`` is missing, use the series' mean units over its last ``window`` rows.

    The row's own units are among them, so this is a stand-in rather than a prediction.
    """
    return _apply_fallback_forecast(rolling.with_recent_mean(rows, "_stand_in", window))


def build_sales_with_forecast(
    sales: DataFrame, forecasts: DataFrame | None = None
) -> DataFrame:
    """``attach_forecast`` and then ``fill_forecast``, with missing units and stock as 0."""
    return rolling.drop_step_columns(build_forecast_steps(sales, forecasts))


def build_forecast_steps(
    sales: DataFrame, forecasts: DataFrame | None = None
) -> SkewSplit:
    """``sales_with_forecast`` as numbered steps, ready to be replayed without another shuffle."""
    if forecasts is None:
        return number_and_fill_steps(split_by_size(sales))
    return number_and_fill_steps(
        attach_forecast_by_size(*split_by_joined_size(sales, forecasts))
    )


def attach_forecast_by_size(sales: SkewSplit, forecasts: SkewSplit) -> SkewSplit:
    """``attach_forecast`` that leaves each ordinary series in one partition, for what follows."""

    def whole(*tables: DataFrame) -> DataFrame:
        reports, plans = map(series.copartition_series, tables)
        return _join_on_series_day(reports, _select_forecast_columns(plans), "left")

    def split(reports: DataFrame, plans: DataFrame) -> DataFrame:
        return _join_oversized(reports, _select_forecast_columns(plans), "left")

    return sales.map(whole, split, forecasts)


def number_and_fill_steps(paired: SkewSplit) -> SkewSplit:
    """Number the reports of each series and fill their missing counts and forecasts."""
    steps = rolling.number_steps(paired.map(series.zero_missing_counts))
    return rolling.add_recent_mean(steps, "_stand_in").map(_apply_fallback_forecast)


def mean_paired_units(sales: DataFrame, forecasts: DataFrame) -> Column:
    """The mean units of the rows of ``attach_forecast``, without making them.

    A report counts once for each of its forecasts, so only the repeated forecast keys are joined.
    """
    keys = (
        forecasts.filter(all_not_null(*SERIES_DAY_KEYS))
        .groupBy(*SERIES_DAY_KEYS)
        .count()
    )
    repeated = materialize(keys.filter(col("count") > 1))
    reports = sales.select(*SERIES_DAY_KEYS, "units_sold").filter(
        all_not_null("units_sold")
    )
    copies = coalesce(col("count").cast("double"), lit(1.0))
    mean = F.sum(copies * col("units_sold")) / F.sum(copies)
    return reports.join(repeated, SERIES_DAY_KEYS, "left").agg(mean).scalar()


def lookup_forecast(
    rows: DataFrame,
    store_id: str,
    product_id: str,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Date, units and forecast of one series between two optional, inclusive dates."""
    rows = series.select_series(rows, store_id, product_id)
    if start:
        rows = rows.filter(col("date") >= start)
    if end:
        rows = rows.filter(col("date") <= end)
    return rows.orderBy(*series.report_order(rows)).select(
        "date", "units_sold", "forecast"
    )


def forecast_coverage(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per series, how the days with sales and the days with forecasts line up.

    Both sides are counted per day rather than joined, so repeated keys are never multiplied out.
    """

    def by_day(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SERIES_DAY_KEYS).agg(
            count_if(isnull("usable")).alias("reports"),
            count("usable").alias("plans"),
            (count_if("usable") > 0).alias("covered"),
        )

    planned = forecasts.select(
        *SERIES_DAY_KEYS, finite_or_null("forecast").isNotNull().alias("usable")
    )
    both = sales.select(*SERIES_DAY_KEYS).unionByName(planned, allowMissingColumns=True)
    days = colocate_series(both.filter(all_not_null(*SERIES_DAY_KEYS)), by_day)
    sold = col("reports") > 0
    covered = col("covered")
    plans = col("plans")
    return days.groupBy(*SERIES_KEYS).agg(
        count_if(sold).alias("sales_days"),
        count_if(sold & covered).alias("covered_days"),
        count_if(sold & ~covered).alias("fallback_days"),
        count_if(~sold & covered).alias("unused_plan_days"),
        sum_or_zero(when(plans > 1, col("reports") * (plans - 1))).alias("extra_rows"),
    )


def _join_by_size(sales: DataFrame, plans: DataFrame, how: str) -> DataFrame:
    reports, plans = split_by_joined_size(sales, plans)
    return reports.map(
        partial(_join_on_series_day, how=how), partial(_join_oversized, how=how), plans
    ).union()


def _join_oversized(reports: DataFrame, plans: DataFrame, how: str) -> DataFrame:
    # Once stored, their size is known, and if it is small the reports may need no shuffle at all.
    return _join_on_series_day(
        *salt_duplicate_keys(reports, materialize(plans)), how, may_broadcast=True
    )


def _join_on_series_day(
    sales: DataFrame, plans: DataFrame, how: str, may_broadcast: bool = False
) -> DataFrame:
    """Join on series and date, by default by sort and merge as both sides grow with the data."""
    dealt = [key for key in (SHARE, SHARE_PARTITION) if key in plans.columns]
    keys = [
        key for key in (SERIES_HASH, *dealt, *SERIES_DAY_KEYS) if key in plans.columns
    ]
    theirs = {key: f"_plan_{key}" for key in keys}
    same = [col(key) == col(other) for key, other in theirs.items()]
    quick = _sort_key(*SERIES_DAY_KEYS) == _sort_key(*map(theirs.get, SERIES_DAY_KEYS))
    plans = (plans if may_broadcast else plans.hint("merge")).withColumnsRenamed(theirs)
    unplanned = sales.drop("forecast", "forecast_id")
    return unplanned.join(plans, [quick, *same], how).drop(*theirs.values(), *dealt)


def _sort_key(store: str, product: str, day: str) -> Column:
    """One number for a series and day; as the first join key it lets the sort skip the text."""
    return expr(
        f"shiftleft(bigint(hash({store}, {product})), 32) ^ unix_date(date({day}))"
    )


def _select_forecast_columns(forecasts: DataFrame) -> DataFrame:
    """Keys and value only: a planner's own labels must not shadow those of the sales row."""
    ids = [name for name in ("forecast_id", SERIES_HASH) if name in forecasts.columns]
    return forecasts.select(
        *ids, *SERIES_DAY_KEYS, finite_or_null("forecast").alias("forecast")
    )


def _apply_fallback_forecast(rows: DataFrame) -> DataFrame:
    given = [finite_or_null("forecast")] if "forecast" in rows.columns else []
    return rows.withColumn("forecast", coalesce(*given, "_stand_in")).drop("_stand_in")
