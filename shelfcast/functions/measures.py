"""Row-level sales and inventory measures used to build reports."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null.

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan.
    """
    return reduce(and_, map(isnotnull, col_names), lit(True))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col_name) < float("inf"), col(col_name))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def fraction_where(condition: Column | str) -> Column:
    """Return the fraction of a group's rows that meet the condition, treating null as false."""
    return count_if(condition) / count("*")


def is_set(flag_col: str) -> Column:
    """Return whether a promotion or holiday flag is non-null and non-zero."""
    return coalesce(col(flag_col) != 0, lit(False))


def price_or_zero() -> Column:
    """Return the price, or 0 if it is null or non-finite."""
    return coalesce(finite_or_null("price"), lit(0.0))


def ending_stock() -> Column:
    """Return opening stock minus the day's demand. Negative values indicate unmet demand."""
    return col("inventory_level") - col("units_sold")


def is_stockout() -> Column:
    """Return whether the day's demand exceeded the stock."""
    return col("units_sold") > col("inventory_level")


def is_shelf_empty() -> Column:
    """Return whether opening stock is null or <= 0. This is only a stockout if there is demand."""
    return coalesce(col("inventory_level") <= 0, lit(True))


def sell_through() -> Column:
    """Return units sold / (stock + units sold), or null if the denominator is 0."""
    return try_divide("units_sold", col("inventory_level") + col("units_sold"))
