"""Estimate promotion, holiday and price effects on daily units; the date-only model omits them."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_sxy, when

from shelfcast.functions.measures import finite_or_null, is_set
from shelfcast.schema import SERIES_KEYS

_FEATURE_COLUMNS = ["promo", "holiday", "price"]


def demand_effects(
    sales: DataFrame, by: str = "category", reg_param: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of units on promotion, holiday and price for each ``by`` group.

    Each store-product series has its own fixed effect, so coefficients reflect only within-series
    variation. Computing co-moments per series eliminates the fixed effects, and summing them per
    group gives the three normal equations.
    """
    observations = sales.select(
        by,
        *SERIES_KEYS,
        is_set("is_promo").cast("double").alias("promo"),
        is_set("is_holiday").cast("double").alias("holiday"),
        finite_or_null("price").alias("price"),
        col("units_sold").cast("double").alias("units"),
    ).dropna()
    pairs = list(combinations_with_replacement([*_FEATURE_COLUMNS, "units"], 2))[:-1]
    series_comoments = observations.groupBy(by, *SERIES_KEYS).agg(
        count("*").alias("n"),
        *(_comoment(x, y).alias(_pair_column_name(x, y)) for x, y in pairs),
    )
    sums = [
        F.sum(_pair_column_name(x, y)) + (reg_param if x == y else 0.0)
        for x, y in pairs
    ]
    normal_equations = series_comoments.groupBy(by).agg(
        F.sum("n").alias("n"),
        *(value.alias(_pair_column_name(*pair)) for pair, value in zip(pairs, sums)),
    )

    def solve_coefficient(feature: str) -> Column:
        """Solve for one feature's coefficient using Cramer's rule."""
        numerator_cols = [
            "units" if name == feature else name for name in _FEATURE_COLUMNS
        ]
        return (_determinant(numerator_cols) / _determinant(_FEATURE_COLUMNS)).alias(
            f"{feature}_effect"
        )

    return normal_equations.select(by, "n", *map(solve_coefficient, _FEATURE_COLUMNS))


def _comoment(x: str, y: str) -> Column:
    """Sum the products of deviations from the mean; exactly 0 if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, regr_sxy(x, y)).otherwise(0.0)


def _pair_column_name(x: str, y: str) -> str:
    return "_".join(sorted((x, y)))


def _determinant(columns: list[str]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = (
        [col(_pair_column_name(x, y)) for y in columns] for x in _FEATURE_COLUMNS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
