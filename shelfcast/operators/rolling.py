"""Row numbering and rolling windows per series. Window frames count reports, not days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, row_number, when

from shelfcast.operators import series
from shelfcast.operators.ordering import number_rows, with_bounded_window_columns
from shelfcast.schema import SERIES_KEYS
from shelfcast.skew import SkewSplit, split_by_size

DEFAULT_WINDOW_SIZE = 7


def number_steps(rows: SkewSplit) -> SkewSplit:
    """Add each report's 1-based row number within its series as ``step``."""

    def number_ordinary(df: DataFrame) -> DataFrame:
        df = series.with_series_hash(df, rows.tasks)
        step = row_number().over(series.series_window(df))
        return df.withColumn("step", step.cast("bigint"))

    def number_skewed(df: DataFrame) -> DataFrame:
        return number_rows(df, series.report_order(df), "step", by=SERIES_KEYS)

    return rows.map(number_ordinary, number_skewed)


def drop_step_columns(steps: SkewSplit) -> DataFrame:
    """Drop the columns added by ``number_steps`` and union the splits into one DataFrame."""
    return steps.map(lambda df: df.drop("step", series.SERIES_HASH)).union()


def add_recent_mean(
    steps: SkewSplit, output_col: str, size: int = DEFAULT_WINDOW_SIZE, lag: int = 0
) -> SkewSplit:
    """Add the same rolling mean as ``with_recent_mean`` to the output of ``number_steps``."""

    def rolling_mean(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - size - lag, -lag)
        return {
            output_col: when(series.has_series_key(), avg("units_sold").over(frame))
        }

    return steps.map(
        whole=lambda df: df.withColumns(rolling_mean(series.series_window(df))),
        split=lambda df: with_bounded_window_columns(
            df, "step", SERIES_KEYS, size + lag - 1, rolling_mean
        ),
    )


def with_recent_mean(
    rows: DataFrame, output_col: str, size: int = DEFAULT_WINDOW_SIZE, lag: int = 0
) -> DataFrame:
    """Add the rolling mean of units sold over ``size`` reports, lagged by ``lag`` reports.

    The mean is null for rows with a null series key.
    """
    return drop_step_columns(
        add_recent_mean(number_steps(split_by_size(rows)), output_col, size, lag)
    )
