"""Apply NumPy functions to each series' ``History``, with a bounded number of rows per task.

A least-squares fit only needs each day's count, sum and sum of squares. For an oversized series
Spark computes those with partial aggregation, so task input is bounded by the number of days.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    extract,
    hour,
    isnull,
    lit,
    minute,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.dates import epoch_day
from shelfcast.functions.measures import is_set
from shelfcast.kernels.demand_curve import History
from shelfcast.operators.series import (
    has_series_key,
    truncate_to_date,
    zero_missing_counts,
)
from shelfcast.schema import FLAG_COLUMNS, SERIES_KEYS
from shelfcast.skew import deal_rows, split_by_size

DAY_COL = "_day"

# Minimum number of non-null unit values needed to fit a series whose nulls are excluded.
MIN_KNOWN_UNITS = 2

_AGGREGATE_COLUMNS = ("_reports", "_total", "_squares", "_peak")

# Exceptions raised when a fit fails numerically.
FIT_ERRORS = (ArithmeticError, np.linalg.LinAlgError)

HistoryFunction = Callable[..., Mapping[str, np.ndarray]]


def to_epoch_days(rows: DataFrame) -> Column:
    """Convert ``date`` to fractional days since 1970-01-01, or NaN where it is null."""
    day = epoch_day().cast("double")
    if dict(rows.dtypes)["date"] != "date":
        seconds = extract(lit("second"), "date").cast("double")
        day += (hour("date") * 3600 + minute("date") * 60 + seconds) / (24 * 3600)
    return coalesce(day, lit(float("nan")))


def epoch_days_to_dates(epoch_days: np.ndarray) -> np.ndarray:
    """Convert days since 1970-01-01 to dates, discarding the time of day."""
    return np.floor(epoch_days).astype("int64").astype("datetime64[D]")


def pool_by_day(
    rows: DataFrame,
    keys: Sequence[str],
    flags: Sequence[str] = (),
    skip_missing: bool = False,
) -> DataFrame:
    """Compute the aggregates needed for a ``History``, per key and timestamp.

    Missing units count as 0. With ``skip_missing``, those rows are counted in ``_missing`` instead.
    """
    units = coalesce(col("units_sold").cast("double"), lit(0.0))
    row_count = count("units_sold" if skip_missing else "*").cast("double")
    aggregates = (row_count, F.sum(units), F.sum(units * units), F.max(F.abs(units)))
    by_day = rows.groupBy(*keys, to_epoch_days(rows).alias(DAY_COL))
    counts = [count_if(is_set(flag)).alias(flag) for flag in flags]
    if skip_missing:
        counts.append(count_if(isnull("units_sold")).alias("_missing"))
    return by_day.agg(
        *(column.alias(name) for name, column in zip(_AGGREGATE_COLUMNS, aggregates)),
        *counts,
    )


def mean_units() -> Column:
    """Return the mean units of a row aggregated by ``pool_by_day``."""
    return col("_total") / col("_reports")


def read_history(table: pa.Table, flags: Sequence[str] = ()) -> History:
    """Build a ``History`` from one group's aggregated rows, or from raw rows with ``DAY_COL``."""
    day = table[DAY_COL].to_numpy()
    flag_values = [table[flag].to_numpy() for flag in flags]
    if _AGGREGATE_COLUMNS[0] in table.column_names:
        return History.from_sums(
            day, *(table[name].to_numpy() for name in _AGGREGATE_COLUMNS), *flag_values
        )
    units = np.nan_to_num(table["units_sold"].to_numpy().astype(float))
    return History.from_reports(day, units, *flag_values)


def get_skip_reason(history: History, min_points: int) -> str | None:
    """Return the reason a history cannot be fitted, or None if it can."""
    if history.rows < min_points:
        return "too few reports"
    return "undated report" if np.isnan(history.day).any() else None


def map_series(
    sales: DataFrame,
    func: HistoryFunction,
    output_ddl: str,
    min_points: int,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Run ``map_histories`` per series, truncating to dates and treating missing units as 0."""

    def prepare_regular(df: DataFrame) -> DataFrame:
        flag_columns = {flag: is_set(flag).cast("int") for flag in flags}
        prepared = df.withColumns({DAY_COL: to_epoch_days(df), **flag_columns}).drop(
            "date"
        )
        return deal_rows(prepared, split.tasks, *SERIES_KEYS)

    valid_sales = truncate_to_date(zero_missing_counts(sales)).where(has_series_key())
    split = split_by_size(
        valid_sales.select(*SERIES_KEYS, "date", "units_sold", *flags)
    )
    split = split.map(prepare_regular, lambda df: pool_by_day(df, SERIES_KEYS, flags))
    return split.map(
        lambda df: map_histories(df, SERIES_KEYS, func, output_ddl, min_points)
    ).union()


def map_histories(
    rows: DataFrame,
    keys: Sequence[str],
    func: HistoryFunction,
    output_ddl: str,
    min_points: int,
    arg_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group's history and return its rows with the grouping keys.

    ``func`` takes a history and the values of the keys named in ``arg_keys``. It returns one array
    per column in ``output_ddl``, or an empty mapping if there are no rows. A history that is too
    short, has a null date or fails to fit does not fail the others: it gets one row of nulls with
    a ``skip_reason``. Fit failures are also logged.
    """
    keys, flags = list(keys), [flag for flag in FLAG_COLUMNS if flag in rows.columns]
    schema = f"{rows.select(*keys).schema.toNullable().toDDL()}, {output_ddl}, skip_reason string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(table: pa.Table) -> pa.Table:
        history = read_history(table, flags)
        key_values = {key: table[key][0].as_py() for key in keys}
        args = [key_values[key] for key in arg_keys]
        try:
            reason = get_skip_reason(history, min_points)
            result = pa.table({} if reason else dict(func(history, *args)))
        except FIT_ERRORS as error:
            reason = f"fit failed: {error}"
            logging.getLogger("shelfcast").warning(
                "%s is skipped: %s", key_values, reason
            )
        if reason or not result.num_rows:
            return pa.Table.from_pylist(
                [{**key_values, "skip_reason": reason}] * bool(reason), arrow_schema
            )
        for key in keys:
            result = result.append_column(
                key, pa.repeat(table[key][0], result.num_rows)
            )
        return result.append_column(
            "skip_reason", pa.nulls(result.num_rows, pa.string())
        )

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def drop_skipped_rows(results: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Drop skipped rows and ``skip_reason`` from ``map_histories`` output, unless ``keep_skipped``."""
    return (
        results
        if keep_skipped
        else results.where(isnull("skip_reason")).drop("skip_reason")
    )
