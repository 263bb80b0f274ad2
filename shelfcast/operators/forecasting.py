"""Fit trend and seasonality to every series, or to daily totals, and predict from the fit.

Only dates and units go into a fit, with missing units as 0, and predictions are not clipped. A
series that cannot be fitted is left out and never stops the others. Where an operator takes
``keep_skipped``, such a series can instead get one row that holds only its ``skip_reason``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from shelfcast.functions.dates import epoch_day
from shelfcast.functions.measures import all_not_null
from shelfcast.kernels.demand_curve import (
    IN_SAMPLE_MODEL,
    FORECAST_MODEL,
    DemandModel,
    History,
    fit_curve,
)
from shelfcast.operators import series
from shelfcast.operators.exploration import daily_sales
from shelfcast.operators.histories import (
    DAY_COL,
    FIT_ERRORS,
    MIN_KNOWN_UNITS,
    epoch_days_to_dates,
    drop_skipped_rows,
    to_epoch_days,
    map_histories,
    map_series,
    read_history,
    get_skip_reason,
)
from shelfcast.operators.piecewise_fit import fit_in_pieces
from shelfcast.operators.series import MIN_POINTS, SERIES_HASH, truncate_to_date
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.skew import (
    SHARE,
    SHARE_PARTITION,
    SkewSplit,
    colocate_series,
    split_by_size,
    salt_duplicate_keys,
)
from shelfcast.sources.scratch import materialize

HORIZON_DAYS = 30

_OUTCOME_TYPES = {"fit_rmse": "double", "converged": "boolean", "skip_reason": "string"}
_FIT_TYPES = {"forecast": "double", **_OUTCOME_TYPES}
_FIT_COLUMNS = ", ".join(f"{name} {kind}" for name, kind in _FIT_TYPES.items())

# For group totals that may cover under a year: the slope is free, but the year has to be smooth.
_SMOOTH_YEARLY_MODEL = DemandModel(yearly_scale=FORECAST_MODEL.yearly_scale)


def with_fitted_demand(
    sales: DataFrame,
    min_points: int = MIN_POINTS,
    model: DemandModel = IN_SAMPLE_MODEL,
    skip_missing: bool = False,
) -> DataFrame:
    """Every row of every series, with its fitted ``forecast`` and the series' ``fit_rmse``.

    ``converged`` is false if the solver ran out of steps; the fit is then the best that it reached.
    A series that is too short, has an undated report or fails to fit gets a ``skip_reason``
    instead, and does not stop the others. Fitted values are in-sample, so they look better than
    real predictions would; ``rolling_backtest`` measures those. With ``skip_missing``, missing
    units stay null and play no part in the fit, though their rows get its values too.
    """
    sales = sales if skip_missing else series.zero_missing_counts(sales)
    rows = split_by_size(sales.drop(*_FIT_TYPES))
    return (
        fit_by_size(rows, min_points, model)
        .map(lambda part: part.drop(SERIES_HASH))
        .union()
    )


def fit_by_size(
    rows: SkewSplit, min_points: int = MIN_POINTS, model: DemandModel = IN_SAMPLE_MODEL
) -> SkewSplit:
    """``with_fitted_demand`` for rows that are split by size; missing units are left out.

    An ordinary series is fitted and labelled in one task. An oversized one is fitted from sums over
    its pieces, which gives the same fit, and gets its values by a join.
    """

    def fit(part: DataFrame) -> DataFrame:
        part = series.with_series_hash(part, rows.tasks)
        schema = f"{part.schema.toNullable().toDDL()}, {_FIT_COLUMNS}"
        each_series = part.groupBy(SERIES_HASH, *SERIES_KEYS)
        return each_series.applyInArrow(
            lambda table: _append_fit(table, min_points, model), schema
        )

    def fit_pooled(part: DataFrame) -> DataFrame:
        fitted = fit_in_pieces(part, min_points, model).select(
            *SERIES_KEYS, DAY_COL, *_FIT_TYPES
        )
        # Once stored, its size is known, and if it is small the reports need no shuffle at all.
        return part.join(materialize(fitted), [*SERIES_KEYS, DAY_COL])

    def with_day(part: DataFrame) -> DataFrame:
        return part.filter(series.has_series_key()).withColumn(
            DAY_COL, to_epoch_days(part)
        )

    return rows.map(with_day).map(fit, fit_pooled).map(lambda part: part.drop(DAY_COL))


def filter_fitted_rows(fitted: DataFrame) -> DataFrame:
    """The rows of ``with_fitted_demand`` that have a forecast."""
    return fitted.filter(isnull("skip_reason")).drop(*_OUTCOME_TYPES)


def build_fit_report(fitted: DataFrame) -> DataFrame:
    """One row per series of ``with_fitted_demand``: its size, and how its fit went."""
    outcomes = fitted.groupBy(*SERIES_KEYS, *_OUTCOME_TYPES)
    return outcomes.agg(count("*").alias("row_count"))


def limit_series(sales: DataFrame, limit_groups: int | None) -> DataFrame:
    """For trial runs: only the first series in key order. None and 0 mean all."""
    if not limit_groups:
        return sales
    return series.select_first_series(sales, limit_groups).select(*sales.columns)


def forecast_series(
    sales: DataFrame,
    min_points: int = MIN_POINTS,
    limit_groups: int | None = None,
    model: DemandModel = IN_SAMPLE_MODEL,
) -> DataFrame:
    """The rows of the series that can be fitted, with their fitted ``forecast``."""
    return filter_fitted_rows(
        with_fitted_demand(limit_series(sales, limit_groups), min_points, model)
    )


def detect_demand_anomalies(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each report by its distance from the fit in RMSEs; a near-perfect fit scores 0."""
    residual = col("units_sold") - col("forecast")
    rmse = col("fit_rmse")
    scored = with_fitted_demand(sales).withColumn(
        "score", when(rmse >= 0.01, residual / rmse).otherwise(0.0)
    )
    return filter_fitted_rows(scored).withColumn(
        "is_anomaly", F.abs("score") > threshold
    )


def forecast_components(
    sales: DataFrame,
    min_points: int = MIN_POINTS,
    model: DemandModel = IN_SAMPLE_MODEL,
    keep_skipped: bool = False,
) -> DataFrame:
    """The fit of each series and date as trend, weekly and yearly parts that add up to it.

    With under a year of dates a free yearly wave and the trend could cancel each other at any size,
    so the wave is then kept small and smooth.
    """

    def parts(history: History) -> dict[str, np.ndarray]:
        suited = model if len(history.day) >= 365 else cautious
        found = fit_curve(history, suited).decompose(history.day)
        return {
            "date": epoch_days_to_dates(history.day),
            **{name: found[name] for name in names},
        }

    cautious = replace(
        model, yearly_scale=model.yearly_scale or FORECAST_MODEL.yearly_scale
    )
    names = ("trend", "weekly", "yearly")
    columns = "date date, trend double, weekly double, yearly double"
    split = drop_skipped_rows(
        map_series(sales, parts, columns, min_points), keep_skipped
    )
    return split.withColumn("forecast", col("trend") + col("weekly") + col("yearly"))


def forecast_ahead(
    sales: DataFrame,
    horizon: int = HORIZON_DAYS,
    min_points: int = MIN_POINTS,
    model: DemandModel = FORECAST_MODEL,
    keep_skipped: bool = False,
) -> DataFrame:
    """Predict the ``horizon`` days after each series' own last date from its dated reports."""

    def ahead(history: History) -> dict[str, np.ndarray]:
        days_ahead = np.arange(1, horizon + 1, dtype="int32")
        day = history.day[-1] + days_ahead
        forecast = fit_curve(history, model).predict(day)
        return {
            "date": epoch_days_to_dates(day),
            "days_ahead": days_ahead,
            "forecast": forecast,
        }

    columns = "date date, days_ahead int, forecast double"
    outcome = map_series(sales.filter(all_not_null("date")), ahead, columns, min_points)
    return drop_skipped_rows(outcome, keep_skipped)


def rolling_backtest(
    sales: DataFrame,
    folds: int = 3,
    horizon: int = HORIZON_DAYS,
    min_points: int = 365,
    model: DemandModel = FORECAST_MODEL,
    keep_skipped: bool = False,
) -> DataFrame:
    """Predict each of the table's last ``folds`` horizons from the reports before it.

    Returns the held-out rows with their ``cutoff_date``, ``forecast`` and, as a ``baseline``, the
    mean units up to the cut-off. A series takes part once it has ``min_points`` rows by then.
    """

    def held_out(history: History) -> dict[str, np.ndarray]:
        results = []
        for cutoff in cutoffs:
            known = history.take(history.day <= cutoff)
            day = history.day[
                (history.day > cutoff) & (history.day <= cutoff + horizon)
            ]
            if len(day) and known.rows >= max(min_points, 1):
                forecast = fit_curve(known, model).predict(day)
                results.append(np.broadcast_arrays(cutoff, day, known.level, forecast))
        cutoff, day, baseline, forecast = (
            np.hstack(results) if results else np.empty((4, 0))
        )
        dates = {
            "cutoff_date": epoch_days_to_dates(cutoff),
            "date": epoch_days_to_dates(day),
        }
        return {**dates, "baseline": baseline, "forecast": forecast}

    dated = series.zero_missing_counts(truncate_to_date(sales)).filter(
        all_not_null("date")
    )
    last_day = dated.agg(F.max(epoch_day())).first()[0] or 0
    cutoffs = [last_day - horizon * fold for fold in range(1, folds + 1)]
    columns = "cutoff_date date, date date, baseline double, forecast double"
    predictions = map_series(dated, held_out, columns, min_points)
    recent = dated.filter(col("date") > date_from_unix_date(lit(min(cutoffs))))
    if split_by_size(recent).oversized is not None:
        return drop_skipped_rows(
            _salted_join_predictions(recent, materialize(predictions)), keep_skipped
        )
    if keep_skipped:
        return recent.join(predictions, SERIES_DAY_KEYS, "right")
    return recent.join(drop_skipped_rows(predictions), SERIES_DAY_KEYS)


def build_forecast_calendar(
    rows: DataFrame, horizon: int = HORIZON_DAYS, keys: Sequence[str] = ()
) -> DataFrame:
    """Per key, its distinct dates and the ``horizon`` days after the last; gaps stay gaps."""
    dated = rows.select(*keys, "date").filter(all_not_null(*keys, "date"))
    # A series seldom repeats a date, so thinning before the shuffle would hold nearly every row.
    per_series = set(SERIES_KEYS) <= set(keys)
    days = (
        colocate_series(dated, lambda part: part.distinct())
        if per_series
        else dated.distinct()
    )
    observed = days.withColumn("is_future", lit(False))
    if horizon < 1:
        return observed
    last = dated.groupBy(*keys).agg(F.max("date").alias("last"))
    first_day, last_day = (
        expr(f"last + INTERVAL {days} DAYS") for days in (1, horizon)
    )
    future = last.select(*keys, explode(sequence(first_day, last_day)).alias("date"))
    return observed.unionByName(future.withColumn("is_future", lit(True)))


def forecast_total(
    sales: DataFrame, horizon: int = HORIZON_DAYS, model: DemandModel = IN_SAMPLE_MODEL
) -> DataFrame:
    """The chain's daily ``total_units`` and their ``forecast``, for the history and the horizon.

    Raises:
        ValueError: If the sales cover fewer than two dates, or the fit fails.
    """
    totals = daily_sales(truncate_to_date(sales)).withColumn("chain", lit("all"))
    forecast = materialize(_forecast_totals(totals, ["chain"], horizon, 2, model))
    (reason,) = forecast.select("skip_reason").first() or ["no dated report"]
    if reason:
        raise ValueError(
            f"Forecasting total demand needs a fit to at least two dates ({reason})"
        )
    return forecast.select("date", "total_units", "forecast")


def forecast_totals_by(
    sales: DataFrame,
    by: Sequence[str] = ("category",),
    horizon: int = HORIZON_DAYS,
    min_dates: int = MIN_POINTS,
    model: DemandModel = _SMOOTH_YEARLY_MODEL,
    keep_skipped: bool = False,
) -> DataFrame:
    """``forecast_total`` per group, inside an 80% band that widens over the horizon."""
    totals = daily_sales(truncate_to_date(sales), by)
    return drop_skipped_rows(
        _forecast_totals(totals, by, horizon, min_dates, model), keep_skipped
    )


def _salted_join_predictions(reports: DataFrame, outcome: DataFrame) -> DataFrame:
    """Reports with their day's prediction, and the skipped series. Tasks share a crowded day."""
    skipped = isnotnull("skip_reason")
    reports, predictions = salt_duplicate_keys(reports, outcome.filter(~skipped))
    dealt = [key for key in (SHARE, SHARE_PARTITION) if key in predictions.columns]
    joined = reports.join(predictions, [*SERIES_DAY_KEYS, *dealt]).drop(*dealt)
    return joined.unionByName(outcome.filter(skipped), allowMissingColumns=True)


def _append_fit(table: pa.Table, min_points: int, model: DemandModel) -> pa.Table:
    """Add the ``_FIT_COLUMNS`` to the rows of one series."""
    history = read_history(table)
    size = table.num_rows
    missing = table["units_sold"].null_count
    forecast = pa.nulls(size, pa.float64())
    rmse = None
    converged = None
    reason = get_skip_reason(history, min_points)
    if reason is None and missing and size - missing < MIN_KNOWN_UNITS:
        reason = "too few known units"
    if reason is None:
        try:
            if missing:
                curve = fit_curve(
                    read_history(table.filter(table["units_sold"].is_valid())), model
                )
                fitted = curve.predict(history.day)
            else:
                curve = fit_curve(history, model)
                fitted = curve.fitted
            entries = np.searchsorted(history.day, table[DAY_COL].to_numpy())
            forecast, rmse, converged = (
                pa.array(fitted[entries]),
                curve.rmse,
                curve.converged,
            )
        except FIT_ERRORS as error:
            reason = f"fit failed: {error}"
    return (
        table.append_column("forecast", forecast)
        .append_column("fit_rmse", pa.repeat(pa.scalar(rmse, pa.float64()), size))
        .append_column("converged", pa.repeat(pa.scalar(converged, pa.bool_()), size))
        .append_column("skip_reason", pa.repeat(pa.scalar(reason, pa.string()), size))
    )


def _forecast_totals(
    totals: DataFrame,
    keys: Sequence[str],
    horizon: int,
    min_dates: int,
    model: DemandModel,
) -> DataFrame:
    """Fit and extend each key's daily totals, of which a task gets one row per date."""

    def extend(history: History) -> dict[str, np.ndarray]:
        curve = fit_curve(history, model)
        day = np.append(history.day, history.day[-1] + np.arange(1, horizon + 1))
        observed = np.append(history.mean, np.zeros(horizon)).astype("int64")
        forecast = curve.predict(day)
        margin = curve.margin(history, day)
        return {
            "date": epoch_days_to_dates(day),
            "total_units": np.ma.masked_where(day > history.day[-1], observed),
            "forecast": forecast,
            "forecast_low": forecast - margin,
            "forecast_high": forecast + margin,
        }

    columns = "date date, total_units bigint, forecast double, forecast_low double, forecast_high double"
    days = totals.withColumns(
        {DAY_COL: to_epoch_days(totals), "units_sold": col("total_units")}
    )
    return map_histories(days, keys, extend, columns, min_dates)
