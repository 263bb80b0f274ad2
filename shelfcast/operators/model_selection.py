"""Select each series' forecast model by out-of-sample error.

Each series is split into four-week periods, counted back from its last date. Every candidate
predicts each of the most recent periods from the days before it, so all are scored on the same
holdout days. Multiple rows for the same day are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.measures import all_not_null
from shelfcast.kernels.autoregression import autoregressive_forecast
from shelfcast.kernels.demand_curve import FORECAST_MODEL, History, fit_curve
from shelfcast.operators.histories import (
    DAY_COL,
    drop_skipped_rows,
    map_histories,
    map_series,
    mean_units,
    pool_by_day,
)
from shelfcast.operators.series import truncate_to_date
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.skew import colocate_series
from shelfcast.sources.scratch import materialize

PERIOD_DAYS = 28
FAMILIES = ("trend_and_season", "autoregressive", "pooled")

_PERIODS_PER_YEAR = 13

Forecaster = Callable[[History, np.ndarray], np.ndarray]


def _forecast_with_curve(history: History, day: np.ndarray, **settings) -> np.ndarray:
    return fit_curve(history, replace(FORECAST_MODEL, **settings)).predict(day)


# Candidates trained on a single series, keyed by model family and settings.
SERIES_MODELS: Mapping[tuple[str, str], Forecaster] = {
    ("trend_and_season", "bend_scale=0.05"): partial(
        _forecast_with_curve, bend_scale=0.05
    ),
    ("trend_and_season", "bend_scale=0.5"): partial(
        _forecast_with_curve, bend_scale=0.5
    ),
    ("trend_and_season", "yearly=0"): partial(_forecast_with_curve, yearly=0),
    ("autoregressive", "lags=7"): partial(autoregressive_forecast, lags=7),
    ("autoregressive", "lags=28"): partial(autoregressive_forecast, lags=28),
}


def evaluate_candidates(
    sales: DataFrame,
    folds: int = 2,
    min_days: int = PERIOD_DAYS,
    models: Mapping[tuple[str, str], Forecaster] = SERIES_MODELS,
    keep_skipped: bool = False,
) -> DataFrame:
    """Return the number of scored days and the mean absolute error per series and candidate.

    A period is scored if the series has ``min_days`` observed days before it. With
    ``keep_skipped``, a series whose per-series models could not be scored gets a ``skip_reason``.
    """
    valid_sales = truncate_to_date(sales).filter(all_not_null(*SERIES_DAY_KEYS))

    def cross_validate(history: History) -> dict[str, np.ndarray]:
        period = (history.day[-1] - history.day) // PERIOD_DAYS
        errors = []
        for fold in range(folds):
            train, holdout = history.take(period > fold), history.take(period == fold)
            if len(train.day) >= min_days and len(holdout.day):
                predictions = [
                    predict(train, holdout.day) for predict in models.values()
                ]
                errors.append(np.abs(np.array(predictions) - holdout.mean))
        if not errors:
            return {}
        errors, (families, settings) = np.hstack(errors), zip(*models)
        return {
            "model": np.array(families),
            "settings": np.array(settings),
            "scored_days": np.full(len(models), errors.shape[1]),
            "mae": errors.mean(axis=1),
        }

    output_ddl = "model string, settings string, scored_days bigint, mae double"
    series_errors = map_series(valid_sales, cross_validate, output_ddl, min_days)
    daily_stats = colocate_series(valid_sales, partial(pool_by_day, keys=SERIES_KEYS))
    errors = series_errors.unionByName(
        _evaluate_pooled_model(daily_stats, folds, min_days), allowMissingColumns=True
    )
    return drop_skipped_rows(errors, keep_skipped)


def build_model_report(sales: DataFrame, **eval_kwargs) -> DataFrame:
    """Report the selected model for every series, with a ``skip_reason`` if scoring was skipped."""
    errors = materialize(evaluate_candidates(sales, keep_skipped=True, **eval_kwargs))
    all_series = sales.select(*SERIES_KEYS).dropna().distinct()
    report = all_series.join(
        choose_models(drop_skipped_rows(errors)), SERIES_KEYS, "left"
    )
    report = report.join(
        errors.select(*SERIES_KEYS, "skip_reason").dropna(), SERIES_KEYS, "left"
    )
    default_reason = when(isnull("model"), "too few dates before its last four weeks")
    return report.withColumn("skip_reason", coalesce("skip_reason", default_reason))


def choose_models(errors: DataFrame) -> DataFrame:
    """Return the candidate with the lowest MAE per series, along with each family's lowest MAE.

    The selected ``mae`` is a minimum over candidates, so it somewhat understates future error.
    """
    family_maes = {
        f"{name}_mae": F.min(when(col("model") == name, col("mae")))
        for name in FAMILIES
    }
    best = errors.groupBy(*SERIES_KEYS).agg(
        F.min(struct("mae", "model", "settings", "scored_days")).alias("best"),
        *(error.alias(name) for name, error in family_maes.items()),
    )
    best_columns = [
        f"best.{name}" for name in ("model", "settings", "scored_days", "mae")
    ]
    return best.select(*SERIES_KEYS, *best_columns, *family_maes)


def refit_chosen_models(
    sales: DataFrame,
    choices: DataFrame,
    horizon: int,
    models: Mapping[tuple[str, str], Forecaster] = SERIES_MODELS,
) -> DataFrame:
    """Refit the ``model`` and ``settings`` chosen for each series on its full history.

    Returns one row per such series, with either an ``outlook`` array of forecasts for the
    ``horizon`` days after its last date, or a ``skip_reason``.
    """

    def refit(
        history: History, model: str, settings: str
    ) -> dict[str, list[np.ndarray]]:
        return {
            "outlook": [models[model, settings](history, history.day[-1] + days_ahead)]
        }

    days_ahead = np.arange(1, horizon + 1)
    valid_sales = truncate_to_date(sales).filter(all_not_null(*SERIES_DAY_KEYS))
    daily_stats = colocate_series(valid_sales, partial(pool_by_day, keys=SERIES_KEYS))
    model_keys = ["model", "settings"]
    is_pooled = col("model") == "pooled"
    train = daily_stats.join(
        choices.filter(~is_pooled).select(*SERIES_KEYS, *model_keys), SERIES_KEYS
    )
    per_series = map_histories(
        train,
        [*SERIES_KEYS, *model_keys],
        refit,
        "outlook array<double>",
        1,
        model_keys,
    )
    pooled = _forecast_pooled(daily_stats, horizon).join(
        choices.filter(is_pooled), SERIES_KEYS, "left_semi"
    )
    return per_series.drop(*model_keys).unionByName(pooled, allowMissingColumns=True)


def _forecast_pooled(daily_stats: DataFrame, horizon: int) -> DataFrame:
    """Train the pooled model on all periods and repeat its next-week forecast over the horizon."""
    features = materialize(
        _build_weekday_features(daily_stats, PERIOD_DAYS, week_ahead=True)
    )
    is_future = col("period") < 0
    predictions = _predict_pooled(
        _build_training_examples(features.filter(~is_future)),
        features.filter(is_future),
    )
    units = (col("base") + col("prediction") * col("scale")).alias("units")
    week = sort_array(collect_list(struct("first_day", units)))["units"].alias("week")
    outlook = F.slice(flatten(array_repeat("week", horizon // 7 + 1)), 1, horizon)
    return (
        predictions.groupBy(*SERIES_KEYS)
        .agg(week)
        .select(*SERIES_KEYS, outlook.alias("outlook"))
    )


def _predict_pooled(train: DataFrame, df: DataFrame) -> DataFrame:
    """Fit a linear model on ``train`` and add its ``prediction`` to ``df``; 0 if ``train`` is empty."""
    if train.isEmpty():
        return df.withColumn("prediction", lit(0.0))
    vector_columns = {"features": array_to_vector(col("features"))}
    model = LinearRegression(regParam=1e-4, solver="normal").fit(
        train.withColumns(vector_columns)
    )
    return model.transform(df.withColumns(vector_columns))


def _evaluate_pooled_model(
    daily_stats: DataFrame, folds: int, min_days: int
) -> DataFrame:
    """Return the per-series MAE of one linear model trained on the earlier periods of all series."""
    examples = _build_training_examples(
        materialize(_build_weekday_features(daily_stats, min_days))
    )
    is_holdout = col("period") < folds
    scored = _predict_pooled(examples.filter(~is_holdout), examples.filter(is_holdout))
    return scored.groupBy(*SERIES_KEYS).agg(
        lit("pooled").alias("model"),
        lit("linear").alias("settings"),
        count("*").alias("scored_days"),
        avg(F.abs(col("prediction") - col("label")) * col("scale")).alias("mae"),
    )


def _build_training_examples(features: DataFrame) -> DataFrame:
    """Explode weekday features to one row per observed day, with scaled units as the ``label``."""
    daily_units = features.withColumn("units", explode("up_to_four_days"))
    label = ((col("units") - col("base")) / col("scale")).alias("label")
    return daily_units.select(*SERIES_KEYS, "period", "scale", "features", label)


def _build_weekday_features(
    daily_stats: DataFrame, min_days: int, week_ahead: bool = False
) -> DataFrame:
    """Build lag features per period and weekday, normalized by the preceding quarter's mean.

    Normalizing lets low- and high-volume series train one model. With ``week_ahead``, the seven
    days after each series' last date are included as period -1, with null units.
    """
    last_day = F.max(DAY_COL).over(Window.partitionBy(*SERIES_KEYS))
    daily_stats = daily_stats.withColumns({"last_day": last_day, "units": mean_units()})
    if week_ahead:
        max_offset = when(col(DAY_COL) == col("last_day"), 7).otherwise(0)
        daily_stats = daily_stats.withColumn(
            "ahead", explode(sequence(lit(0), max_offset))
        )
        observed = when(col("ahead") == 0, col("units"))
        daily_stats = daily_stats.withColumns(
            {DAY_COL: col(DAY_COL) + col("ahead"), "units": observed}
        )
    daily_stats = daily_stats.withColumn(
        "period", floor((col("last_day") - col(DAY_COL)) / PERIOD_DAYS)
    )
    weekday_stats = daily_stats.groupBy(
        *SERIES_KEYS, "period", pmod(DAY_COL, lit(7)).alias("weekday")
    ).agg(
        F.sum("units").alias("units"),
        count("units").alias("days"),
        F.min(DAY_COL).alias("first_day"),
        collect_list("units").alias("up_to_four_days"),
    )

    def lag_window(min_lag: int, max_lag: int, *extra_keys: str) -> WindowSpec:
        window = Window.partitionBy(*SERIES_KEYS, *extra_keys).orderBy(desc("period"))
        return window.rangeBetween(-max_lag, -min_lag)

    def mean_over(window: WindowSpec) -> Column:
        return F.sum("units").over(window) / F.sum("days").over(window)

    expanding_window = lag_window(1, Window.unboundedFollowing)
    year_lag = _PERIODS_PER_YEAR
    base = coalesce(mean_over(lag_window(1, 3)), mean_over(expanding_window))
    scale = F.abs(base) + 1
    lag_features = [
        mean_over(lag_window(1, 1)) - base,
        mean_over(lag_window(1, 3, "weekday")) - base,
        mean_over(expanding_window) - base,
        mean_over(lag_window(year_lag, year_lag))
        - mean_over(lag_window(year_lag + 1, year_lag + 3)),
    ]
    features = weekday_stats.select(
        *SERIES_KEYS,
        "period",
        "first_day",
        "up_to_four_days",
        base.alias("base"),
        scale.alias("scale"),
        array(*(coalesce(feature / scale, lit(0.0)) for feature in lag_features)).alias(
            "features"
        ),
        F.sum("days").over(expanding_window).alias("known_days"),
    )
    return features.filter(col("known_days") >= min_days).drop("known_days")
