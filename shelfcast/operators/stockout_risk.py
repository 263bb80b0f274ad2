"""Predict each series' daily stockout probability from features known at the start of the day."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    rint,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import epoch_day
from shelfcast.functions.measures import all_not_null, is_set, is_stockout, sum_or_zero
from shelfcast.operators import series
from shelfcast.operators.series import SERIES_HASH
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.skew import split_by_size
from shelfcast.sources.scratch import materialize

FEATURES = [
    "cover",
    "volume",
    "weekday_lift",
    "promoted",
    "holiday",
    "in_debt",
    "is_new",
]

_RECENT_DAYS = 28


def build_stockout_features(sales: DataFrame) -> DataFrame:
    """Build the ``stockout`` label and ``FEATURES`` for each report with a series key and date.

    Features use the report's opening stock and flags, plus units sold on strictly earlier dates,
    to measure stock coverage of recent demand, demand volume and weekday lift. They are quantized
    so that the number of distinct feature vectors stays small regardless of input size.
    """

    def featurize_ordinary(reports: DataFrame) -> DataFrame:
        return _with_lagged_features(
            reports.withColumns({"units": col("units_sold"), "reports": lit(1)})
        )

    def featurize_skewed(reports: DataFrame) -> DataFrame:
        aggregates = F.sum("units_sold").alias("units"), count("*").alias("reports")
        daily = materialize(
            _with_lagged_features(reports.groupBy(*SERIES_DAY_KEYS).agg(*aggregates))
        )
        return reports.join(daily, SERIES_DAY_KEYS)

    stock = col("inventory_level")
    demand_level = col("level")
    feature_exprs = [
        _quantize(_safe_log1p(stock) - _safe_log1p(demand_level), 0.05),
        _quantize(_safe_log1p(demand_level), 0.5),
        _quantize(col("lift"), 0.05),
        is_set("is_promo"),
        is_set("is_holiday"),
        stock < 0,
        demand_level.isNull(),
    ]
    features = [
        expr.cast("double").alias(name) for name, expr in zip(FEATURES, feature_exprs)
    ]
    dated = split_by_size(
        series.zero_missing_counts(sales).filter(all_not_null(*SERIES_DAY_KEYS))
    )
    keys = [*series.get_position_columns(sales), *SERIES_DAY_KEYS]
    return (
        dated.map(featurize_ordinary, featurize_skewed)
        .union()
        .select(*keys, is_stockout().alias("stockout"), *features)
    )


def score_stockout_risk(sales: DataFrame, scored_days: int = 90) -> DataFrame:
    """Predict ``risk`` for the last ``scored_days`` with one logistic model fit on earlier reports.

    Training reports with identical features and label are aggregated into one weighted example,
    so the model learns from every report without scanning the sales on each iteration.
    """
    last_day = (
        sales.filter(all_not_null(*SERIES_DAY_KEYS)).agg(F.max(epoch_day())).first()[0]
        or 0
    )
    keys = struct(*series.get_position_columns(sales), *SERIES_DAY_KEYS)
    scoring_key = when(epoch_day() > last_day - scored_days, keys).alias("report")
    examples = materialize(
        build_stockout_features(sales)
        .groupBy(scoring_key, "stockout", *FEATURES)
        .count()
    )
    examples = examples.withColumn("features", array_to_vector(array(*FEATURES)))
    training = examples.filter(isnull("report"))
    scored = examples.filter(isnotnull("report"))

    training = training.withColumn("label", col("stockout").cast("double"))
    report_count, stockout_count = training.agg(
        sum_or_zero("count"), sum_or_zero(F.expr("count * label"))
    ).first()
    if stockout_count in (0, report_count):
        # The training data has at most one class, so fall back to the Laplace-smoothed base rate.
        scored = scored.withColumn(
            "risk", lit((stockout_count + 1) / (report_count + 2))
        )
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            weightCol="count",
            predictionCol="risk",
            regParam=1e-4,
            tol=0.05,
        )
        scored = estimator.fit(training).transform(scored)
    return scored.select("report.*", "stockout", "risk")


def _with_lagged_features(rows: DataFrame) -> DataFrame:
    """Add the recent demand ``level`` and the weekday ``lift``, using only earlier dates.

    Each row holds total ``units`` and a count of ``reports``, so it can be either a single report
    or a daily aggregate.
    """

    def cumulative_sums(lag_days: int, *extra_keys: str) -> list[Column]:
        window = Window.partitionBy(SERIES_HASH, *SERIES_KEYS, *extra_keys).orderBy(
            "day"
        )
        window = window.rangeBetween(Window.unboundedPreceding, -lag_days)
        return [agg.over(window) for agg in (F.sum("units"), F.sum("reports"))]

    # Subtracting two cumulative sums costs far less per row than a sliding window.
    total_sums = cumulative_sums(1)
    older_sums = cumulative_sums(_RECENT_DAYS + 1)
    recent_sums = [
        total - zeroifnull(older) for total, older in zip(total_sums, older_sums)
    ]
    overall_mean = try_divide(*total_sums)
    weekday_mean = coalesce(try_divide(*cumulative_sums(1, "weekday")), overall_mean)
    lagged_features = {
        "level": coalesce(try_divide(*recent_sums), overall_mean),
        "lift": _safe_log1p(weekday_mean) - _safe_log1p(overall_mean),
    }
    calendar_cols = {"day": epoch_day(), "weekday": weekday("date")}
    return (
        series.with_series_hash(rows)
        .withColumns(calendar_cols)
        .withColumns(lagged_features)
        .drop(SERIES_HASH)
    )


def _safe_log1p(quantity: Column) -> Column:
    """Return ``log(1 + quantity)``, treating negative and null quantities as 0."""
    return log1p(greatest(quantity, lit(0)))


def _quantize(value: Column, step_size: float) -> Column:
    return rint(value / step_size) * step_size
