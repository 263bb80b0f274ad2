"""Tests for models trained across multiple series."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from shelfcast.operators import model_selection, stockout_risk, weekday_clusters
from shelfcast.plans import learning
from shelfcast.schema import FLAG_COLUMNS, SERIES_KEYS
from shelfcast.sources.tables import store_days
from tests.compare import assert_same_rows
from tests.helpers import (
    collect_column,
    day,
    read_reports_as_pandas,
    make_sales_df,
    series_rows,
)


def test_demand_effects_match_ridge_regression_with_series_fixed_effects(
    spark, odd_dir
):
    actual = (
        learning.demand_effects_by_category(spark, odd_dir)
        .toPandas()
        .set_index("category")
    )
    reports = pd.read_parquet(f"{odd_dir}/store_days.parquet")
    reports = reports[np.isfinite(reports.price)].dropna(
        subset=[*SERIES_KEYS, "category", "units_sold"]
    )
    assert actual.n.to_dict() == reports.category.value_counts().to_dict()
    for category, group in reports.groupby("category"):
        series_dummies = pd.get_dummies(group.groupby(SERIES_KEYS).ngroup())
        design = np.column_stack(
            [group[FLAG_COLUMNS].fillna(0) != 0, group.price, series_dummies]
        )
        ridge_design = np.vstack([design, np.eye(3, design.shape[1])])
        effects = np.linalg.lstsq(ridge_design, [*group.units_sold, 0, 0, 0])[0][:3]
        np.testing.assert_allclose(actual.loc[category].iloc[1:], effects, atol=1e-8)


def test_stockout_risk_halves_base_rate_brier_score(spark, data_dir):
    scores = learning.stockout_risk_scores(spark, data_dir).toPandas()
    reports = read_reports_as_pandas(data_dir).dropna(subset="date")
    is_holdout = reports.date > reports.date.max() - timedelta(90)
    assert sorted(scores.row_id) == sorted(reports.row_id[is_holdout])
    assert scores.risk.between(0, 1).all()
    base_rate = (reports.units_sold > reports.inventory_level)[~is_holdout].mean()
    model_brier, baseline_brier = (
        ((pred - scores.stockout) ** 2).mean() for pred in (scores.risk, base_rate)
    )
    assert model_brier <= 0.5 * baseline_brier


def test_stockout_features_do_not_leak_future_data(spark, splitting, odd_dir):
    as_of_date = day(9)
    perturbed_cols = {
        "units_sold": when(col("date") >= as_of_date, 999).otherwise(col("units_sold")),
        "inventory_level": when(col("date") > as_of_date, 1).otherwise(
            col("inventory_level")
        ),
    }
    sales_dfs = store_days(spark, odd_dir), store_days(splitting, odd_dir)
    expected, *perturbed_dfs = (
        stockout_risk.build_stockout_features(sales_df)
        .where(col("date") <= as_of_date)
        .drop("stockout")
        for sales_df in (
            sales_dfs[0],
            *(df.withColumns(perturbed_cols) for df in sales_dfs),
        )
    )
    expected = expected.toArrow()
    for features_df in perturbed_dfs:
        assert_same_rows(features_df, expected)


def test_risk_falls_back_to_smoothed_rate_without_prior_stockouts(spark):
    sales_df = make_sales_df(spark, series_rows([1] * 10, inventory_level=5))
    assert collect_column(
        stockout_risk.score_stockout_risk(sales_df, scored_days=2), "risk"
    ) == [0.1, 0.1]


def test_weekday_clusters_are_stable(spark, data_dir):
    result = learning.cluster_weekday_profiles(spark, data_dir).toPandas()
    profiles = np.vstack(result.profile)
    labels = result.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99

    reports_by_series = (
        read_reports_as_pandas(data_dir).dropna(subset="date").groupby(SERIES_KEYS)
    )
    for store_id, product_id, profile in zip(
        result.store_id, result.product_id, profiles
    ):
        group = reports_by_series.get_group((store_id, product_id))
        weekday_means = group.units_sold.groupby(
            pd.to_datetime(group.date).dt.weekday
        ).mean()
        np.testing.assert_allclose(profile, weekday_means / group.units_sold.mean())


def test_cluster_count_does_not_exceed_distinct_weekday_profiles(spark):
    weekend_demand = np.tile([1, 1, 1, 1, 1, 4, 5], 5)
    demand = weekend_demand, 3 * weekend_demand, [2] * 35, [0] * 35, weekend_demand[:29]
    sales_df = make_sales_df(spark, *map(series_rows, demand, "ABCDE"))
    clusters_df = weekday_clusters.cluster_profiles(
        weekday_clusters.build_weekday_profiles(sales_df)
    )
    a, b, c = collect_column(clusters_df, "cluster_id", order_by="product_id")
    assert a == b != c


def test_selects_best_model_per_series(spark):
    rng = np.random.default_rng(0)
    elapsed_days = np.arange(500)
    demand = {
        "seasonal": 90
        + 0.5 * elapsed_days
        + 80 * np.sin(2 * np.pi * elapsed_days * 4 / 365.25),
        "five-day cycle": 100 + 60 * np.sin(2 * np.pi * elapsed_days / 5),
        "closed early": np.full(120, 20),
        "too short": np.full(40, 20),
    }
    reports = [series_rows(rng.poisson(demand[name]), name) for name in demand]
    errors_df = model_selection.evaluate_candidates(make_sales_df(spark, *reports))
    selected = (
        model_selection.choose_models(errors_df).toPandas().set_index("product_id")
    )
    assert set(selected.index) == set(demand) - {"too short"}
    assert selected.model["seasonal"] == "trend_and_season"
    assert selected.model["five-day cycle"] == "autoregressive"
    assert set(selected.scored_days) == {56}
    mae_by_family = selected[[f"{family}_mae" for family in model_selection.FAMILIES]]
    assert selected.mae.equals(mae_by_family.min(axis=1, skipna=False))


def test_candidate_models_do_not_train_on_holdout(spark, long_dir):
    # Without leakage, increasing the holdout units increases every MAE by the same amount.
    sales_df = store_days(spark, long_dir).where("store_id = 'LONG'")
    is_holdout = (
        datediff(F.max("date").over(Window.partitionBy(*SERIES_KEYS)), "date") < 28
    )

    def compute_mae(holdout_units: int) -> pd.Series:
        perturbed_units = when(is_holdout, holdout_units).otherwise(col("units_sold"))
        errors_df = model_selection.evaluate_candidates(
            sales_df.withColumn("units_sold", perturbed_units), folds=1
        )
        return errors_df.toPandas().set_index([*SERIES_KEYS, "model", "settings"]).mae

    mae_deltas = compute_mae(9000) - compute_mae(8000)
    assert len(mae_deltas) == 5 * (len(model_selection.SERIES_MODELS) + 1)
    np.testing.assert_allclose(mae_deltas, 1000)


def test_selects_model_for_all_series_with_at_least_28_training_days(spark, long_dir):
    dates_by_series = (
        read_reports_as_pandas(long_dir).dropna(subset="date").groupby(SERIES_KEYS).date
    )
    train_day_counts = dates_by_series.agg(
        lambda dates: dates[dates <= dates.max() - timedelta(28)].nunique()
    )
    report = (
        learning.choose_forecast_model(spark, long_dir)
        .toPandas()
        .set_index(SERIES_KEYS)
    )
    assert sorted(report.index) == sorted(
        read_reports_as_pandas(long_dir).groupby(SERIES_KEYS).groups
    )
    assert (
        report.model.isna().equals(report.skip_reason.notna())
        and report.model.isna().any()
    )
    selected = report.dropna(subset="model")
    assert sorted(selected.index) == sorted(
        train_day_counts.index[train_day_counts >= 28]
    )
    assert np.isfinite(selected.filter(like="mae")).all(axis=None)
