"""Queries for machine learning models trained across series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import plan
from shelfcast.operators import model_selection, weekday_clusters
from shelfcast.operators.demand_effects import demand_effects
from shelfcast.operators.stockout_risk import score_stockout_risk
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import store_days, table_path


def demand_effects_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate marginal effects of promotions, holidays and price on daily demand per category."""
    return demand_effects(store_days(spark, data_dir), by="category")


def stockout_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stockout probability as of the start of day for each record in the last 90 days."""
    return score_stockout_risk(store_days(spark, data_dir))


def cluster_weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign series to four clusters based on their day-of-week demand profiles."""
    profiles = weekday_clusters.build_weekday_profiles(store_days(spark, data_dir))
    return weekday_clusters.cluster_profiles(profiles)


def choose_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' best model on an eight-week holdout, or why none was selected."""
    return model_selection.build_model_report(store_days(spark, data_dir))


def forecast_with_chosen_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days ahead with each series' selected model, falling back to its recent mean."""
    source = table_path(data_dir, "store_days")
    return plan.forecast_with_chosen_models(
        spark, source, create_scratch_folder(spark, "chosen")
    )
