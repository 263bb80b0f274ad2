"""Check that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import expr, rand

from shelfcast.operators.stockouts import estimate_stockout_series_counts
from shelfcast.plans import exploration
from tests.compare import assert_same_rows


def assert_quantile(estimate: float, values: pd.Series, probability: float) -> None:
    assert (values < estimate).mean() <= probability + 0.01
    assert (values <= estimate).mean() >= probability - 0.01


def assert_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_column_profile(spark, data_dir):
    sales_pdf = pd.read_parquet(f"{data_dir}/store_days.parquet")
    sales_pdf["price"] = sales_pdf.price.where(np.isfinite(sales_pdf.price))
    profile = exploration.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 9
    for row in profile:
        values = sales_pdf[row.column_name].dropna()
        assert row.n == len(values)
        assert_count(row.distinct_count, values.nunique())
        for estimate, probability in zip(
            (row.q1, row.median, row.q3), (0.25, 0.5, 0.75)
        ):
            if values.dtype == object:
                assert estimate is None
            else:
                assert_quantile(estimate, values, probability)


def test_demand_quantiles(spark, data_dir):
    sales_pdf = pd.read_parquet(f"{data_dir}/store_days.parquet").dropna(
        subset="units_sold"
    )
    groups = sales_pdf.groupby(["store_id", "category"]).units_sold
    actual = exploration.approx_demand_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in actual} == groups.size().to_dict()
    for row in actual:
        for estimate, probability in zip((row.p50, row.p90, row.p95), (0.5, 0.9, 0.95)):
            assert_quantile(estimate, groups.get_group(row[:2]), probability)


def test_high_cardinality_series_counts_ignore_duplicates_and_row_order(spark):
    sales_df = spark.range(20_000, numPartitions=1).selectExpr(
        "DATE '2024-01-01' AS date",
        "'S' AS store_id",
        "string(id) AS product_id",
        "'North' AS region",
        "id % 2 AS units_sold",
        "0L AS inventory_level",
    )
    baseline = estimate_stockout_series_counts(sales_df).toArrow()
    assert_count(baseline["active_series"][0].as_py(), 20_000)
    assert_count(baseline["stockout_series"][0].as_py(), 10_000)
    shuffled_df = sales_df.union(sales_df).repartition(3).sortWithinPartitions(rand(1))
    result_df = estimate_stockout_series_counts(shuffled_df).withColumn(
        "row_count", expr("row_count DIV 2")
    )
    assert_same_rows(result_df, baseline)
