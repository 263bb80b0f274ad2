"""Cluster series by weekday sales profile, so that similar series can share delivery days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfcast.functions.measures import all_not_null
from shelfcast.operators.series import MIN_POINTS, zero_missing_counts
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.scratch import materialize

_WEEKDAYS = range(7)
_SEEDS = range(20)

# K-means stops once no centroid moves by more than this fraction of the profiles' standard deviation.
_CONVERGENCE_TOLERANCE = 1e-4


def build_weekday_profiles(sales: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Compute each series' mean units per weekday (Monday first), normalized by its overall mean.

    A series needs ``min_points`` dated reports, all seven weekdays and positive total units.
    """
    rows = zero_missing_counts(sales).filter(all_not_null(*SERIES_DAY_KEYS))
    weekday_totals = rows.groupBy(*SERIES_KEYS, F.weekday("date").alias("weekday")).agg(
        F.sum("units_sold").cast("double").alias("units"), count("*").alias("reports")
    )

    def seasonal_index(weekday: int) -> Column:
        units, report_count = (
            F.sum(when(col("weekday") == weekday, col(name)))
            for name in ("units", "reports")
        )
        # Divide exact products only once, so that equal profiles produce identical doubles.
        return try_divide(units * F.sum("reports"), report_count * F.sum("units"))

    is_eligible = (
        (F.sum("reports") >= min_points) & (count("*") == 7) & (F.sum("units") > 0)
    )
    profiles = weekday_totals.groupBy(*SERIES_KEYS).agg(
        array(*map(seasonal_index, _WEEKDAYS)).alias("profile"),
        is_eligible.alias("eligible"),
    )
    return profiles.filter("eligible").drop("eligible")


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means ``cluster_id`` and the Euclidean ``distance`` to that cluster's centroid.

    No cluster is empty. ``num_clusters`` is capped at the number of distinct profiles.
    """
    profiles = materialize(profiles)
    variance = sum(var_pop(col("profile")[weekday]) for weekday in _WEEKDAYS)
    distinct_count, stddev = profiles.agg(
        count_distinct("profile"), sqrt(variance)
    ).first()
    num_clusters = min(num_clusters, distinct_count)
    if num_clusters < 2:
        return profiles.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})

    points = profiles.withColumn("features", array_to_vector(col("profile")))
    assigned = _fit_without_empty_clusters(
        points, num_clusters, _CONVERGENCE_TOLERANCE * stddev
    ).transform(points)
    mean_profile = array(*(avg(col("profile")[weekday]) for weekday in _WEEKDAYS))
    centroids = broadcast(
        assigned.groupBy("cluster_id").agg(mean_profile.alias("mean"))
    )
    squared_diffs = (
        (col("profile")[weekday] - col("mean")[weekday]) ** 2 for weekday in _WEEKDAYS
    )
    return assigned.join(centroids, "cluster_id").select(
        *profiles.columns, "cluster_id", sqrt(sum(squared_diffs)).alias("distance")
    )


def _fit_without_empty_clusters(
    points: DataFrame, num_clusters: int, tol: float
) -> KMeansModel:
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=300, tol=tol, predictionCol="cluster_id"
        )
        model = kmeans.setInitSteps(2 + seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"K-means left one of {num_clusters} clusters empty from every start"
    )
