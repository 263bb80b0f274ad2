"""Spark session fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from tests.helpers import create_isolated_session


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Return a session that mimics large inputs by forcing shuffles and small Arrow batches."""
    conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return create_isolated_session(spark, conf)
