"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from shelfcast.skew import SERIES_LIMIT_SETTING
from tests import odd_tables
from tests.helpers import create_isolated_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Fail on codegen errors instead of silently falling back to slower interpreted execution.
        "spark.sql.codegen.fallback": "false",
        # Small memory pages and fast JIT compilation reduce the overhead of many tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
        ),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def splitting(spark) -> SparkSession:
    """Return a session that treats series over 40 rows as oversized and writes small files."""
    small_files_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    return create_isolated_session(
        spark, {SERIES_LIMIT_SETTING: "40", **small_files_conf}
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a data directory with enough series to evaluate model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def long_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with additional series long enough for every model."""
    tables = odd_tables.with_long_series(odd_tables.build())
    return odd_tables.write(tmp_path_factory.mktemp("long"), tables)


@pytest.fixture(params=["medium_dir", "long_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the provided dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(request.param)
