"""Shared job utilities for running steps concurrently and reporting run metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfcast.sources.files import join_path, write_json

log = logging.getLogger("shelfcast")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs use slots large ones leave idle.

    Returns their results in order. Waits for all steps to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def observed(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame], *figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` with ``store`` and collect named aggregate metrics in the same pass."""
    observation = Observation()
    return store(rows.observe(observation, *figures)), observation.get


def write_report(
    spark: SparkSession, out_dir: str, job_name: str, **results: Any
) -> None:
    """Log a job's results and write them to ``<job_name>_report.json`` in its output directory."""
    log.info("%s: %s", job_name, results)
    write_json(spark, join_path(out_dir, f"{job_name}_report.json"), results)
