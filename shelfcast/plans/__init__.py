"""Named queries over the retail tables, each taking a SparkSession and a data directory.

A query that wraps a job runs the whole job and writes its outputs to a scratch folder; call the job
directly to persist them. Each ``<module>_sql`` module reimplements the exact queries of
``<module>`` in DuckDB SQL, as an independent reference for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    corrections,
    exploration,
    forecasting,
    learning,
    replenishment,
    series,
    streams,
)

QUERY_MODULES = (
    exploration,
    series,
    forecasting,
    learning,
    replenishment,
    corrections,
    streams,
)


@cache
def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
