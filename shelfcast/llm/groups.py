"""Join helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Maximum row count for broadcasting a narrow table, such as a list of ids.
MAX_BROADCAST_ROWS = 2_000_000

# The salts that a group uses are tracked in a 64-bit mask, one bit per salt.
_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    summary: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to every row, keeping only the groups that satisfy ``having``.

    A window function would send a whole group to one task. Instead, groups are partially aggregated
    before the shuffle, and the results are replicated to each salt that the group actually uses.
    Adaptive query execution can split those partitions further. Rows with a null key are dropped.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(_SALTS)).cast("int")
    )
    aggregated_df = salted_df.groupBy(key).agg(
        bit_or(expr("shiftleft(1L, _salt)")).alias("_used"),
        (lit(True) if having is None else having).alias("_wanted"),
        *(aggregate.alias(name) for name, aggregate in summary.items()),
    )
    salts = sequence(lit(0), lit(_SALTS - 1))
    used_salt = explode(F.filter(salts, lambda salt: bit_get("_used", salt) == 1))
    replicated_df = aggregated_df.filter("_wanted").select(
        key, used_salt.alias("_salt"), *summary
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(table) if table.count() <= max_rows else table


def with_lookup(
    df: DataFrame, table: DataFrame, key: str, max_rows: int = 200_000
) -> DataFrame:
    """Add a lookup table's columns with a null-safe left join. Its keys must be unique.

    A table too large to broadcast falls back to a shuffle join; adaptive query execution splits the
    skewed keys of such a many-to-one join.
    """
    value_columns = [name for name in table.columns if name != key]
    lookup_df = broadcast_if_small(table, max_rows).alias("lookup")
    join_condition = col(f"rows.{key}").eqNullSafe(col(f"lookup.{key}"))
    joined = (
        df.drop(*value_columns).alias("rows").join(lookup_df, join_condition, "left")
    )
    return joined.select("rows.*", *(f"lookup.{name}" for name in value_columns))
