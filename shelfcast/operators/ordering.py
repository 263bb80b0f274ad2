"""Operators that depend on the order of a whole table or of a very large group.

A plain window would send all those rows to one task. These operators split the ordered rows into
blocks, process each block independently, and pass state to later blocks in one summary row each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from shelfcast.functions.measures import all_not_null
from shelfcast.skew import (
    PARTITION,
    partition_blocks_round_robin,
    deal_rows,
    get_series_limit,
    get_shuffle_partitions,
    estimate_task_count,
)
from shelfcast.sources.scratch import materialize

# Spark numbers part files with five digits, so names sort correctly up to this many files. This
# also bounds the number of summary rows per group, or per table when there are no groups.
MAX_SORTED_FILES = 100_000

FILE, INDEX = "_file", "_index"

# Right-shifting a unique id by these bit counts gives nested blocks: at most 2**16 rows per block,
# and at most 2**24 blocks at either level, regardless of how the ids are distributed.
_BLOCK_SHIFTS = (40, 16)


def write_sorted_files(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    path: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Write the rows as sorted Parquet files, by default in scratch storage, and read them back.

    Adds each row's file name and its index in that file, for ``with_position`` and
    ``with_running_total``. Files are evenly sized as long as ``order_by`` is unique. ``tasks``
    sets the number of files; if it is omitted, Spark decides.
    """
    default_args = (
        [MAX_SORTED_FILES]
        if get_shuffle_partitions(rows.sparkSession) > MAX_SORTED_FILES
        else []
    )
    partition_args = [min(tasks, MAX_SORTED_FILES)] if tasks else default_args
    sorted_rows = rows.repartitionByRange(
        *partition_args, *order_by
    ).sortWithinPartitions(*order_by)
    metadata_columns = {
        FILE: F.col("_metadata.file_name"),
        INDEX: F.col("_metadata.row_index"),
    }
    return materialize(sorted_rows, path).withColumns(metadata_columns)


def with_position(
    sorted_rows: DataFrame, name: str = "position", by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group to the output of ``write_sorted_files``.

    The ``by`` columns must be a prefix of the sort key and contain no nulls.
    """
    summaries = sorted_rows.groupBy(*by, FILE).agg(
        count("*").alias("_weight"), F.min(INDEX).alias("_first")
    )
    position = F.col("_before") + F.col(INDEX) - F.col("_first") + 1
    return _join_block_summaries(sorted_rows, summaries, by).select(
        *sorted_rows.columns, position.alias(name)
    )


def with_running_total(
    sorted_rows: DataFrame,
    weight: Column,
    name: str,
    by: Sequence[str] = (),
    group_totals: Mapping[str, Column] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add an inclusive running total of ``weight`` per group to ``write_sorted_files`` output.

    Each of ``group_totals`` is summed over the whole group and added to all its rows. Pass the
    ``tasks`` value used to sort the rows to sum each file in a separate task.
    """
    totals = group_totals or {}
    sums = [
        F.sum(value).alias(total_name)
        for total_name, value in {"_weight": weight, **totals}.items()
    ]
    summaries = sorted_rows.groupBy(*by, FILE).agg(*sums)
    for total_name in totals:
        summaries = summaries.withColumn(
            total_name, F.sum(total_name).over(Window.partitionBy(*by))
        )
    # Materialize so Spark knows the size and can broadcast small summaries, avoiding a shuffle.
    joined = _join_block_summaries(
        sorted_rows, materialize(summaries) if tasks else summaries, by
    )
    window_keys = [*by, FILE]
    if tasks:
        file_number = regexp_extract(FILE, r"^part-(\d+)", 1).cast("int")
        joined = joined.withColumn(PARTITION, file_number).repartitionById(
            tasks, PARTITION
        )
        window_keys = [PARTITION, *window_keys]
    running_total = F.col("_before") + F.sum(weight).over(
        Window.partitionBy(*window_keys).orderBy(INDEX)
    )
    return joined.select(*sorted_rows.columns, running_total.alias(name), *totals)


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "position",
    by: Sequence[str] = (),
    path: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, leaving the sorted files at ``path`` if given."""
    return with_position(
        write_sorted_files(rows, [*by, *order_by], path), name, by
    ).drop(FILE, INDEX)


def with_bounded_window_columns(
    numbered_rows: DataFrame,
    position: str,
    by: Sequence[str],
    max_offset: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window ``columns`` whose frames extend at most ``max_offset`` rows in either direction.

    To handle very large groups, each is split into blocks of consecutive positions. Rows near a
    boundary are replicated to the adjacent block so that its window frames are complete.
    """
    block_size = max(get_series_limit(numbered_rows.sparkSession), max_offset)
    first_block, row_block, last_block = (
        expr(f"({position} + {offset}) DIV {block_size}")
        for offset in (-max_offset, 0, max_offset)
    )
    replicated = numbered_rows.withColumn(
        "_block", explode(sequence(first_block, last_block))
    )
    window = Window.partitionBy(PARTITION, "_block", *by).orderBy(position)
    windowed = partition_blocks_round_robin(
        replicated, by, F.col("_block")
    ).withColumns(dict(columns(window)))
    return windowed.filter(F.col("_block") == row_block).drop(PARTITION, "_block")


def rank_report(
    report: DataFrame, *order_by: Column | str, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number to a small report, such as a top 20, in a single task."""
    return report.withColumn(
        name, row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def preview(rows: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows. Each task keeps only its top ``n``, avoiding a full sort."""
    return rows.orderBy(*order_by).limit(n)


def forward_fill(
    rows: DataFrame, col: str, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in ``col`` with the group's previous non-null value; leading nulls remain.

    The last ``order_by`` column must be a unique integer id. Rows with a null in any other ordering
    or grouping column are neither filled nor used to fill other rows.
    """
    *prefix_keys, row_id = [*partition_by, *order_by]
    numeric_id = F.col(row_id).cast("bigint")
    block_columns = {
        f"_block{shift}": shiftright(numeric_id, shift) for shift in _BLOCK_SHIFTS
    }
    has_keys = all_not_null(*prefix_keys)
    keys = [*prefix_keys, *block_columns]
    # Shuffle full rows only where the value is null; source rows need just their keys and value.
    gap_row = when(isnull(col), struct(*rows.columns)).alias("_gap")
    sort_columns = [
        *prefix_keys,
        numeric_id.alias(row_id),
        monotonically_increasing_id().alias("_tiebreak"),
    ]
    projected = rows.filter(has_keys).select(
        *sort_columns, F.col(col).alias("_value"), gap_row
    )
    source_rows = _drop_superseded_values(
        projected.drop("_gap"), prefix_keys, row_id
    ).filter(isnotnull("_value"))
    fill_input = projected.filter(isnull("_value")).unionByName(
        source_rows, allowMissingColumns=True
    )
    tasks = estimate_task_count(rows.sparkSession, projected.count())
    gaps = _fill_gaps(
        fill_input.withColumns(block_columns), keys, row_id, len(partition_by), tasks
    )
    filled = gaps.select("_gap.*", "_value").withColumn(col, F.col("_value"))
    return rows.filter(~has_keys | isnotnull(col)).union(filled.select(*rows.columns))


def _drop_superseded_values(rows: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """Drop each non-null ``_value`` that is followed by another with the same keys and the next id.

    No null can lie between the two, so the first is never used as a fill value. This needs no
    shuffle: rows that are out of order, or whose ids are not consecutive, are all kept.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            current_rows, next_rows = batch[:-1], batch[1:]
            conditions = [
                current_rows["_value"].is_valid(),
                next_rows["_value"].is_valid(),
                pc.equal(pc.subtract(next_rows[row_id], current_rows[row_id]), 1),
                *(pc.equal(next_rows[key], current_rows[key]) for key in keys),
            ]
            is_superseded = reduce(pc.and_, conditions).fill_null(False)
            yield current_rows.filter(pc.invert(is_superseded))
            yield batch[-1:]

    # Arrow cannot compare nested keys.
    has_atomic_keys = all(
        isinstance(rows.schema[key].dataType, AtomicType) for key in keys
    )
    return rows.mapInArrow(prune_batches, rows.schema) if has_atomic_keys else rows


def _fill_gaps(
    rows: DataFrame, keys: list[str], order: str, num_group_keys: int, tasks: int | None
) -> DataFrame:
    """Return each ``_gap`` with the last non-null ``_value`` before it.

    One pass forward-fills each block and materializes its gaps and its last row. Gaps at the start
    of a block are then filled from the last rows of the preceding blocks.
    """
    spark = rows.sparkSession
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    rows = deal_rows(hashed, tasks, "_hash")
    window = Window.partitionBy("_hash", *keys).orderBy(order, "_tiebreak")
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = last("_value", ignorenulls=True).over(expanding_window).alias("_value")
    block_filled = rows.select(
        *keys, "_gap", value, isnull(lead("_hash").over(window)).alias("_last")
    )
    is_gap = isnotnull("_gap")
    is_last = F.col("_last")
    is_unfilled = isnull("_value")
    gaps_and_ends = materialize(block_filled.filter(is_gap | is_last))
    block_ends = gaps_and_ends.filter(is_last & all_not_null(*keys)).select(
        *keys, "_value"
    )
    tasks = estimate_task_count(
        spark, gaps_and_ends.filter(is_last | is_unfilled).count()
    )
    previous_values = _with_previous_value(
        block_ends, keys[:-1], keys[-1], num_group_keys, tasks
    )
    leading_gaps = deal_rows(gaps_and_ends.filter(is_unfilled), tasks, *keys)
    leading_gaps = leading_gaps.join(
        previous_values.select(*keys, "_earlier"), keys, "left"
    )
    filled_gaps = gaps_and_ends.filter(is_gap & ~is_unfilled).select("_gap", "_value")
    return filled_gaps.union(leading_gaps.select("_gap", "_earlier"))


def _with_previous_value(
    rows: DataFrame, keys: list[str], order: str, num_group_keys: int, tasks: int | None
) -> DataFrame:
    """Add the last non-null ``_value`` before each row, from its own block or a preceding one.

    Blocks are filled recursively, one level up at a time, until only the grouping keys remain.
    """
    # Spark's sort prefix is the first eight bytes of the first key; a hash makes it selective.
    block_keys = ["_hash", *keys] if keys else []
    rows = (
        deal_rows(rows.withColumn("_hash", xxhash64(*keys)), tasks, *block_keys)
        if keys
        else rows
    )
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_filled = rows.withColumn(
        "_earlier", last("_value", ignorenulls=True).over(window)
    )
    if len(keys) == num_group_keys:
        return block_filled
    last_value = max_by("_value", when(isnotnull("_value"), F.col(order)))
    summaries = (
        rows.filter(all_not_null(*keys))
        .groupBy(*block_keys)
        .agg(last_value.alias("_value"))
    )
    summaries = _with_previous_value(
        summaries, keys[:-1], keys[-1], num_group_keys, tasks
    )
    summaries = summaries.select(xxhash64(*keys), *keys, "_earlier").toDF(
        *block_keys, "_carried"
    )
    joined = block_filled.join(summaries, block_keys, "left")
    return joined.withColumn("_earlier", coalesce("_earlier", "_carried")).drop(
        "_carried"
    )


def _join_block_summaries(
    sorted_rows: DataFrame, summaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its block summary and the total ``_weight`` of its group's earlier blocks."""
    cumulative_weight = F.sum("_weight").over(Window.partitionBy(*by).orderBy(FILE))
    summaries = summaries.withColumn("_before", cumulative_weight - F.col("_weight"))
    # Without groups there is one summary row per file, which bounds the broadcast size.
    return sorted_rows.join(summaries if by else broadcast(summaries), [*by, FILE])
