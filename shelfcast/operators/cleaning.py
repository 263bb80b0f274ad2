"""Conform raw sales data with unknown headers and malformed values to the clean sales schema.

Every step is a narrow transformation, so cleaning needs no shuffle and also supports streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    lit,
    min_by,
    struct,
    trim,
    try_to_timestamp,
    when,
)

from shelfcast.functions import cells
from shelfcast.functions.headers import (
    HEADER_ALIASES,
    REQUIRED_ROLES,
    Aliases,
    resolve_roles,
)
from shelfcast.functions.measures import all_not_null, is_stockout
from shelfcast.schema import (
    CLEAN_COLUMNS,
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    DIMENSION_COLUMNS,
    SERIES_KEYS,
)

UNKNOWN_LABEL = "UNKNOWN"

Parser = Callable[[Column], Column]

PARSERS: dict[str, Parser] = {
    "date": cells.parse_timestamp,
    "units_sold": cells.parse_count,
    "inventory_level": cells.parse_count,
    "price": cells.parse_number,
    "is_promo": cells.parse_flag,
    "is_holiday": cells.parse_flag,
}


def resolve_headers(
    raw_df: DataFrame,
    aliases: Aliases | None = None,
    required: Sequence[str] = REQUIRED_ROLES,
) -> dict[str, str]:
    """Map each role (canonical column name) to its source header, omitting unmatched roles.

    ``aliases`` overrides the accepted headers of existing roles or adds new roles.

    Raises:
        ValueError: If a ``required`` role, by default date, store or product, has no column.
    """
    role_indices = resolve_roles(raw_df.columns, {**HEADER_ALIASES, **(aliases or {})})
    missing = [role for role in required if role not in role_indices]
    if missing:
        raise ValueError(
            f"No column for {', '.join(missing)} among the headers {raw_df.columns}"
        )
    return {role: raw_df.columns[index] for role, index in role_indices.items()}


def conform_columns(
    raw_df: DataFrame,
    aliases: Aliases | None = None,
    keep: Sequence[str] = (),
    required: Sequence[str] = REQUIRED_ROLES,
) -> DataFrame:
    """Select the ``keep`` columns, plus the matched columns as strings under canonical names."""
    headers = resolve_headers(raw_df, aliases, required)
    role_cols = [
        _quoted_column(header).cast("string").alias(role)
        for role, header in headers.items()
    ]
    return raw_df.select(*map(_quoted_column, keep), *role_cols)


def null_missing_labels(text: DataFrame) -> DataFrame:
    """Replace missing-value markers in keys and dimensions with null; keep other values as is."""
    names = [
        name for name in (*SERIES_KEYS, *DIMENSION_COLUMNS) if name in text.columns
    ]
    return text.withColumns({name: cells.present(F.col(name)) for name in names})


def parse_dates(text: DataFrame, formats: Sequence[str] | None = None) -> DataFrame:
    """Parse ``date`` with ``formats`` (default: ISO or month first). Invalid dates become null."""
    date = F.col("date")
    if not formats:
        return text.withColumn("date", cells.parse_timestamp(date))
    candidates = [try_to_timestamp(trim(date), lit(pattern)) for pattern in formats]
    return text.withColumn("date", coalesce(*candidates).cast("timestamp_ntz"))


def coerce_counts(
    text: DataFrame, cols: Sequence[str] = tuple(COUNT_COLUMNS)
) -> DataFrame:
    """Parse counts, truncating toward zero. Missing and unparseable values become 0."""
    return _parse_or_zero(text, cols, cells.parse_count)


def coerce_price(text: DataFrame) -> DataFrame:
    """Parse the price. Missing and unparseable values become 0."""
    return _parse_or_zero(text, ["price"], cells.parse_number)


def coerce_flags(
    text: DataFrame, cols: Sequence[str] = tuple(FLAG_COLUMNS)
) -> DataFrame:
    """Parse flags without clamping them to 0 and 1. Missing values become 0.

    Unparseable values become null, so that a flag such as "yes" is not treated as "no promotion".
    """
    flags = {name: F.col(name) for name in cols if name in text.columns}
    return text.withColumns({name: _flag_or_zero(col) for name, col in flags.items()})


def has_unparseable_flag(cols: Sequence[str] = tuple(FLAG_COLUMNS)) -> Column:
    """Return whether any of ``cols`` has a non-missing value that cannot be parsed as a flag."""
    conditions = [
        _flag_or_zero(_quoted_column(name).cast("string")).isNull() for name in cols
    ]
    return reduce(or_, conditions, lit(False))


def add_missing_columns(sales: DataFrame) -> DataFrame:
    """Add missing optional columns with default values, preserving nulls in existing columns."""
    defaults = {
        **dict.fromkeys(DIMENSION_COLUMNS, lit(UNKNOWN_LABEL)),
        **dict.fromkeys(COUNT_COLUMNS, lit(0).cast("bigint")),
        **dict.fromkeys(FLAG_COLUMNS, lit(0)),
        "price": lit(None).cast("double"),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in sales.columns
    }
    return sales.withColumns(missing_cols)


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue`` as units times price; null if the source had no price column."""
    return sales.withColumn("revenue", F.col("units_sold") * F.col("price"))


def with_stockout_flag(sales: DataFrame) -> DataFrame:
    """Add ``stockout_flag``, set when the day's demand exceeded its opening stock."""
    return sales.withColumn("stockout_flag", is_stockout())


def coerce_cells(
    text: DataFrame, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Convert the conformed string columns to their target types."""
    return (
        text.transform(coerce_flags)
        .transform(null_missing_labels)
        .transform(parse_dates, date_formats)
        .transform(coerce_counts)
        .transform(coerce_price)
    )


def clean_sales(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    aliases: Aliases | None = None,
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and the twelve clean columns, excluding quarantined rows."""
    return (
        conform_columns(raw_df, aliases, keep)
        .transform(coerce_cells, date_formats)
        .transform(add_missing_columns)
        .filter(all_not_null(*FLAG_COLUMNS))
        .transform(with_revenue)
        .transform(with_stockout_flag)
        .select(*map(_quoted_column, keep), *CLEAN_COLUMNS)
    )


def quarantined_lines(raw_df: DataFrame, aliases: Aliases | None = None) -> DataFrame:
    """Return the raw rows that ``clean_sales`` drops because of an unparseable flag."""
    headers = resolve_headers(raw_df, aliases)
    return raw_df.filter(
        has_unparseable_flag(
            [headers[role] for role in FLAG_COLUMNS if role in headers]
        )
    )


def cell_quality(raw_df: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Count missing and unparseable values per store and typed column.

    The first unparseable value is reported as ``example``.
    """
    headers = resolve_headers(raw_df)
    parsers = {
        headers[role]: parser for role, parser in PARSERS.items() if role in headers
    }

    def check_column(header: str) -> Column:
        col = _quoted_column(header)
        return struct(
            lit(header).alias("column_name"),
            cells.present(col).isNull().alias("missing"),
            when(cells.is_unparseable(col, parsers[header](col)), col).alias(
                "unreadable"
            ),
        )

    store_id = cells.present(_quoted_column(headers["store_id"])).alias("store_id")
    checks = raw_df.select(
        store_id, order_col, inline(array(*map(check_column, parsers)))
    )
    # Grouping by the string value first keeps the full-table aggregates numeric, so Spark can use
    # hash aggregation. Selecting an example directly would force a sort over every value.
    value_counts = checks.groupBy(
        "store_id", "column_name", "missing", "unreadable"
    ).agg(count("*").alias("lines"), F.min(order_col).alias("first_seen"))
    line_count = F.col("lines")
    is_unparseable = F.col("unreadable").isNotNull()
    return value_counts.groupBy("store_id", "column_name").agg(
        F.sum(line_count).alias("line_count"),
        F.sum(when(F.col("missing"), line_count).otherwise(0)).alias("missing_count"),
        F.sum(when(is_unparseable, line_count).otherwise(0)).alias("unreadable_count"),
        min_by("unreadable", when(is_unparseable, F.col("first_seen"))).alias(
            "example"
        ),
    )


def _parse_or_zero(text: DataFrame, cols: Sequence[str], parser: Parser) -> DataFrame:
    names = [name for name in cols if name in text.columns]
    return text.withColumns(
        {name: coalesce(parser(F.col(name)), lit(0)) for name in names}
    )


def _flag_or_zero(col: Column) -> Column:
    return when(cells.present(col).isNull(), 0).otherwise(cells.parse_flag(col))


def _quoted_column(header: str) -> Column:
    """Return a column reference, escaping any dots or backticks in its name."""
    return F.col("`" + header.replace("`", "``") + "`")
