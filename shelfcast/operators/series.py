"""Select, sort and audit series. A series is all reports for one non-null store and product."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    rank,
    sequence,
    struct,
    when,
)

from shelfcast.functions.measures import all_not_null, ending_stock, sum_or_zero
from shelfcast.operators import ordering
from shelfcast.schema import (
    COUNT_COLUMNS,
    DIMENSION_COLUMNS,
    POSITION_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.skew import (
    MAX_BROADCAST_SERIES,
    SALT,
    SkewSplit,
    colocate_series,
    deal_rows,
    join_summary,
    get_shuffle_partitions,
    split_by_size,
)

MIN_POINTS = 30
SERIES_HASH = "_series"


def has_series_key() -> Column:
    """Return whether a row's store and product IDs are both non-null."""
    return all_not_null(*SERIES_KEYS)


def zero_missing_counts(sales: DataFrame) -> DataFrame:
    """Fill null units and stock with 0, consistent with the cleaning step."""
    return sales.fillna(0, [name for name in COUNT_COLUMNS if name in sales.columns])


def truncate_to_date(sales: DataFrame) -> DataFrame:
    """Cast ``date`` to the date type, for operations at daily grain."""
    return sales.withColumn("date", col("date").cast("date"))


def get_position_columns(rows: DataFrame) -> list[str]:
    """Return the columns that record each row's position in the source."""
    return [name for name in POSITION_COLUMNS if name in rows.columns]


def require_position_columns(rows: DataFrame) -> list[str]:
    """Return ``get_position_columns(rows)`` for operators that depend on source order.

    Raises:
        ValueError: If there are no position columns.
    """
    if not get_position_columns(rows):
        raise ValueError(
            f"The rows need one of {POSITION_COLUMNS} to say which came first"
        )
    return get_position_columns(rows)


def report_order(rows: DataFrame) -> list[Column]:
    """The order within a series: by date, undated reports last, then by place in the source."""
    return [asc_nulls_last("date"), *map(asc, get_position_columns(rows))]


def panel_order(rows: DataFrame) -> list[Column]:
    """Return the global sort order: store and product (nulls last), then ``report_order``."""
    return [*map(asc_nulls_last, SERIES_KEYS), *report_order(rows)]


def sort_panel(rows: DataFrame) -> DataFrame:
    """Sort by store, product and date, nulls last."""
    return rows.orderBy(*panel_order(rows))


def with_series_hash(rows: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Add ``SERIES_HASH``, the partition key that colocates a series for windows and aggregations.

    Rows with a null series key are hashed by source position, so null IDs do not become a hot key.
    Each ``SALT`` value of a series is treated as a separate series. If the hash is not already
    present, the rows are also distributed by it across ``num_tasks`` tasks.
    """
    if SERIES_HASH in rows.columns:
        return rows
    key_hash = (
        F.hash(*SERIES_KEYS).bitwiseXOR(col(SALT))
        if SALT in rows.columns
        else F.hash(*SERIES_KEYS)
    )
    row_hash = F.hash(*(get_position_columns(rows) or rows.columns))
    hashed = rows.withColumn(
        SERIES_HASH, when(has_series_key(), key_hash).otherwise(row_hash)
    ).drop(SALT)
    return deal_rows(hashed, num_tasks, SERIES_HASH)


def copartition_series(rows: DataFrame) -> DataFrame:
    """Partition by ``SERIES_HASH`` so a join by day and a window by series share one shuffle.

    After a plain ``repartition`` Spark would shuffle again, because the join has more keys than
    the hash. Assigning explicit partition IDs on both sides avoids this. Input that already has
    the hash is returned unchanged.
    """
    if SERIES_HASH in rows.columns:
        return rows
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return with_series_hash(rows).repartitionById(num_partitions, SERIES_HASH)


def series_window(hashed: DataFrame) -> WindowSpec:
    """Return a per-series window in report order for the output of ``with_series_hash``."""
    return Window.partitionBy(SERIES_HASH, *SERIES_KEYS).orderBy(*report_order(hashed))


def select_series(rows: DataFrame, store_id: str, product_id: str) -> DataFrame:
    """Filter to a single series. The predicate is pushed down to the scan."""
    return rows.filter(
        (col("store_id") == store_id) & (col("product_id") == product_id)
    )


def sample_series(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the series containing the first row, or no rows if its series key is null."""
    first_key = ordering.preview(rows, 1, order_by).select(*SERIES_KEYS).first()
    return select_series(rows, *(first_key or (None, None)))


def filter_by_min_history(rows: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Keep series with at least ``min_points`` rows and add the row count as ``series_rows``."""
    row_counts = rows.groupBy(*SERIES_KEYS).agg(count("*").alias("series_rows"))
    eligible = join_summary(
        rows, row_counts.filter(col("series_rows") >= min_points), SERIES_KEYS
    )
    return eligible.select(*rows.columns, "series_rows")


def select_first_series(
    rows: DataFrame, n: int | None, min_points: int = 1
) -> DataFrame:
    """Return the rows of the first ``n`` series in key order, with their ``series_position``.

    If ``n`` is None or 0, all series are selected. Series with fewer than ``min_points`` rows are
    filtered out after the limit is applied, so fewer than ``n`` may be returned.
    """
    row_counts = (
        rows.filter(has_series_key())
        .groupBy(*SERIES_KEYS)
        .agg(count("*").alias("_rows"))
    )
    if n and n <= MAX_BROADCAST_SERIES:
        first_n = ordering.preview(row_counts, n, SERIES_KEYS)
        selected = broadcast(
            ordering.rank_report(first_n, *SERIES_KEYS, name="series_position")
        )
    else:
        selected = ordering.number_rows(row_counts, SERIES_KEYS, "series_position")
        selected = selected.filter(col("series_position") <= n) if n else selected
    selected = selected.filter(col("_rows") >= min_points)
    return rows.join(selected, SERIES_KEYS).select(*rows.columns, "series_position")


def propagate_first_attributes(
    rows: DataFrame, cols: Sequence[str] = tuple(DIMENSION_COLUMNS)
) -> DataFrame:
    """Copy ``cols`` from each series' earliest row to all of its rows, including null values."""
    propagated = propagate_attributes_by_size(split_by_size(rows), cols)
    return propagated.map(lambda df: df.select(*rows.columns)).union()


def propagate_attributes_by_size(
    rows: SkewSplit, cols: Sequence[str] = tuple(DIMENSION_COLUMNS)
) -> SkewSplit:
    """Propagate ``cols`` as ``propagate_first_attributes`` does, but on a ``SkewSplit``.

    Each ordinary (non-skewed) series stays in one partition, ready for model fitting.
    """

    def propagate_ordinary(df: DataFrame) -> DataFrame:
        df = with_series_hash(df.filter(has_series_key()), rows.tasks)
        window = series_window(df).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns({name: first(name).over(window) for name in cols})

    def propagate_skewed(df: DataFrame) -> DataFrame:
        first_rows = get_first_rows(df, SERIES_KEYS, report_order(df)).select(
            *SERIES_KEYS, *cols
        )
        return join_summary(df.drop(*cols), first_rows, SERIES_KEYS).select(*df.columns)

    return rows.map(propagate_ordinary, propagate_skewed)


def get_first_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")
    )


def get_last_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows per key, using ``get_first_rows`` in descending order."""
    return get_first_rows(rows, keys, list(map(desc, order_by)), n)


def deduplicate_daily_reports(sales: DataFrame) -> DataFrame:
    """Keep the last report in source order per series and day, dropping rows with null keys."""
    dated = truncate_to_date(sales).filter(all_not_null(*SERIES_DAY_KEYS))
    order_by = require_position_columns(sales)
    return colocate_series(
        dated, lambda df: get_last_rows(df, SERIES_DAY_KEYS, order_by)
    )


def get_latest_reports(sales: DataFrame, n: int = 1) -> DataFrame:
    """Return the latest ``n`` reports per series, ignoring those with a null date."""
    dated = sales.filter(all_not_null(*SERIES_DAY_KEYS))
    order_by = ["date", *get_position_columns(sales)]
    return colocate_series(
        dated, lambda df: get_last_rows(df, SERIES_KEYS, order_by, n)
    )


def get_latest_inventory(sales: DataFrame, n: int) -> DataFrame:
    """Return each series' ``last_date``, ending stock as ``on_hand``, and ``recent_mean``.

    ``recent_mean`` is the mean units sold over the latest ``n`` reports.
    """
    recency_key = struct("date", *get_position_columns(sales))
    return (
        get_latest_reports(zero_missing_counts(sales), n)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("date").alias("last_date"),
            greatest(max_by(ending_stock(), recency_key), lit(0)).alias("on_hand"),
            avg("units_sold").alias("recent_mean"),
        )
    )


def fill_calendar_gaps(sales: DataFrame) -> DataFrame:
    """Resample each series to daily rows; missing days get zero sales and forward-filled stock."""
    next_date = lead("date").over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    reports = deduplicate_daily_reports(zero_missing_counts(sales))
    reports = reports.withColumn("until", coalesce(date_sub(next_date, 1), "date"))
    offsets = explode(sequence(lit(0), datediff("until", "date")))
    is_gap = col("offset") > 0
    remaining_stock = greatest(ending_stock(), lit(0))
    return reports.withColumn("offset", offsets).select(
        *SERIES_KEYS,
        date_add("date", "offset").alias("date"),
        when(is_gap, 0).otherwise(col("units_sold")).alias("units_sold"),
        when(is_gap, remaining_stock)
        .otherwise(col("inventory_level"))
        .alias("inventory_level"),
        is_gap.alias("is_gap"),
    )


def audit_grain(sales: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Count null, duplicate and missing dates per series, and flag whether it can be fitted."""
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")

    def aggregate_ordinary(df: DataFrame) -> DataFrame:
        # Most days have one report, so grouping by day would keep nearly every row in memory. A
        # window reuses the sort that gap detection already needs.
        day_window = date_window.rangeBetween(Window.currentRow, Window.currentRow)
        is_first_of_day = (
            F.row_number().over(date_window) == rank().over(date_window)
        ).alias("_opens_day")
        windowed = df.select(
            *SERIES_DAY_KEYS,
            *_daily_audit_aggregates(lambda agg: agg.over(day_window)),
            is_first_of_day,
        )
        return windowed.filter("_opens_day").drop("_opens_day")

    def aggregate_skewed(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_DAY_KEYS).agg(
            *_daily_audit_aggregates(lambda agg: agg)
        )

    daily = colocate_series(
        truncate_to_date(sales).filter(has_series_key()),
        aggregate_ordinary,
        aggregate_skewed,
    )
    previous_date = lag("date").over(date_window)
    daily = daily.withColumn(
        "gap", coalesce(datediff("date", previous_date) - 1, lit(0))
    )
    has_date = isnotnull("date")
    audit = daily.groupBy(*SERIES_KEYS).agg(
        F.sum("reports").alias("row_count"),
        sum_or_zero(when(~has_date, col("reports"))).alias("null_dates"),
        count("date").alias("distinct_dates"),
        count_if(has_date & (col("reports") > 1)).alias("repeated_dates"),
        count_if(has_date & col("conflicting")).alias("conflicting_dates"),
        F.sum("gap").alias("missing_days"),
        F.max("gap").cast("bigint").alias("longest_gap"),
    )
    can_fit = (col("row_count") >= min_points) & (col("null_dates") == 0)
    return audit.withColumn("can_fit", can_fit)


def _daily_audit_aggregates(per_day: Callable[[Column], Column]) -> list[Column]:
    """Build the daily ``reports`` count and ``conflicting`` flag.

    ``per_day`` scopes an aggregate expression to a single day.
    """
    report_count = per_day(count("*"))

    def has_conflict(name: str) -> Column:
        partly_null = per_day(count(name)).between(1, report_count - 1)
        return partly_null | ~per_day(F.min(name)).eqNullSafe(per_day(F.max(name)))

    conflicting = has_conflict("units_sold") | has_conflict("inventory_level")
    return [report_count.alias("reports"), conflicting.alias("conflicting")]


def list_stores(sales: DataFrame) -> DataFrame:
    """Return the distinct store IDs, sorted."""
    return sales.select("store_id").dropna().distinct().orderBy("store_id")


def list_products(sales: DataFrame, store_id: str) -> DataFrame:
    """Return the distinct product IDs of one store, sorted."""
    products = sales.filter(col("store_id") == store_id).select("product_id")
    return products.dropna().distinct().orderBy("product_id")


def list_stores_and_products(sales: DataFrame) -> DataFrame:
    """Return distinct store-product pairs, numbering the stores and the products within each.

    A store with only null product IDs appears once, with a null product.
    """
    pairs = sales.select(*SERIES_KEYS).filter(all_not_null("store_id")).distinct()
    pairs = ordering.write_sorted_files(
        pairs, ["store_id", asc_nulls_last("product_id")]
    )
    pairs = ordering.with_position(pairs, "place", by=["store_id"])
    is_first_in_store = col("place") == 1
    has_product = isnotnull("product_id")
    numbered = ordering.with_running_total(
        pairs, is_first_in_store.cast("int"), "store_position"
    )
    product_position = when(has_product, col("place")).alias("product_position")
    return numbered.filter(has_product | is_first_in_store).select(
        *SERIES_KEYS, "store_position", product_position
    )
