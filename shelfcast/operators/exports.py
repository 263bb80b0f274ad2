"""Parse and clean whole CSV files with differing header layouts.

The input has one row per file, with its contents in ``body``. Headers are mapped to roles
(canonical column names) once per file and the mapping is attached to each record, so any number
of layouts can be cleaned in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    explode,
    explode_outer,
    get,
    inline,
    isnull,
    lit,
    map_values,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfcast.functions.cells import parse_date_with_format
from shelfcast.functions.csv_text import header_line, record_lines, split_cells, unquote
from shelfcast.functions.headers import (
    HEADER_ALIASES,
    REQUIRED_ROLES,
    Aliases,
    extend_aliases,
    role_positions,
)
from shelfcast.functions.measures import all_not_null
from shelfcast.operators import cleaning
from shelfcast.schema import CLEAN_COLUMNS, FLAG_COLUMNS, DIMENSION_COLUMNS
from shelfcast.skew import get_shuffle_partitions

RECORD_KEY = ["file_id", "record_no"]

_LINES_PER_SLICE = 1000


@dataclass(frozen=True)
class ExportRules:
    """Required columns, extra header aliases and fallback date formats for export files.

    Attributes:
        required: Roles that a file must have to be accepted.
        more_aliases: Extra header aliases to try for a role after its defaults.
        date_layouts: Fallback formats, as in ``parse_date_with_format``, tried in order when a
            date fails to parse.
    """

    required: Sequence[str] = REQUIRED_ROLES
    more_aliases: Aliases = field(default_factory=dict)
    date_layouts: Sequence[str] = ()


DEFAULT_RULES = ExportRules()
TOTALS_RULES = ExportRules(required=("date", "units_sold"))


def file_layouts(files: DataFrame, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Replace each file's body with header metadata for ``header_roles`` and ``rejected_files``."""
    is_empty = coalesce(F.col("body") == "", lit(True))
    return _with_header_mapping(files.withColumn("is_empty", is_empty), rules).drop(
        "body"
    )


def header_roles(layouts: DataFrame, file_key: str = "file_id") -> DataFrame:
    """Return one row per file and role with the matched header and whether the file is accepted."""
    roles = layouts.select("*", explode("positions").alias("role", "position"))
    return roles.select(
        file_key,
        "role",
        try_element_at("headers", "position").alias("header"),
        (size("absent_roles") == 0).alias("accepted"),
    )


def rejected_files(layouts: DataFrame) -> DataFrame:
    """Return the files that lack required columns, with the rejection reason."""
    missing_message = concat(lit("no column for "), array_join("absent_roles", ", "))
    reason = when(F.col("is_empty"), "empty file").otherwise(missing_message)
    rejected = layouts.filter(size("absent_roles") > 0).withColumn("reason", reason)
    return rejected.drop("is_empty", "headers", "positions", "absent_roles")


def extract_export_records(
    files: DataFrame, file_key: str = "file_id", rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per record of the accepted files, with a string column for each role.

    Splitting a file into lines is cheap but parsing fields is expensive, so lines are first
    repartitioned in slices. This lets many tasks parse one large file in parallel.
    """
    num_partitions = get_shuffle_partitions(files.sparkSession)
    valid_files = _with_header_mapping(files, rules).filter(size("absent_roles") == 0)
    slices = _split_into_slices(
        valid_files.select(file_key, map_values("positions").alias("places"), "body")
    )
    records = _explode_records(slices.repartition(num_partitions, file_key, "slice"))
    # Extract fields in a separate step: if fused with the parsers, the generated code would be
    # too large for the JVM to compile.
    role_values = transform(array(split_cells(F.col("record"))), _select_role_cells)
    return records.select(
        file_key,
        "record_no",
        "record",
        inline(transform(role_values, _build_role_struct)),
    )


def parse_records(
    records: DataFrame, file_key: str = "file_id", rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the output of ``extract_export_records`` into the clean sales schema.

    ``quarantined`` holds the raw text of records with an unparseable flag, and is null otherwise.
    """
    quarantined = when(~all_not_null(*FLAG_COLUMNS), F.col("record")).alias(
        "quarantined"
    )
    fallback_dates = [
        parse_date_with_format(F.col("written_date"), fmt) for fmt in rules.date_layouts
    ]
    return (
        cleaning.coerce_cells(records.withColumn("written_date", F.col("date")))
        .withColumn("date", coalesce("date", *fallback_dates))
        .withColumn("price", when(F.col("has_price"), F.col("price")))
        .transform(cleaning.with_revenue)
        .transform(cleaning.with_stockout_flag)
        .select(file_key, "record_no", *CLEAN_COLUMNS, quarantined)
    )


def extract_dated_units(files: DataFrame) -> DataFrame:
    """Extract ``date`` and ``units_sold`` from files that have both, ignoring other columns."""
    records = extract_export_records(files, rules=TOTALS_RULES).select(
        *TOTALS_RULES.required
    )
    return cleaning.coerce_counts(cleaning.parse_dates(records))


def filter_accepted_records(parsed: DataFrame) -> DataFrame:
    """Drop quarantined rows from the output of ``parse_records``."""
    return parsed.filter(isnull("quarantined")).drop("quarantined")


def detect_changed_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or changed clean records, with ``origin`` set to "inserted" or "updated"."""
    values = struct(*CLEAN_COLUMNS)
    joined = records.join(
        existing.select(*RECORD_KEY, values.alias("before")), RECORD_KEY, "left"
    )
    change_type = (
        when(isnull("before"), "inserted").otherwise("updated").alias("origin")
    )
    changed = joined.filter(~values.eqNullSafe(F.col("before")))
    return changed.select(*RECORD_KEY, change_type, *CLEAN_COLUMNS)


def extract_raw_lines(files: DataFrame) -> DataFrame:
    """Return one row per unparsed record of every file, along with the file's header line."""
    header = header_line(F.col("body")).alias("header")
    lines = _explode_records(
        _split_into_slices(files.select("file_name", "file_id", header, "body"))
    )
    return lines.select("file_name", "record_no", "file_id", "header", "record")


def _split_into_slices(files: DataFrame) -> DataFrame:
    """Split each ``body`` into chunks of record ``lines``, one row per ``slice`` index."""
    starts = sequence(lit(0), array_size("all_lines"), lit(_LINES_PER_SLICE))
    slices = transform(
        starts, lambda start: F.slice("all_lines", start + 1, _LINES_PER_SLICE)
    )
    with_lines = files.withColumn(
        "all_lines", _prevent_inlining(record_lines(F.col("body")))
    )
    return with_lines.select(
        *files.drop("body").columns, posexplode(slices).alias("slice", "lines")
    )


def _explode_records(slices: DataFrame) -> DataFrame:
    """Explode slices into one row per ``record``, numbered from 1 within each file."""
    lines = slices.select("*", posexplode("lines").alias("index", "record"))
    record_no = F.col("slice").cast("bigint") * _LINES_PER_SLICE + F.col("index") + 1
    return lines.withColumn("record_no", record_no).drop("slice", "lines", "index")


def _select_role_cells(cells: Column) -> Column:
    """Select and unquote each role's field using the file's column positions in ``places``."""
    return transform(
        "places", lambda position: unquote(try_element_at(cells, position))
    )


def _build_role_struct(picked: Column) -> Column:
    """Build a struct of the selected fields and ``has_price``, defaulting absent dimensions."""
    role_indices = {role: index for index, role in enumerate(HEADER_ALIASES)}
    fields = {role: get(picked, role_indices[role]) for role in role_indices}
    is_missing = {
        role: F.expr(f"places[{role_indices[role]}] IS NULL")
        for role in (*DIMENSION_COLUMNS, "price")
    }
    for role in DIMENSION_COLUMNS:
        fields[role] = when(is_missing[role], cleaning.UNKNOWN_LABEL).otherwise(
            fields[role]
        )
    fields["has_price"] = ~is_missing["price"]
    return struct(*(col.alias(name) for name, col in fields.items()))


def _with_header_mapping(files: DataFrame, rules: ExportRules) -> DataFrame:
    """Add the trimmed ``headers``, each role's column position and any missing required roles."""
    raw_headers = split_cells(header_line(coalesce("body", lit(""))))
    headers = transform(
        raw_headers, lambda c: regexp_replace(unquote(c), r"^\s+|\s+$", "")
    )
    missing = F.filter(
        lit(list(rules.required)), lambda role: F.col("positions")[role].isNull()
    )
    positions = role_positions(F.col("headers"), extend_aliases(rules.more_aliases))
    return (
        files.withColumn("headers", _prevent_inlining(headers))
        .withColumn("positions", _prevent_inlining(positions))
        .withColumn("absent_roles", missing)
    )


def _prevent_inlining(expr: Column) -> Column:
    """Stop the optimizer inlining an expensive expression into every filter and lambda using it."""
    return explode_outer(array(expr))
