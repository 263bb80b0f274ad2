"""Build the clean sales table from a raw sales file or a folder of export files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, isnotnull

from shelfcast.functions.headers import Aliases
from shelfcast.jobs.io import read_exports, read_raw
from shelfcast.jobs.steps import observed, write_report, run_concurrently
from shelfcast.operators import cleaning, exports
from shelfcast.operators.profiling import overview_figures
from shelfcast.operators.series import get_position_columns, sort_panel
from shelfcast.sources.catalog import publish_table
from shelfcast.sources.csv import write_csv
from shelfcast.sources.files import join_path
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.scratch import materialize, release

CLEAN_TABLE = "retail_cleaned"
EXPORTS_TABLE = "exports_cleaned"
CLEAN_SALES = "clean_sales"


def clean_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    table: str = CLEAN_TABLE,
    jdbc_url: str | None = None,
    date_formats: Sequence[str] | None = None,
    aliases: Aliases | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Clean one raw sales table.

    Writes ``clean_sales.csv`` sorted by store, product and date, ``quarantine.csv`` with lines that
    have an unparseable flag, and a report of the resolved headers, row count and dates. Also
    overwrites the SQL table, backed by ``clean_sales.parquet``, and copies it to ``jdbc_url`` if
    set. Returns the clean rows.

    ``date_formats`` overrides the accepted date formats, and ``aliases`` overrides the headers of
    the given roles. ``splittable`` reads a large CSV in parallel; cells must not contain newlines.

    Raises:
        ValueError: If the source has no date, store or product column.
    """
    raw_df = read_raw(spark, source, splittable)
    headers = cleaning.resolve_headers(raw_df, aliases)
    clean_df = cleaning.clean_sales(
        raw_df, get_position_columns(raw_df), aliases, date_formats
    )
    save_table = partial(
        _save_clean_table, out_dir=out_dir, table=table, jdbc_url=jdbc_url
    )
    metrics = [*overview_figures(clean_df), avg("units_sold").alias("mean_units")]
    quarantine_df = cleaning.quarantined_lines(raw_df, aliases)
    (clean_df, overview), _ = run_concurrently(
        spark,
        partial(observed, clean_df, save_table, *metrics),
        partial(write_csv, quarantine_df, join_path(out_dir, "quarantine.csv")),
    )
    write_csv(sort_panel(clean_df), join_path(out_dir, f"{CLEAN_SALES}.csv"))
    write_report(spark, out_dir, "clean", headers=headers, **overview)
    return clean_df


def clean_exports(
    spark: SparkSession,
    source: str,
    out_dir: str,
    table: str = EXPORTS_TABLE,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Clean CSV files whose header layouts differ and are not known in advance.

    The source is a folder of CSV files, or a ``*.parquet`` table of ``file_id`` and ``body``.
    Writes ``clean_sales.csv``, ``header_roles.csv``, ``rejected_files.csv``, ``quarantine.csv`` and
    ``files.csv`` (a ``file_id`` lookup), and overwrites the SQL table. Returns the clean rows.
    """
    files_df = read_exports(spark, source)

    def write_output(name: str, df: DataFrame) -> None:
        write_csv(df, join_path(out_dir, f"{name}.csv"))

    layouts_df, records_df = run_concurrently(
        spark,
        lambda: materialize(exports.file_layouts(files_df)),
        lambda: materialize(
            exports.parse_records(exports.extract_export_records(files_df))
        ),
    )
    clean_df = exports.filter_accepted_records(records_df)
    quarantine_df = records_df.selectExpr(
        "file_id", "record_no", "quarantined AS record"
    ).dropna()
    stored_df, *_ = run_concurrently(
        spark,
        partial(_save_clean_table, clean_df, out_dir, table, jdbc_url),
        partial(write_output, CLEAN_SALES, clean_df),
        partial(write_output, "quarantine", quarantine_df),
        partial(write_output, "header_roles", exports.header_roles(layouts_df)),
        partial(
            write_output, "files", layouts_df.select(*files_df.drop("body").columns)
        ),
        partial(write_output, "rejected_files", exports.rejected_files(layouts_df)),
    )
    return stored_df


def repair_exports(
    spark: SparkSession,
    source: str,
    folder: str,
    more_aliases: Aliases | None = None,
    date_layouts: Sequence[str] | None = None,
) -> DataFrame:
    """Repair stored records by reparsing exports with extra header aliases and date formats.

    Accepts the same sources as ``clean_exports``. If the keyed table ``clean_records`` does not
    exist, it is first created with the default rules. A single commit then upserts changed records
    and deletes those whose flag is now unparseable. ``rejected_files.csv`` lists the files that
    still cannot be cleaned. Returns the upserted records with their ``origin``. The repair is
    idempotent: repeating it returns no rows and commits nothing.
    """
    files_df = read_exports(spark, source)
    rules = exports.ExportRules(
        more_aliases=more_aliases or {}, date_layouts=date_layouts or ()
    )
    reparsed_df = exports.parse_records(
        exports.extract_export_records(files_df, rules=rules), rules=rules
    )
    rejected_df = exports.rejected_files(exports.file_layouts(files_df, rules))
    table = KeyedTable(spark, join_path(folder, "clean_records"), exports.RECORD_KEY)

    def read_or_create_table() -> DataFrame:
        if not table.exists():
            baseline_df = exports.parse_records(
                exports.extract_export_records(files_df)
            )
            table.replace(exports.filter_accepted_records(baseline_df))
        return table.read()

    stored_df, reparsed_df, _ = run_concurrently(
        spark,
        read_or_create_table,
        partial(materialize, reparsed_df),
        partial(write_csv, rejected_df, join_path(folder, "rejected_files.csv")),
    )
    changed_df = materialize(
        exports.detect_changed_records(
            exports.filter_accepted_records(reparsed_df), stored_df
        )
    )
    deletes_df = reparsed_df.filter(isnotnull("quarantined")).join(
        stored_df, table.key, "left_semi"
    )
    table.upsert_if_any(changed_df.drop("origin"), deletes_df)
    release(reparsed_df)
    return changed_df


def _save_clean_table(
    clean: DataFrame, out_dir: str, table: str, jdbc_url: str | None
) -> DataFrame:
    location = join_path(out_dir, f"{CLEAN_SALES}.parquet")
    stored_df = publish_table(clean, table, location)
    if jdbc_url:
        publish_table(stored_df, table, jdbc_url=jdbc_url)
    return stored_df
