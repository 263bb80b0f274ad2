"""Run a job, a stream or a named query on Spark. Each command lists its options under --help."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.headers import HEADER_ALIASES, Aliases
from shelfcast.jobs import (
    analyst_run,
    clean,
    corrections,
    explore,
    forecast,
    full_run,
    io,
    kpis,
    landing,
    plan,
    publish,
    what_if,
)
from shelfcast.operators.reorder_policy import ReorderPolicy
from shelfcast.plans import named_queries
from shelfcast.session import build_session
from shelfcast.sources.csv import is_csv, write_csv
from shelfcast.streaming import reports
from shelfcast.streaming.forecast_error import forecast_error
from shelfcast.streaming.reorder_state import reorder_state
from shelfcast.streaming.runner import StreamRun

STREAMS = {
    "clean-feed": reports.clean_feed,
    "daily-units": reports.daily_units,
    "rolling-week-units": reports.rolling_week_units,
    "latest-stock": reports.latest_stock,
    "stockout-alerts": reports.stockout_alerts,
    "region-kpis": reports.region_kpis,
    "forecast-error": forecast_error,
    "reorder-state": reorder_state,
}


def run_stream(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    keep_copies: int | None = None,
) -> DataFrame:
    """Start a streaming job, or resume it from its checkpoint."""
    return STREAMS[stream](
        StreamRun(spark, data_dir, out_dir, every, files_per_batch, keep_copies)
    )


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a named query over a folder of tables."""
    return named_queries()[query](spark, data_dir)


# CLI arguments mirror each function's signature: required parameters are positional, others flags.
COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "run": full_run.run_all,
    "analyse": analyst_run.run_analysis,
    "clean": clean.clean_feed,
    "clean-exports": clean.clean_exports,
    "repair-exports": clean.repair_exports,
    "read-csv": io.read_numbered_csv,
    "land-exports": landing.load_backlog,
    "explore": explore.build_exploration_table,
    "profile": explore.profile_table,
    "sort": explore.sort_sales,
    "bucket": explore.bucket_sales,
    "forecast": forecast.forecast_series,
    "forecast-total": forecast.forecast_total,
    "forecast-exports": forecast.forecast_exports_total,
    "forecast-ahead": forecast.forecast_ahead,
    "forecast-chosen": plan.forecast_with_chosen_models,
    "plan-orders": plan.plan_replenishment,
    "backtest": forecast.backtest,
    "kpis": kpis.kpi_tables,
    "publish": publish.publish_bi_tables,
    "publish-cube": publish.publish_kpi_cube,
    "lookup": what_if.look_up_forecast,
    "describe": what_if.describe_series,
    "reorder": what_if.backtest_policy,
    "answer-forecasts": what_if.answer_forecast_requests,
    "answer-reorders": what_if.answer_reorder_requests,
    "store-sales": corrections.store_sales,
    "merge": corrections.merge_restatements,
    "refresh-kpis": corrections.refresh_kpis,
    "refresh-forecasts": corrections.refresh_forecasts,
    "stream": run_stream,
    "query": run_query,
}

_HELP = {
    "source": "input file or folder: Parquet, or CSV if named *.csv",
    "sales": "sales table: Parquet, or CSV if named *.csv",
    "forecasts": "forecast table: Parquet, or CSV if named *.csv",
    "request_log": "Parquet table of requests",
    "data_dir": "folder of the input tables, each named <table>.parquet",
    "out_dir": "folder for the outputs",
    "folder": "folder of the stored tables",
    "csv_dir": "folder with clean_sales.csv and series_forecast.csv",
    "tables_dir": "folder for the tables' files instead of the warehouse",
    "table": "SQL table to replace",
    "database": "catalog database or JDBC URL",
    "jdbc_url": "also copy the table to this database",
    "date_formats": "Spark date patterns to try in turn, such as M/d/yyyy",
    "aliases": "headers to accept for a role, such as units_sold=Qty",
    "more_aliases": "headers to try for a role after the usual ones, such as store_id=Branch",
    "date_layouts": "layouts of yyyy, M and d to try on unreadable dates, such as d.M.yyyy",
    "splittable": "share large CSV files among tasks; no cell may hold a line break",
    "first_labels": "label all forecasts of a series like its earliest report",
    "parquet": "also save the table as Parquet",
    "min_points": "fewest reports that a series needs to be fitted",
    "limit_groups": "for a trial, take only this many series in key order",
    "horizon": "days to predict",
    "folds": "number of cut-off dates",
    "runs": "number of runs to divide the backlog among",
    "series_per_commit": "series to refit between two saves",
    "resume": "skip the stages that an earlier run finished",
    "fallback": "let the recent mean stand in for a missing forecast",
    "store_id": "store of the series",
    "product_id": "product of the series",
    "start": "first date, as yyyy-MM-dd",
    "end": "last date, as yyyy-MM-dd",
    "lead_time_days": "reports between an order and its receipt",
    "safety_stock_factor": "multiple of the demand expected over the lead time",
    "holding_cost": "cost of holding one unit overnight",
    "stockout_cost": "cost of one lost unit",
    "order_cost": "cost of one order",
    "initial_inventory": "opening stock instead of the first report's",
    "forecast_column": "column that the rule takes as expected demand",
    "every": "keep running and look for files at this interval, such as '5 minutes'",
    "files_per_batch": "most input files per micro-batch",
    "keep_copies": "remove this run's commits from before a table's newest so many full copies",
    "stream": "one of: %(choices)s",
    "query": "one of: %(choices)s",
}


class _CollectAliases(argparse.Action):
    """Parse role=header arguments into a mapping from role to header aliases."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        aliases: dict[str, list[str]] = {}
        for role, _, header in (text.partition("=") for text in values):
            if role not in HEADER_ALIASES or not header:
                parser.error(
                    f"an alias is role=header, with a role of {', '.join(HEADER_ALIASES)}"
                )
            aliases.setdefault(role, []).append(header)
        setattr(namespace, self.dest, aliases)


_OPTION_STYLES = {
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    Aliases: {"nargs": "+", "action": _CollectAliases},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
        _add_common_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job exceptions propagate, resulting in a non-zero exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = COMMANDS[args.command]
    try:
        job_kwargs = _build_kwargs(job, args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)

    result = job(build_session(args.master, dict(args.conf)), **job_kwargs)
    if result is not None and args.save:
        _save(result, args.save)
    elif result is not None and args.show:
        result.show(args.show, truncate=False)


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    hints = typing.get_type_hints(target)
    for name, parameter in _get_parameters(target).items():
        arg_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        default = parameter.default
        if arg_type is ReorderPolicy:
            _add_parameters(parser, ReorderPolicy)
        elif default is parameter.empty:
            choices = {"stream": STREAMS, "query": named_queries()}.get(name)
            parser.add_argument(name, choices=choices, metavar=name, help=_HELP[name])
        else:
            opts = _OPTION_STYLES.get(arg_type, {"type": arg_type})
            help_text = (
                _HELP[name]
                if default is None
                else f"{_HELP[name]} (default: {default})"
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=default, help=help_text, **opts
            )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("result and session").add_argument
    add("--show", type=int, default=20, metavar="N", help="rows to print (default: 20)")
    add(
        "--save",
        metavar="PATH",
        help="write all rows to a new *.csv, *.json or Parquet folder",
    )
    add("--master", metavar="URL", help="Spark master, unless spark-submit has set one")
    add(
        "--conf",
        type=_parse_conf,
        action="append",
        default=[],
        help="Spark setting as name=value",
    )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(name: str) -> object:
        if name == "policy":
            return ReorderPolicy(**_build_kwargs(ReorderPolicy, args))
        return getattr(args, name)

    return {name: resolve_value(name) for name in _get_parameters(target)}


def _get_parameters(target: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(target).parameters
    return {
        name: parameter for name, parameter in parameters.items() if name != "spark"
    }


def _parse_conf(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _save(df: DataFrame, path: str) -> None:
    """Write to a user-specified path. Unlike job outputs, an existing path is never overwritten."""
    if is_csv(path):
        write_csv(df, path, mode="errorifexists")
    elif path.rstrip("/").endswith(".json"):
        df.write.json(path, ignoreNullFields=False)
    else:
        df.write.parquet(path)
