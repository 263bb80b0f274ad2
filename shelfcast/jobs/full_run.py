"""End-to-end pipeline: clean the raw feed, fit every series, and write stock positions and KPIs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from shelfcast.functions.headers import Aliases
from shelfcast.jobs.clean import CLEAN_SALES, CLEAN_TABLE, clean_feed
from shelfcast.jobs.forecast import write_forecasts
from shelfcast.jobs.kpis import ALL_KPIS, write_kpi_tables
from shelfcast.jobs.steps import log
from shelfcast.operators.forecasting import fit_by_size
from shelfcast.operators.pairing import number_and_fill_steps
from shelfcast.operators.rolling import drop_step_columns
from shelfcast.operators.series import (
    MIN_POINTS,
    SERIES_HASH,
    has_series_key,
    zero_missing_counts,
)
from shelfcast.skew import SkewSplit, split_by_size
from shelfcast.sources.files import join_path, read_json, write_json
from shelfcast.sources.scratch import materialize


def run_all(
    spark: SparkSession,
    source: str,
    out_dir: str,
    table: str = CLEAN_TABLE,
    min_points: int = MIN_POINTS,
    resume: bool = False,
    date_formats: Sequence[str] | None = None,
    aliases: Aliases | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Clean a raw sales table, fit every series, and write stock positions and KPIs.

    Stages run in order and stop on the first failure. Each reads the previous stage's output from
    ``out_dir``, and ``progress.json`` tracks completed stages. With ``resume``, a run with the same
    arguments skips completed stages; otherwise it starts over and overwrites all outputs. The last
    three arguments are passed to ``clean_feed``. Returns the KPIs at all three aggregation levels.
    """
    progress_path = join_path(out_dir, "progress.json")
    clean_path = join_path(out_dir, f"{CLEAN_SALES}.parquet")
    fitted_path = join_path(out_dir, "fitted_sales.parquet")
    parse_options = {
        "date_formats": list(date_formats or []),
        "aliases": {role: list(headers) for role, headers in (aliases or {}).items()},
        "splittable": splittable,
    }
    arguments = {
        "source": source,
        "table": table,
        "min_points": min_points,
        **parse_options,
    }

    progress = read_json(spark, progress_path) if resume else None
    if not progress or progress["arguments"] != arguments:
        progress = {"arguments": arguments, "finished": []}
        write_json(spark, progress_path, progress)

    def run_stage(name: str, stage_fn: Callable[[], object]) -> None:
        if name in progress["finished"]:
            log.info("%s: finished in an earlier run", name)
            return
        stage_fn()
        progress["finished"].append(name)
        write_json(spark, progress_path, progress)

    @cache
    def get_skew_split() -> SkewSplit:
        return split_by_size(zero_missing_counts(clean_df))

    def build_forecasts() -> None:
        fitted = fit_by_size(get_skew_split(), min_points).map(
            lambda df: df.drop(SERIES_HASH)
        )
        write_forecasts(fitted.union(), out_dir, fitted_path)

    def build_kpis() -> None:
        no_skew = get_skew_split().oversized is None
        forecast_df = _with_forecast(clean_df, spark.read.parquet(fitted_path), no_skew)
        overview = read_json(spark, join_path(out_dir, "clean_report.json"))
        write_kpi_tables(forecast_df, out_dir, overview["mean_units"])

    run_stage(
        "clean", lambda: clean_feed(spark, source, out_dir, table, **parse_options)
    )
    clean_df = spark.read.parquet(clean_path)
    run_stage("forecast", build_forecasts)
    run_stage("kpis", build_kpis)
    return spark.read.parquet(join_path(out_dir, ALL_KPIS))


def _with_forecast(
    clean: DataFrame, forecast_df: DataFrame, no_skew: bool
) -> DataFrame:
    """Return all clean rows with their fitted value, falling back to the series' recent mean.

    Rows without a series key get a null forecast. Fitted values are already on the rows, so there
    is no join for duplicate reports to fan out in, and only unfitted series are shuffled. Set
    ``no_skew`` to skip recomputing series sizes when the fit found no oversized series.
    """
    forecast_df = forecast_df.select(*clean.columns, "forecast")
    is_fitted = isnotnull("forecast")
    unfitted_df = forecast_df.filter(~is_fitted)
    filled_df = number_and_fill_steps(
        SkewSplit(unfitted_df) if no_skew else split_by_size(unfitted_df)
    )
    series_df = forecast_df.filter(is_fitted).unionByName(
        materialize(drop_step_columns(filled_df))
    )
    return series_df.unionByName(
        clean.filter(~has_series_key()), allowMissingColumns=True
    )
