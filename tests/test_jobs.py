"""Tests for the batch jobs, mostly run through the CLI on synthetic dirty input."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from shelfcast import cli
from shelfcast.jobs import full_run, what_if
from shelfcast.operators.ordering import number_rows
from shelfcast.plans import named_queries
from shelfcast.plans.ingestion_sql import CLEAN_STORE_FEED
from shelfcast.schema import SERIES_DAY_KEYS
from shelfcast.sources.tables import table_path
from tests.helpers import day

HEADER = "Date,Store ID,Product ID,Category,Region,Inventory Level,Units Sold,Holiday/Promotion"
LINES = [
    *(f"{day(n)},S1,LONG,Toys,North,{n},{10 + n % 7},0" for n in [*range(40), 5]),
    *(
        f"{day(n):%m/%d/%Y},S1,SHORT,Food,North,90,{units},1"
        for n, units in enumerate("24x")
    ),
    "someday,NA,LONG,Food,South,1,3,0",
    "2024-01-01,S1,LONG,Toys,North,1,1,yes",
]


def run_cli(*args: object) -> None:
    cli.main([*map(str, args), "--show", "0"])


def read_csv(output_dir: Path) -> pd.DataFrame:
    """Read and concatenate the CSV part files in a directory, ordered by filename."""
    parts = [pd.read_csv(part) for part in sorted(output_dir.glob("part-*"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("raw") / "sales.csv"
    path.write_text("\n".join([HEADER, *reversed(LINES)]))
    return path


@pytest.fixture(scope="module")
def out(spark, raw, tmp_path_factory) -> Path:
    """Run the full pipeline once and return its output directory."""
    output_dir = tmp_path_factory.mktemp("out")
    run_cli("run", raw, output_dir, "--table", "whole_run")
    return output_dir


def test_clean_writes_sorted_csv_table_quarantine_and_report(spark, out):
    clean_sales = read_csv(out / "clean_sales.csv")
    assert len(clean_sales) == spark.table("whole_run").count() == 45
    assert clean_sales.equals(clean_sales.sort_values(SERIES_DAY_KEYS, kind="stable"))
    assert read_csv(out / "quarantine.csv")["Holiday/Promotion"].tolist() == ["yes"]
    report = json.loads((out / "clean_report.json").read_text())
    assert (report["row_count"], report["last_date"]) == (45, "2024-02-09 00:00:00")
    assert report["headers"]["is_promo"] == "Holiday/Promotion"


def test_forecast_writes_fitted_rows_skipped_series_and_metrics(out):
    assert read_csv(out / "series_forecast.csv").product_id.tolist() == ["LONG"] * 41
    assert read_csv(out / "skipped_series.csv").product_id.tolist() == ["SHORT"]
    report = json.loads((out / "forecast_report.json").read_text())
    assert report["n"] == 41 and report["rmse"] < 0.01


def test_kpis_count_every_clean_row_once(out):
    assert len(read_csv(out / "positions.csv")) == 45
    product_kpis = read_csv(out / "kpi_product.csv").set_index("product_id")
    assert product_kpis.total_forecast["LONG"] == pytest.approx(
        product_kpis.total_sales["LONG"]
    )
    assert product_kpis.loc["SHORT"].tolist() == ["S1", 0, 1, 6, 2 + 3 + 2, 88]
    assert read_csv(out / "kpi_category.csv").category.tolist() == ["Food", "Toys"]
    assert read_csv(out / "kpi_region.csv").iloc[1].tolist() == [
        "South",
        1,
        0,
        3,
        0,
        -2,
    ]


def test_run_stops_on_failure_and_resume_skips_completed_stages(
    spark, raw, out, tmp_path, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("disk full")

    (tmp_path / "notes.txt").write_text("not an output")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(full_run, "write_forecasts", raise_disk_full)
        run_cli("run", raw, tmp_path)
    assert not (tmp_path / "positions.csv").exists()

    monkeypatch.setattr(full_run, "clean_feed", raise_disk_full)
    run_cli("run", raw, tmp_path, "--resume")
    resumed, expected = (
        read_csv(output_dir / "kpi_product.csv") for output_dir in (tmp_path, out)
    )
    pd.testing.assert_frame_equal(resumed, expected)
    assert (tmp_path / "notes.txt").exists()
    progress = json.loads((tmp_path / "progress.json").read_text())
    assert progress["finished"] == ["clean", "forecast", "kpis"]


def test_forecast_rerun_overwrites_output_unless_no_series_is_fitted(out, tmp_path):
    run_cli("forecast", out / "clean_sales.csv", tmp_path, "--min-points", 3)
    assert len(read_csv(tmp_path / "series_forecast.csv")) == 44
    run_cli(
        "forecast",
        out / "clean_sales.csv",
        tmp_path,
        "--min-points",
        3,
        "--limit-groups",
        1,
    )
    with pytest.raises(RuntimeError, match="No series"):
        run_cli("forecast", out / "clean_sales.csv", tmp_path, "--min-points", 99)
    assert len(read_csv(tmp_path / "series_forecast.csv")) == 41


def test_forecast_total_accepts_raw_headers_and_sorts_by_date(spark, raw, tmp_path):
    run_cli("forecast-total", raw, tmp_path, "--horizon", 5)
    result = read_csv(tmp_path / "total_forecast.csv")
    assert list(result.columns) == ["date", "forecast"]
    assert result.date.tolist() == [str(day(offset)) for offset in range(45)]


def test_explore_reports_null_rates_before_imputation(spark, raw, tmp_path):
    run_cli("explore", raw, tmp_path)
    null_rates = json.loads((tmp_path / "exploration_report.json").read_text())[
        "missing_share"
    ]
    assert (null_rates["units_sold"], null_rates["region"]) == (1 / 46, 0)
    assert len(read_csv(tmp_path / "exploration.csv")) == 46


def test_publish_is_idempotent(spark, out):
    for _ in range(2):
        run_cli("publish", out, "--database", "reports")
    assert spark.table("reports.inventory_clean").count() == 45
    assert dict(spark.table("reports.forecast").dtypes)["date"] == "timestamp_ntz"


def test_single_series_lookup_and_backtest_from_saved_outputs(out, tmp_path):
    input_paths = out / "clean_sales.csv", out / "series_forecast.csv"
    run_cli(
        "lookup",
        *input_paths,
        "S1",
        "SHORT",
        "--start",
        day(1),
        "--save",
        tmp_path / "answer.csv",
    )
    assert read_csv(tmp_path / "answer.csv").forecast.tolist() == [3, 2]
    series_args = "--store-id", "S1", "--product-id", "SHORT"
    run_cli(
        "reorder",
        *input_paths,
        tmp_path,
        *series_args,
        "--initial-inventory",
        0,
        "--holding-cost",
        0,
    )
    assert read_csv(tmp_path / "reorder_totals.csv").values.tolist() == [
        ["S1", "SHORT", 16, 6, 1]
    ]


def test_clean_exports_processes_directory_and_overwrites_on_rerun(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "Day,Store,SKU,Promo\n2024-01-01,007,P,1\n2024-01-02,007,P,maybe"
    )
    (input_dir / "b.csv").write_text("store,sku\nS,P\n")
    run_cli("clean-exports", input_dir, output_dir, "--table", "inbox")
    (input_dir / "c.CSV").write_text("sku,store,date,units\r\nQ,S,01/05/2024,4\r\n")
    run_cli("clean-exports", input_dir, output_dir, "--table", "inbox")
    assert sorted(row.store_id for row in spark.table("inbox").collect()) == [
        "007",
        "S",
    ]
    assert len(read_csv(output_dir / "clean_sales.csv")) == 2
    assert len(read_csv(output_dir / "header_roles.csv")) == 30
    assert read_csv(output_dir / "rejected_files.csv").reason.tolist() == [
        "no column for date"
    ]
    assert read_csv(output_dir / "quarantine.csv").record.tolist() == [
        "2024-01-02,007,P,maybe"
    ]


def test_clean_exports_rejects_empty_files_and_assigns_unique_record_positions(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for name, row_count in {"a": 1, "b": 0, "c": 2}.items():
        content = "day,store,sku" * bool(row_count) + "\n2024-01-01,S,P" * row_count
        (input_dir / f"{name}.csv").write_text(content)
    run_cli("clean-exports", input_dir, output_dir)
    positions = read_csv(output_dir / "clean_sales.csv")[["file_id", "record_no"]]
    assert sorted(positions.values.tolist()) == [[1, 1], [3, 1], [3, 2]]
    (rejected,) = read_csv(output_dir / "rejected_files.csv").itertuples()
    assert rejected.file_name.endswith("b.csv") and rejected.reason == "empty file"
    assert len(read_csv(output_dir / "files.csv")) == 3


def test_run_accepts_custom_date_formats_and_header_aliases(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "When,Shop,SKU,Qty\n3/5/2024,S,P,4\n2024/03/06,S,P,6\n"
    )
    aliases = (
        "--aliases",
        "date=When",
        "store_id=Shop",
        "units_sold=Amount",
        "units_sold=Qty",
    )
    formats = "--date-formats", "M/d/yyyy", "yyyy/MM/dd"
    run_cli(
        "run",
        tmp_path / "raw.csv",
        tmp_path / "out",
        "--min-points",
        2,
        *aliases,
        *formats,
    )
    fitted = read_csv(tmp_path / "out" / "series_forecast.csv").sort_values("date")
    assert fitted.date.tolist() == ["2024-03-05 00:00:00", "2024-03-06 00:00:00"]
    assert fitted.forecast.tolist() == pytest.approx([4, 6], abs=0.01)


def test_forecast_total_requires_only_date_and_units_columns(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "Date,Units Sold\n2024-01-01,7\n2024-01-02,3\n2024-01-02,4\n"
    )
    run_cli("forecast-total", tmp_path / "raw.csv", tmp_path, "--horizon", 1)
    assert read_csv(tmp_path / "total_forecast.csv").forecast.tolist() == [7, 7, 7]


def test_first_labels_option_uses_labels_from_earliest_report(spark, tmp_path):
    lines = [
        "Date,Store,SKU,Category,Units",
        "2024-01-02,S,P,Food,1",
        "2024-01-01,S,P,Toys,1",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    run_cli(
        "forecast", tmp_path / "raw.csv", tmp_path, "--min-points", 2, "--first-labels"
    )
    assert read_csv(tmp_path / "series_forecast.csv").category.tolist() == [
        "Toys",
        "Toys",
    ]


def test_forecast_ahead_reports_skipped_series(out, tmp_path):
    run_cli("forecast-ahead", out / "clean_sales.csv", tmp_path)
    skipped = read_csv(tmp_path / "forecast_ahead_skipped.csv")
    assert skipped.values.tolist() == [["S1", "SHORT", "too few reports"]]


def test_profile_reports_column_types_for_arbitrary_schema(spark, tmp_path):
    df = spark.range(4).selectExpr(
        "cast(id / 2 AS decimal(5,2)) cost", "id > 0 open", "'x' tag"
    )
    df.write.parquet(str(tmp_path / "table"))
    run_cli("profile", tmp_path / "table", "--save", tmp_path / "profile.csv")
    profile = read_csv(tmp_path / "profile.csv").set_index("column_name")
    assert dict(profile.data_type) == {
        "cost": "decimal(5,2)",
        "open": "boolean",
        "tag": "string",
    }
    assert (profile["mean"]["cost"], profile.top_count["open"]) == (0.75, 3)


def test_forecast_responses_are_json_lines_sorted_by_request_and_date(
    spark, odd_dir, tmp_path
):
    table_names = ("store_days", "plan_forecasts", "forecast_requests")
    paths = [table_path(odd_dir, name) for name in table_names]
    responses_df = what_if.answer_forecast_requests(spark, *paths, str(tmp_path))
    part_files = sorted((tmp_path / "answers.json").glob("part-*"))
    records = [
        json.loads(line)
        for part in part_files
        for line in part.read_text().splitlines()
    ]
    assert len(records) == responses_df.count() > 0
    assert set(map(tuple, records)) == {
        ("request_id", "date", "units_sold", "forecast")
    }
    sort_keys = [
        (record["request_id"], record["date"] or "undated") for record in records
    ]
    assert sort_keys == sorted(sort_keys)


def test_part_files_are_globally_sorted_in_filename_order(splitting, tmp_path):
    df = splitting.range(1000).selectExpr("id * 37 % 1000 AS id")
    number_rows(df, ["id"], path=str(tmp_path / "sorted"))
    part_files = sorted((tmp_path / "sorted").glob("part-*"))
    assert len(part_files) > 1
    assert pd.concat(map(pd.read_parquet, part_files)).id.tolist() == list(range(1000))


def test_query_prints_results_and_does_not_overwrite_existing_path(
    spark, odd_dir, tmp_path, capsys
):
    cli.main(["query", "table_overview", odd_dir])
    assert "row_count" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_cli("query", "table_overview", odd_dir, "--save", tmp_path)


def test_invalid_reorder_policy_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        run_cli("reorder", "sales", "forecasts", "out", "--lead-time-days", 0)
    assert "lead time must be at least 1" in capsys.readouterr().err


def test_every_command_and_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    names = [*cli.COMMANDS, *cli.STREAMS, *named_queries()]
    assert [name for name in names if f"`{name}`" not in readme] == []
