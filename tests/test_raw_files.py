"""Tests for jobs that number, repair, aggregate and profile raw files with mixed schemas.

All input files and their data quality issues are synthetic.
"""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from shelfcast.functions.cells import parse_date_with_format
from shelfcast.jobs.clean import repair_exports
from shelfcast.jobs.io import read_numbered_csv, read_raw
from shelfcast.operators.exports import RECORD_KEY
from shelfcast.sources.keyed_table import KeyedTable
from tests.helpers import collect_column, make_df


def write_input_files(tmp_path, files: dict[str, str]) -> str:
    input_dir = tmp_path / "in box.csv"
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_text(content)
    return str(input_dir)


def test_records_are_numbered_in_file_name_order_and_columns_matched_by_header(
    spark, tmp_path
):
    files = {
        "a 1.csv": 'No.,note\n007,"late,\n""very"""\n008,NA\n',
        "a+2.csv": "note,No.,extra\r\n padded ,009,x\r\n",
        "b.csv": "",
        "c.csv": "No.,note\n" + "010,same\n" * 50,
        "d.csv": "note\n",
    }
    source = write_input_files(tmp_path, files)
    records = read_numbered_csv(spark, source)
    assert records.columns == ["position", "No.", "note", "extra"]
    assert sorted(records.collect()) == [
        (1, "007", 'late,\n"very"', None),
        (2, "008", None, None),
        (3, "009", " padded ", "x"),
        *((position, "010", "same", None) for position in range(4, 54)),
    ]
    assert collect_column(read_raw(spark, source), "No.", "line_id") == collect_column(
        records, "No.", "position"
    )


def test_records_are_numbered_in_order_across_file_splits(splitting, tmp_path):
    splitting.conf.set("spark.sql.files.maxPartitionBytes", "300")
    source = write_input_files(
        tmp_path, {"a.csv": "n\n" + "".join(f"{n}\n" for n in range(1, 501))}
    )
    records = read_numbered_csv(splitting, source, splittable=True)
    assert sorted(records.collect()) == [(n, str(n)) for n in range(1, 501)]


def test_parse_date_accepts_only_valid_dates_matching_format(spark):
    invalid_dates = [
        "30.2.2024",
        "005.3.2024",
        "5x3x2024",
        "5.3.24",
        "5.3.0000",
        "５.3.2024",
        None,
    ]
    df = make_df(
        spark, [(text,) for text in [" 5.03.2024 ", *invalid_dates]], "cell string"
    )
    parsed = df.select(parse_date_with_format(col("cell"), "d.M.yyyy")).collect()
    assert parsed == [(datetime(2024, 3, 5),), *[(None,)] * len(invalid_dates)]
    for date_format in ("d/M/yy", "M/yyyy", "d/M/yyyy HH"):
        with pytest.raises(ValueError, match="date layout"):
            parse_date_with_format(col("cell"), date_format)


def test_repair_drops_record_with_unparseable_newly_mapped_flag(spark, tmp_path):
    content = "date,store,sku,Deal\n2024-01-01,S,P,yes\n2024-01-02,S,P,0\n"
    repair_exports(
        spark,
        write_input_files(tmp_path, {"1.csv": content}),
        str(tmp_path),
        {"is_promo": ["DEAL"]},
    )
    clean_records = KeyedTable(
        spark, str(tmp_path / "clean_records"), RECORD_KEY
    ).read()
    assert clean_records.select("record_no").collect() == [(2,)]
