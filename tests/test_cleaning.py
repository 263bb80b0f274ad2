"""Tests for parsing dirty values and resolving unknown headers. All malformed text is synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.functions import cells
from shelfcast.functions.headers import HEADER_ALIASES, resolve_roles, role_positions
from shelfcast.operators import cleaning, exports
from shelfcast.schema import CLEAN_COLUMNS
from tests.helpers import make_df

PARSER_CASES = {
    cells.parse_count: {
        **{
            "12": 12,
            "12.7": 12,
            "-12.7": -12,
            " 41 ": 41,
            "+8": 8,
            "1e2": 100,
            ".5": 0,
            "7.": 7,
        },
        **{"9007199254740993": 2**53 + 1, "9223372036854775807": 2**63 - 1},
        **dict.fromkeys(
            ["x", "NaN", "", "1,204", "5d", "inf", "１２", "1e30", str(2**63)]
        ),
    },
    cells.parse_number: {
        **{"4.99": 4.99, " -1E-2 ": -0.01, "3": 3.0},
        **dict.fromkeys(["$4.99", "Infinity", "1e999", "1.5f", "1\n", "."]),
    },
    cells.parse_flag: {
        **{"TRUE": 1, " false ": 0, "1.0": 1, "2": 2, "-1.9": -1},
        **dict.fromkeys(["yes", "t", "3000000000"]),
    },
    cells.parse_timestamp: {
        "2024-03-05": datetime(2024, 3, 5),
        " 03/05/2024 ": datetime(2024, 3, 5),
        "2024-03-05T21:30:00": datetime(2024, 3, 5, 21, 30),
        **dict.fromkeys(
            ["2023-02-29", "13/01/2024", "2024-3-5", "2024-03-05 25:00:00", "today"]
        ),
    },
}


@pytest.mark.parametrize("parser", PARSER_CASES)
def test_cells_are_parsed_strictly(spark, parser):
    raw_df = make_df(spark, [(cell,) for cell in PARSER_CASES[parser]], "cell string")
    assert (
        dict(raw_df.select("cell", parser(col("cell"))).collect())
        == PARSER_CASES[parser]
    )


@pytest.mark.parametrize(
    "headers, role, index",
    [
        ([" Date ", "Store ID", "SKU", "Quantity"], "units_sold", 3),
        (["Competitor Price", "Price"], "price", 1),
        (["Quantity", "Units"], "units_sold", 1),
        (["Net Units", "Gross Units"], "units_sold", 0),
        (["Holiday/Promotion"], "is_promo", 0),
        (["Holiday/Promotion"], "is_holiday", 0),
        (["Opening InventoryLevel"], "inventory_level", 0),
        (["Article"], "product_id", None),
    ],
)
def test_resolves_role_to_header_index(headers, role, index):
    assert resolve_roles(headers).get(role) == index


def test_spark_header_resolution_matches_python(spark):
    rng = random.Random(1)
    header_names = [alias for aliases in HEADER_ALIASES.values() for alias in aliases]
    header_names += ["", "Ünit", *(f"Net {name.upper()} é" for name in header_names)]
    header_rows = [(rng.sample(header_names, rng.randint(1, 12)),) for _ in range(300)]
    headers_df = spark.createDataFrame(header_rows, "headers array<string>")
    for headers, positions in headers_df.select(
        "*", role_positions(col("headers"))
    ).collect():
        actual = {
            role: position - 1 for role, position in positions.items() if position
        }
        assert actual == resolve_roles(headers)


def test_missing_optional_columns_use_defaults(spark):
    raw_df = make_df(
        spark, [("2024-01-01", "007", "P")], "day string, store string, sku string"
    )
    clean_df = cleaning.clean_sales(raw_df)
    assert clean_df.columns == CLEAN_COLUMNS
    assert clean_df.first()[1:] == (
        "007",
        "P",
        "UNKNOWN",
        "UNKNOWN",
        0,
        0,
        None,
        0,
        0,
        None,
        False,
    )


def test_supports_custom_aliases_date_formats_and_passthrough_columns(spark):
    headers = ["Tag", "Filiale", "Art.Nr", "Units", "Price", "Note"]
    raw_df = spark.createDataFrame(
        [("05.03.2024", "S", "P", "6", "x", "kept")], headers
    )
    aliases = {"date": ["tag"], "store_id": ["filiale"], "product_id": ["art.nr"]}
    row = cleaning.clean_sales(raw_df, ["Note"], aliases, ["dd.MM.yyyy"]).first()
    assert (row.date, row.product_id, row.Note) == (datetime(2024, 3, 5), "P", "kept")
    assert (row.price, row.revenue, row.stockout_flag) == (0.0, 0.0, True)


def test_missing_date_column_raises(spark):
    with pytest.raises(ValueError, match="No column for date"):
        cleaning.clean_sales(
            make_df(spark, [], "store string, sku string, units string")
        )


def test_large_export_is_parsed_across_multiple_partitions(spark):
    body = "date,store,sku,units\n" + "".join(
        f"2024-01-01,S,P,{n}\n" for n in range(1, 9001)
    )
    records_df = exports.extract_export_records(
        make_df(spark, [(1, body)], "file_id bigint, body string")
    )
    clean_pdf = (
        exports.parse_records(records_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(clean_pdf.record_no) == list(range(1, 9001))
    assert clean_pdf.record_no.equals(clean_pdf.units_sold)
    assert clean_pdf.task.nunique() > 1
