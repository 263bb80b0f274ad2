"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.schema import SERIES_DAY_KEYS, TABLES
from tests.helpers import make_arrow_table, day, series_rows

NAN, INF = float("nan"), float("inf")
PEAK_DAY = 350

_CATEGORIES = [
    "Toys",
    "toys",
    "Toys ",
    "",
    "Café",
    "Café",
    'Bed, "Bath"',
    "a\nb",
    None,
]
_REGIONS = ["North", "North", "South", " south", None]
_WEATHER = ["Sun", "Rain", "", None, None]

# (store_id, product_id, day offsets). A None offset produces a row with a null date.
_SERIES = [
    ("S1", "P1", [*range(90), 3, 3, 40, *range(100, 130), *range(366, 400)]),
    ("S1", "STEADY", range(130)),
    ("S1", "UNSOLD", range(30)),
    ("S2", "P1", range(29)),
    ("S2", "P2", [*range(0, 66, 2), None, None]),
    ("s1", "P1", [5]),
    ("S1 ", "P1", [None, None]),
    ("COPIES", "P1", [7, 8, 9] * 50),
    ("ONE-DAY", "P1", [11] * 31),
    ("", "", range(8)),
    ("Ａ", "P1", range(3)),
    ("\U0001f600", "P1", range(3)),
    ("NO-PRODUCT", None, range(4)),
    ("S1", None, [1, None]),
    (None, "P1", range(45)),
    (None, None, [2, None]),
]

_DATE_CELLS = [
    *(
        "2024-03-05",
        "03/05/2024",
        " 2024-02-29 ",
        "2024-03-05 21:30:00",
        "2024-03-05T00:00:00",
    ),
    *(
        "2023-02-29",
        "13/01/2024",
        "2024-3-5",
        "2024-03-05 24:00:00",
        "today",
        "",
        "NA",
        None,
    ),
]
_NUMBER_CELLS = [
    *(
        "12",
        "0",
        "12.7",
        "-12.7",
        " 41 ",
        "+8",
        "1e2",
        ".5",
        "7.",
        "-0.2",
        "007",
        "1e30",
        "1e999",
    ),
    *(
        "1,204",
        "5d",
        "inf",
        "$4.99",
        "１２",
        "0x1F",
        " ",
        "N/A",
        "null",
        "NaN",
        "",
        None,
    ),
]
_FLAG_CELLS = [
    *"0101",
    "true",
    " False ",
    "1.0",
    "2",
    "-1.9",
    "",
    "NA",
    None,
    "yes",
    "3000000000",
]
_ID_CELLS = ["S1", "S1", "007", "s1 ", "NA", " NA", "", None]

_CSV_CONTENTS = [
    "Date,Store ID,Product ID,Units Sold,Price,Holiday/Promotion\n2024-01-01,007,P,3,2.5,1\n",
    " Day , STORE , SKU , Quantity \r\n01/02/2024,S,P,4\r\n\r\n2024-01-03,S\r\nbad,S,P,1,extra",
    '﻿"Store","Product","Date","Units, net","Category"\n"S,1","P ""x""",2024-01-01,"5",""\n',
    "date,store,sku,promo,holiday\n2024-01-01,S,P,yes,0\n2024-01-02,S,P,TRUE,2.9\n,,,,\n",
    "store_region,store_no,sku,Holiday,Rival Price,Price\nNorth,1,P,0,9,x\n",
    "date,store,sku,units\n" + "2024-01-01,S,P,1\n" * 2000 + "2024-01-02,S,P,2",
    "store,sku,units\nS,P,1\n",
    "date,store,sku",
    "\ndate,store,sku\n2024-01-01,S,P",
    "",
    None,
]


def build(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    store_days = _generate_store_days(rng)
    rows_by_table = {
        "store_days": store_days,
        "plan_forecasts": _generate_plan_forecasts(rng, store_days),
        "restated_days": _generate_restated_days(rng, store_days),
        "feed_rows": _generate_feed_rows(rng),
        "export_files": [
            (index * 3, f"inbox/{index % 8}.csv", None, body)
            for index, body in enumerate(_CSV_CONTENTS)
        ],
        "forecast_requests": _generate_requests(
            rng, [None, day(3), day(120)], [None, day(8), day(380)]
        ),
        "reorder_requests": _generate_requests(
            rng, [None, 1, 5, 200, 0, -1], [None, 1.2, 3.0, -1.0, NAN]
        ),
        "reorder_policies": [
            (1, "defaults"),
            (2, "fast", 1, 2.4, 0.08, 1.5, 16.0, 0),
            (4, "fast", 9, None, None, 0.0, None, -5),
            (5, "no wait", 0),
            (9, None, 3, 1.0, INF),
        ],
    }
    return {
        name: make_arrow_table(rows_by_table[name], schema)
        for name, schema in TABLES.items()
    }


def with_long_series(tables: dict[str, pa.Table]) -> dict[str, pa.Table]:
    """Add series for store LONG with enough history to train on, plus gaps, duplicates and nulls.

    The trend for product PEAKED reverses on ``PEAK_DAY``; the other products keep trending upward.
    """
    rng, rows = np.random.default_rng(0), []
    for shift, product in enumerate(["PEAKED", "A", "B", "C", "D"]):
        offsets = np.sort(np.append(rng.choice(700, 650, replace=False), [3, 3, 690]))
        trend = (
            60
            + 0.2 * offsets
            - 0.4 * np.maximum(offsets - PEAK_DAY, 0) * (product == "PEAKED")
        )
        units = rng.poisson(
            trend + 30 * np.sin(2 * np.pi * (offsets + shift) / 7)
        ).tolist()
        units[100 + shift], units[-5 - shift], units[200] = None, None, -4
        stock = rng.integers(-5, 3 * trend).tolist()
        dates = [None if product == "D" else day(offsets[0]), *map(day, offsets[1:])]
        rows += series_rows(units, product, "LONG", date=dates, inventory_level=stock)
    rows_with_ids = [{"row_id": 1000 + i, **row} for i, row in enumerate(rows)]
    long_series = make_arrow_table(rows_with_ids, TABLES["store_days"])
    return {
        **tables,
        "store_days": pa.concat_tables([tables["store_days"], long_series]),
    }


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_store_days(rng: random.Random) -> list[dict]:
    def make_row(store: str | None, product: str | None, offset: int | None) -> dict:
        units = rng.choice([None, -2, 0, 300, *range(1, 25)])
        arrival_offset = timedelta(
            days=(offset or 0) + rng.choice([1, 1, 2, 60]), hours=23
        )
        return {
            "date": None if offset is None else day(offset),
            "store_id": store,
            "product_id": product,
            "category": rng.choice(_CATEGORIES),
            "region": rng.choice(_REGIONS),
            "units_sold": {"STEADY": 9, "UNSOLD": 0}.get(product, units),
            "inventory_level": rng.choice([None, -3, 0, 5, 9, 20, 40, 90]),
            "price": rng.choice([None, NAN, INF, 0.0, 1.25, 1.5, 2.5, 4.0]),
            "is_promo": rng.choice([None, 0, 0, 1, 2]),
            "is_holiday": rng.choice([None, 0, 0, 0, 1]),
            "weather": rng.choice(_WEATHER),
            "received_at": rng.choice(
                [None, *[datetime(2024, 1, 1) + arrival_offset] * 9]
            ),
        }

    rows = [
        make_row(*series_key, offset)
        for *series_key, offsets in _SERIES
        for offset in offsets
    ]
    rows.sort(
        key=lambda row: (row["date"] or day(20)).toordinal() + rng.expovariate(1.0)
    )
    # Cover negative, consecutive and sparse row IDs.
    ids = [
        *range(-50, 200),
        *range(2**16 - 50, 2**16 + 50),
        *range(2**39, 2**62, 2**39)[:1000],
    ]
    rows = [{"row_id": row_id, **row} for row_id, row in zip(ids, rows)]
    return rng.sample(rows, len(rows))


def _generate_plan_forecasts(rng: random.Random, store_days: list[dict]) -> list[dict]:
    keys = list(
        dict.fromkeys(
            tuple(row[name] for name in SERIES_DAY_KEYS) for row in store_days
        )
    )
    keys = [key for key in keys if key[1] != "STEADY"]
    unmatched_keys = [("S1", "P1", day(400))] * 3 + [
        ("S2", "P1", day(29)),
        ("S9", "P9", day(1)),
    ]
    return [
        {
            "forecast_id": i * 2,
            **dict(zip(SERIES_DAY_KEYS, key)),
            "category": rng.choice(_CATEGORIES),
            "forecast": rng.choice(
                [None, NAN, -INF, -1.5, 0.0, 0.4, 8.0, 9.0, 12.5, 17.25]
            ),
        }
        for i, key in enumerate([*rng.choices(keys, k=250), *unmatched_keys])
    ]


def _generate_restated_days(rng: random.Random, store_days: list[dict]) -> list[dict]:
    def make_restatement(restatement_id: int, row: dict) -> dict:
        changes = {
            "units_sold": rng.choice([None, 0, 70]),
            "price": rng.choice([NAN, 3.0]),
        }
        withdrawn = rng.choice([None, False, True])
        return {
            "withdrawn": withdrawn,
            **row,
            **changes,
            "restatement_id": restatement_id,
        }

    fixed_cases = [
        {"store_id": "s1", "product_id": "P1", "date": day(5), "withdrawn": True},
        {"store_id": "NEW", "product_id": "P1", "date": day(1), "withdrawn": False},
        {"store_id": "NEW", "product_id": "P1", "date": day(2), "withdrawn": True},
    ]
    restatements = [
        make_restatement(*item)
        for item in enumerate([*rng.choices(store_days[:60], k=80), *fixed_cases])
    ]
    restatements += rng.choices(restatements, k=10)
    return rng.sample(restatements, len(restatements))


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    values_by_column = {
        "date": _DATE_CELLS,
        **dict.fromkeys(["store_id", "product_id", "region"], _ID_CELLS),
        **dict.fromkeys(["inventory_level", "units_sold", "price"], _NUMBER_CELLS),
        "category": _CATEGORIES,
        "holiday_promotion": _FLAG_CELLS,
    }
    rows = [
        {name: rng.choice(values) for name, values in values_by_column.items()}
        for _ in range(300)
    ]
    for offset, row in enumerate(rows[:60]):
        timestamp = f"{day(offset // 2)} {offset % 3:02}:00:00"
        row.update(store_id="DATED", product_id="P1", date=timestamp)
    return [{"line_id": i * 5, **row} for i, row in enumerate(rows)]


def _generate_requests(rng: random.Random, *field_choices: list) -> list[tuple]:
    series_keys = (
        [series[:2] for series in _SERIES] + [("S1", "P1")] * 12 + [("S9", "P9")]
    )
    return [
        (request_id, None, *series, *map(rng.choice, field_choices))
        for request_id, series in enumerate(series_keys * 2)
    ]
