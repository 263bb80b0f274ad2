"""Helpers for building small test datasets and isolated Spark sessions."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import SERIES_KEYS, TABLES

FIRST_DAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=int(offset))


def make_arrow_table(rows: Sequence[Mapping | Sequence], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing fields default to null."""
    fields = [field.split() for field in schema_ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Sequence[Mapping | Sequence], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def series_rows(
    units: Sequence, product: str = "P", store: str = "S", **columns
) -> list[dict]:
    """Build one sales record per day. Extra columns take a constant or a list of daily values."""
    return [
        {
            "date": day(index),
            "store_id": store,
            "product_id": product,
            "units_sold": None if units_sold is None else int(units_sold),
            **{
                name: value[index] if isinstance(value, list) else value
                for name, value in columns.items()
            },
        }
        for index, units_sold in enumerate(units)
    ]


def make_sales_df(spark: SparkSession, *series: Sequence[dict]) -> DataFrame:
    """Build a sales DataFrame, assigning ``row_id`` in input order."""
    records = [record for rows in series for record in rows]
    records_with_ids = [
        {"row_id": row_id, **record} for row_id, record in enumerate(records, 1)
    ]
    return make_df(spark, records_with_ids, TABLES["store_days"])


def collect_column(df: DataFrame, col_name: str, order_by: str = "row_id") -> list:
    return [
        row[col_name] for row in sorted(df.collect(), key=lambda row: row[order_by])
    ]


def read_reports_as_pandas(data_dir: str) -> pd.DataFrame:
    """Read sales records with non-null series keys, filling null units and inventory with 0."""
    sales_pdf = pd.read_parquet(f"{data_dir}/store_days.parquet").dropna(
        subset=SERIES_KEYS
    )
    return sales_pdf.fillna({"units_sold": 0, "inventory_level": 0})


def create_isolated_session(
    spark: SparkSession, conf: Mapping | None = None
) -> SparkSession:
    """Create a session with its own configuration and current database."""
    session = spark.newSession()
    for key, value in (conf or {}).items():
        session.conf.set(key, value)
    database = f"test_{uuid.uuid4().hex}"
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    return session
