"""SQL tables for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.files import qualify_path


def publish_table(
    df: DataFrame,
    table_name: str,
    location: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Overwrite a SQL table and return its new contents.

    The table is written to the database at ``jdbc_url`` if given. Otherwise it is saved to the
    Spark catalog as Parquet, with its files at ``location`` or in the warehouse directory.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if jdbc_url:
        writer.jdbc(jdbc_url, table_name)
        return spark.read.jdbc(jdbc_url, table_name)
    if location:
        # The catalog would resolve a relative path against the warehouse directory.
        writer = writer.option("path", qualify_path(spark, location))
    writer.format("parquet").saveAsTable(table_name)
    return spark.table(table_name)


def publish_by_series(df: DataFrame, table_name: str, num_buckets: int) -> DataFrame:
    """Overwrite a catalog table, bucketing it by series with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, *SERIES_KEYS)
        .write.mode("overwrite")
        .format("parquet")
    )
    writer.bucketBy(num_buckets, *SERIES_KEYS).sortBy(*SERIES_DAY_KEYS).saveAsTable(
        table_name
    )
    return df.sparkSession.table(table_name)
