"""Readers of the corpus tables, stored as `<name>.parquet` under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtables.session import table_path, write_table


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder of the shared storage and read back.

    Later steps then start from files that survive a lost executor.
    """
    return write_table(df, table_path(df.sparkSession, name))
