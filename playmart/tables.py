"""Access to the input tables of a load, stored as ``<dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
