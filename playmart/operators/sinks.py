"""Writers for Parquet, partitioned Parquet, quoted CSV, appends and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.session import setting

def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned dataset.

    Spark removes the previous files before it writes, so readers find the dataset
    empty meanwhile and a failed job leaves it so.  Where that matters, use a
    ``TableStore``, which publishes new contents when they are complete.
    """
    df.write.mode("overwrite").parquet(path)


def spread_by_hash(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows dealt by a hash of ``cols``, for datasets of very many small directories.

    A rebalance joins small partitions by their bytes, which would leave all these
    directories to one writer.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def write_partitioned(df: DataFrame, path: str, cols: list[str], distribute: bool = True, open_files: int = 0) -> None:
    """Replace a whole dataset laid out in directories by ``cols``.

    By default a rebalance on the partition columns sends each directory's
    rows to few writers (few files per directory) while AQE splits a hot
    directory across several tasks.  Pass ``distribute=False`` when the rows
    are already spread for writing.  Static overwrite removes every old
    partition.

    Each task sorts its rows by ``cols`` and writes one directory after the
    other.  With ``open_files`` it writes up to that many at the same time
    instead, so rows are only sorted where a task meets more directories.
    """
    out = df.hint("rebalance", *cols) if distribute else df
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(open_files)):
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*cols)
            .parquet(path)
        )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, never_null: tuple[str, ...] = ()) -> DataFrame:
    """Read a dataset back with its declared schema, so partition values such as
    ``'007'`` keep their text and type instead of being inferred as numbers.

    Directories cannot tell an empty text from null; partition columns listed in
    ``never_null`` give the empty text."""
    rows = spark.read.schema(schema).parquet(path)
    return rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in never_null else c for c in schema.fieldNames()])


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """CSV with a header, every field quoted, inner quotes doubled, CRLF line ends.
    Blanks are preserved (Spark trims them on write by default)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Read quoted CSV back as text columns; an empty field is the empty string."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
    df = (
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', multiLine="false",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                 encoding="UTF-8", mode="FAILFAST")
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])


def append_by_name(df: DataFrame, path: str, target_columns: list[str]) -> None:
    """Add rows to an existing dataset, matching columns by name."""
    df.select(*target_columns).write.mode("append").parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite") -> None:
    """Deliver a table through a JDBC connection (conflicts resolved beforehand)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
