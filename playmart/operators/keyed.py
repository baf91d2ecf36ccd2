"""Keyed lookup tables: rows stored by a partition key and a clustering key.

Each row gets ``key_bucket = pmod(xxhash64(partition key), buckets)`` and the
table is written partitioned by ``key_bucket`` with rows sorted by the keys
inside every bucket.  A lookup on the whole partition key computes the same
bucket from its literals; Catalyst folds it to a constant, so partition
pruning reads one bucket directory and Parquet filters skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 64
LAYOUT_MARKER = "_buckets="  # an empty file whose name records the bucket count


def key_bucket(cols: list[Column], buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("bigint")


def with_key_bucket(df: DataFrame, partition_key: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return df.withColumn("key_bucket", key_bucket([F.col(c) for c in partition_key], buckets))


def write_keyed(
    df: DataFrame,
    path: str,
    partition_key: list[str],
    clustering_key: list[str],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Store rows grouped by bucket and sorted by (partition key, clustering key).

    Range partitioning on (bucket, keys) splits a hot partition key over
    several writers, each producing a sorted file in that bucket.
    """
    order = ["key_bucket", *partition_key, *clustering_key]
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        with_key_bucket(df, partition_key, buckets)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy("key_bucket")
        .parquet(path)
    )
    fs, marker = _fs(spark, f"{path}/{LAYOUT_MARKER}{buckets}")
    fs.create(marker, True).close()


def stored_buckets(spark: SparkSession, path: str) -> int:
    """The bucket count a keyed table was written with (recorded beside its data).

    A lookup must hash with the same count, or it would read the wrong bucket
    and silently find nothing.
    """
    fs, root = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    counts = [int(n[len(LAYOUT_MARKER):]) for n in names if n.startswith(LAYOUT_MARKER)]
    if len(counts) != 1:
        raise ValueError(f"{path}: no single recorded bucket count")
    return counts[0]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table, with ``key_bucket`` read back as bigint."""
    full = T.StructType(list(schema.fields) + [T.StructField("key_bucket", T.LongType(), True)])
    return spark.read.schema(full).parquet(path)


def lookup(
    table: DataFrame,
    partition_key: dict[str, object],
    clustering_key: dict[str, object] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rows with the given partition key (and optionally clustering key values).

    Literals are cast to the key columns' types first: int and bigint hash
    differently, so an uncast literal would pick the wrong bucket.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    lits = [F.lit(v).cast(types[k]) for k, v in partition_key.items()]
    cond = F.col("key_bucket") == key_bucket(lits, buckets)
    for k, v in {**partition_key, **(clustering_key or {})}.items():
        cond = cond & (F.col(k) == F.lit(v).cast(types[k]))
    return table.where(cond)


def preview(table: DataFrame, key: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table in key order (a per-task top-n merged once)."""
    return table.orderBy(*key).limit(n)
