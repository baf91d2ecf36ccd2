"""Session settings the library relies on, and where it keeps scratch data."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

#: Where ``written`` put the tables it made in this process.
_places: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All epoch conversions and calendar parts are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can
    reach; without it we raise an error, because a machine-local folder would
    leave each executor with its own files.  Only a local session (as in
    tests) gets a temporary folder of our own, registered so that later calls
    agree on one root.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="playmart-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    else:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/playmart-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries made inside run with this setting; afterwards it is as it was."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries made inside delete their shuffle files when they end.

    Otherwise these stay on the executors' disks until the JVM happens to collect its references.  Only for results that
    are written or collected once: running such a query again would shuffle again.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def written(df: DataFrame, name: str, spent: tuple[DataFrame | Broadcast, ...] = (), by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage.

    The written table survives the loss of executors and tells Spark its size;
    it is removed when the Spark application ends.  ``spent`` are results of earlier calls and
    broadcast values that nothing reads once this table is there; they are removed then.
    Each value of the columns ``by`` gets a folder, so that a filter on them reads nothing else.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    with freed_shuffles(spark):
        df.write.partitionBy(*by).parquet(path)
    for used in spent:
        if isinstance(used, Broadcast):
            used.destroy()
        else:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_places.pop(used))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    table = spark.read.schema(df.schema).parquet(path)
    _places[table] = path
    return table
