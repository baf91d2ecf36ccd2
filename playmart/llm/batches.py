"""How many rows Python workers get at once, and what they keep between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers about ``BATCH_BYTES`` at a time, unless the session sets a limit of its own.

    Spark's own limit allows 10,000 rows or 64 MB, which each core holds several times over: in the JVM's buffers, in
    the worker and in its results.  A single longer text is still handed over whole.
    """
    if spark.conf.get(LIMIT, None) is None:
        spark.conf.set(LIMIT, str(BATCH_BYTES))


def frees_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator]) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """``work`` on the batches of a task, after which the worker gives the memory it freed back to the system.

    Workers wait for further tasks, and the C library keeps freed memory in pieces between what is still in use.
    """

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run
