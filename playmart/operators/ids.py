"""Dense, repeatable surrogate ids at scale.

A global ``row_number()`` runs in a single task.  Instead the rows are range
partitioned on the id order (sampling splits hot ranges across partitions),
sorted within each partition, and numbered in two levels: a position inside
the partition from ``monotonically_increasing_id`` and a per-partition offset
from the running sum of partition sizes.  The offset table has one row per
partition, a bound fixed by the partition count, so it is broadcast.
Because the order is total, the same input always gets the same ids, however
the input was split.  The numbered rows are checkpointed once (reliable
storage, lineage cut), so a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_dense_ids(
    df: DataFrame,
    order: list[Column],
    start: int,
    id_col: str = "songplay_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` with no gap in ascending ``order``.

    ``order`` must be a total order over the rows (ties get arbitrary but
    distinct ids).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    # Range bounds come from sampling an input whose row order can vary between
    # evaluations, so the numbered rows are written once to the checkpoint folder
    # and both the partition sizes and the ids are read from that single copy.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid"))
    offsets = sizes.select(
        "_part",
        "_first_mid",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col,
        (F.lit(start) + F.col("_offset") + F.col("_mid") - F.col("_first_mid")).cast("bigint"),
    )
    return out.drop("_mid", "_part", "_first_mid", "_offset")


def reserve_ids(df: DataFrame, block: Column, order: list[Column], rows: Column, start: int, id_col: str = "songplay_id") -> DataFrame:
    """Give each row the first of as many ids as it will become ``rows``: from ``start``, with no gap, in ascending ``order``.

    ``block`` divides the order into many short stretches, such as the minutes of a time: it never falls in ascending
    ``order``.  Rows are counted within their block, and the ids of the blocks before are added.  So ids follow from the
    rows alone, and nothing needs to be sorted as a whole or kept.
    """
    tagged = df.withColumns({"_block": block, "_rows": rows.cast("bigint")})
    before = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy(F.col("_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = tagged.groupBy(F.col("_block").alias("_at")).agg(F.sum("_rows").alias("_n")).select("_at", F.sum("_n").over(earlier).alias("_before"))
    counted = tagged.withColumn("_within", F.sum("_rows").over(before))
    first = F.lit(start) + F.coalesce("_before", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return (
        counted.join(blocks, F.col("_block").eqNullSafe(F.col("_at")))
        .withColumn(id_col, first.cast("bigint"))
        .drop("_block", "_rows", "_at", "_before", "_within")
    )


def next_id_after(target: DataFrame, id_col: str = "songplay_id") -> int:
    """One past the target's largest id (0 for an empty target); one scalar to the driver."""
    row = target.agg(F.max(id_col).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1
