"""Set-based merges into stored tables: anti-joins, insert-if-absent, column
upserts, last-wins upserts and declared-constraint checks.

Parquet has no MERGE, so every merge is expressed as joins and grouped
aggregations that produce the table's next contents; the caller appends the
new rows or writes a new version (see ``operators.store``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.matching import first_and_last_by_order, first_by_order, last_by_order


def new_keys(batch: DataFrame, target: DataFrame, key: list[str], null_safe: tuple[str, ...] = ()) -> DataFrame:
    """Batch rows whose key is not in the target (a shuffled left anti-join).

    Columns listed in ``null_safe`` compare with ``<=>``; the others with
    ``=``, so a null there matches nothing and the row is kept.
    """
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in key])
    cond: Column = reduce(
        lambda a, b: a & b,
        [
            batch[k].eqNullSafe(t[f"_t_{k}"]) if k in null_safe else batch[k] == t[f"_t_{k}"]
            for k in key
        ],
    )
    return batch.join(t, cond, "left_anti")


def insert_if_absent(
    target: DataFrame, batch: DataFrame, key: list[str], order: list[str], values: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Rows to add and the table after adding them.

    The first batch row per key (in ``order``) is inserted when the key is
    absent from the target; stored rows never change and null keys are never
    inserted.  Returns ``(added, merged)``.
    """
    firsts = first_by_order(batch, key, order, values)
    added = new_keys(firsts, target, key)
    cols = key + values
    merged = target.select(*cols).unionByName(added.select(*cols))
    return added.select(*cols), merged


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    order: list[str],
    keep: list[str],
    update: list[str],
) -> DataFrame:
    """Insert new keys; for stored keys replace only the ``update`` columns.

    New keys take ``keep`` columns from their first batch row and ``update``
    columns from their last; stored keys keep their ``keep`` columns and take
    ``update`` from their last batch row, even when that value is null.
    Both sides are reduced to one row per key before the full outer join.
    """
    b = first_and_last_by_order(batch, key, order, keep, update).withColumn("_in_batch", F.lit(True))
    t = target.select(*key, *keep, *update).withColumn("_in_target", F.lit(True))
    tb = t.alias("t").join(b.alias("b"), key, "full_outer")
    out = [F.col(k) for k in key]
    out += [F.when(F.col("_in_target"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in keep]
    out += [F.when(F.col("_in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in update]
    return tb.select(*out)


def upsert_last_wins(
    target: DataFrame, batch: DataFrame, key: list[str], order: list[str], values: list[str]
) -> DataFrame:
    """One row per key where a later insert replaces the stored row.

    The target's rows rank before every batch row; within the batch the row
    last in ``order`` wins.  Implemented as one grouped ``max`` over
    (source rank, order, values), which pre-aggregates before the shuffle.
    """
    t = target.select(*key, *values).withColumn("_src", F.lit(0))
    for c in order:
        t = t.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
    b = batch.select(*key, *order, *values).withColumn("_src", F.lit(1))
    both = t.unionByName(b)
    return last_by_order(both, key, ["_src", *order], values)


def constraint_report(tables: dict[str, DataFrame], primary_keys: dict[str, tuple[str, ...]],
                      not_null: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per (table_name, constraint) with its violation count.

    ``primary_key`` counts rows whose key occurs in more than one row;
    ``not_null:<col>`` counts rows where the column is null.  Each table is
    scanned by one aggregation for its not-null counts and one grouped count
    for its key.
    """
    parts = []
    for name, df in tables.items():
        key = list(primary_keys[name])
        dup = (
            df.groupBy(*key).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("constraint"), "violations")
        )
        parts.append(dup)
        cols = not_null.get(name, ())
        if cols:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
            stacked = counts.select(
                F.explode(F.array(*[
                    F.struct(F.lit(f"not_null:{c}").alias("constraint"), F.col(c).cast("bigint").alias("violations"))
                    for c in cols
                ])).alias("_c")
            ).select(F.lit(name).alias("table_name"), "_c.constraint", "_c.violations")
            parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)


class ConstraintViolation(RuntimeError):
    """Raised when a load is asked to fail on a broken declared constraint."""


def fail_on_violations(report: DataFrame) -> None:
    """Fail the load if any declared constraint is broken (reads only the small report)."""
    broken = report.where(F.col("violations") > 0).select("table_name", "constraint", "violations")
    rows = broken.take(100)
    if rows:
        detail = ", ".join(f"{r.table_name}.{r.constraint}={r.violations}" for r in rows)
        raise ConstraintViolation(f"constraint violations: {detail}")
