"""Mixing sources to target weights without sorting documents.

Each source gets a budget of words.  Documents have a fixed place in hash order,
and a source's budget takes its documents up to a threshold in that order, so a
smaller budget takes a subset of what a larger one takes.  The threshold is found
from histograms of words by source and hash bucket: sum over coarse buckets, then
refine only the bucket in which the budget ends.  A last scan filters documents by
their source's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmart.llm.words import WORD
from playmart.session import written
from playmart.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
#: Hash bits below each histogram's buckets, coarse to exact.
LEVELS = (48, 28, 0)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(docs: DataFrame) -> Column:
    """A document's place in hash order, 60 bits."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 4)


def targets(sizes: DataFrame) -> DataFrame:
    """Words each source should give: its weight's part of ``SHARE`` of all words, at most ``MOST_REPEATS`` times its size.

    ``sizes`` has one row per source.  What a capped source cannot give goes to the others by weight.  The common
    level (words per unit of weight) is the highest that any split into capped and free sources yields, taking
    sources in the order in which a rising level caps them.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1).cast("double"))
    weighted = weighted.withColumn("most", MOST_REPEATS * F.col("source_size").cast("double"))
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    capping = W.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    capped = F.coalesce(F.sum("most").over(capping.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    level = (SHARE * F.sum("source_size").over(everything) - capped) / F.sum("weight").over(capping.rowsBetween(0, W.unboundedFollowing))
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def thresholds(sized: DataFrame) -> DataFrame:
    """Per source: its size and target, how often every document is taken, and up to which place once more.

    ``sized`` has source, size and place of each document.  The last bucket holds one place in hash order, which the
    mix takes if that brings the source nearer to its target.
    """
    plan = written(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = plan.withColumn("whole", whole)
    left = plan.select(F.col("source").alias("name"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"), F.lit(0).cast("long").alias("bucket"))
    above = 60
    for below in LEVELS:
        same = sized["source"].eqNullSafe(left["name"]) & (F.shiftright(sized["place"], above) == left["bucket"])
        sums = sized.join(left, same).groupBy("name", "need", F.shiftright("place", below).alias("bucket")).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(W.partitionBy("name").orderBy("bucket")) - F.col("words")
        ends = sums.withColumn("before", before).where("before < need and need <= before + words")
        left = written(ends.select("name", (F.col("need") - F.col("before")).alias("need"), "bucket", "words"), "mix-bucket")
        above = below
    last = left.select("name", F.when(F.col("need") * 2 >= F.col("words"), F.col("bucket")).otherwise(F.col("bucket") - 1).alias("until"))
    return written(plan.join(last, plan["source"].eqNullSafe(last["name"]), "left").drop("name").withColumnRenamed("source", "name"), "mix-thresholds")


def copies_taken() -> Column:
    return F.col("whole") + F.when(F.col("place") <= F.col("until"), 1).otherwise(0)


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words the mix takes, repeats counted).

    A null text has no words; null is a source of its own, last in order.  Rows equal in doc_id and text are taken
    together.  An empty table gives no rows.
    """
    sized = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), place(docs).alias("place")), "mix-sizes")
    plan = thresholds(sized)
    taken = (F.col("size") * copies_taken()).alias("taken")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "source_size", "target", taken)


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its source's budget asks for, possibly never."""
    rows = docs.select(docs["source"].alias("source"), place(docs).alias("place"), n_words(docs["text"]).alias("size"), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    plan = thresholds(written(rows.select("source", "size", "place"), "mix-sizes"))
    taken = rows.select("source", "place", "document").join(plan, F.col("source").eqNullSafe(F.col("name")))
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), copies_taken()))).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    return mixed_sizes(read_table(spark, tables_dir, "documents"))
