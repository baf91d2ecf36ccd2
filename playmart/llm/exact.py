"""Exact deduplication with a two-pass Bloom filter.

Texts are equal when they match after every run of ASCII blanks is replaced by
one space; a null text counts as empty.  The first pass records the digests of
all texts in bit maps that tell "set once" from "set again".  The second pass
looks every digest up: a text whose bits were all set again may be repeated and
is shuffled to be grouped, every other text is unique for certain and stays in
its task.

The bit map is the only thing broadcast, and its size has a limit; in a corpus beyond
that more unique texts are shuffled, which costs time and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.bloom import key_bits, may_hold
from playmart.session import written
from playmart.tables import read_table


def normalized(text: Column) -> Column:
    """Each run of blanks as one space; single spaces need no change, so they are not matched."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]{2,}|[\\x09-\\x0D]", " ")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.  The smallest doc_id stays; null ids come last,
    and of rows that share the smallest id exactly one is kept.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    digests = written(
        docs.select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"))
        .withColumn("key", F.xxhash64("text_sha256")),
        "text-digests",
    )
    bits = key_bits(digests.select("key"), digests.count(), times=2)
    checked = digests.withColumn("shuffled", may_hold(spark, bits, F.col("key")))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = checked.where("shuffled").groupBy("text_sha256").agg(F.min(place).alias("first"), F.count("*").alias("group_size"))
    repeated = checked.where("shuffled").join(groups, "text_sha256")
    unique = checked.where("not shuffled")
    return repeated.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    ).unionByName(unique.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, whole and with all its columns; the smallest doc_id stays."""
    spark = docs.sparkSession
    digest = F.sha2(normalized(docs["text"]), 256)
    keys = written(docs.select(F.xxhash64(digest).alias("key")), "text-keys")
    bits = key_bits(keys, keys.count(), times=2)
    rows = docs.select(digest.alias("digest"), F.struct(docs["doc_id"].isNull(), docs["doc_id"]).alias("place"), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    rows = rows.withColumn("shuffled", may_hold(spark, bits, F.xxhash64("digest")))
    firsts = rows.where("shuffled").groupBy("digest").agg(F.min_by("document", "place").alias("document"))
    return rows.where("not shuffled").select("document.*").unionByName(firsts.select("document.*"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of an earlier one, over the whole table."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
