"""Removing lines that repeat across the corpus.

Lines that hold a word are normalised (blanks ignored, A-Z in lower case) and hashed.  Digests are grouped over all documents; the earliest occurrence, by
doc_id and position, stays and every later one is cut out.  What is left keeps its
offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.bloom import key_bits, may_hold
from playmart.llm.words import blocks, mix, powers
from playmart.session import written
from playmart.tables import read_table


def line_digests(docs: DataFrame) -> DataFrame:
    """One row per line that holds a word: digest, words, doc_id, key (of the row) and the line's number in its text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, block in blocks(pc.ascii_lower(batch.column("text"))):
                starts, ends = block.lines
                first, last = (np.searchsorted(block.words[0], x) for x in (starts, ends))
                ahead, back = powers(len(block.word_hash) + 1)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block.word_hash * ahead[: len(block.word_hash)], dtype=np.uint64)])
                row = block.line_doc
                number = np.arange(len(row)) - np.searchsorted(row, row)
                filled = last > first
                rows = pa.array(begin + row[filled])
                yield pa.record_batch([
                    pa.array(mix((sums[last] - sums[first]) * back[first])[filled].view(np.int64)),
                    pa.array((last - first)[filled].astype(np.int32)),
                    batch.column("doc_id").take(rows),
                    batch.column("key").take(rows),
                    pa.array(number[filled].astype(np.int32)),
                ], ["digest", "words", "doc_id", "key", "line"])

    return docs.select("doc_id", "key", "text").mapInArrow(digest, "digest long, words int, doc_id long, key long, line int")


def later_lines(digests: DataFrame) -> DataFrame:
    """(doc_id, key, lines): the numbers of the lines of each document that occurred before."""
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "line")
    firsts = digests.groupBy("digest", "words").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first <> final")
    later = digests.join(firsts, ["digest", "words"]).where(place != F.col("first"))
    return later.groupBy("doc_id", "key").agg(F.collect_set("line").alias("lines"))


def cut_lines(text: str, lines: list[int]) -> tuple[str, list[tuple[int, int]]]:
    """The text without the numbered lines, and the spans of the original that are left."""
    drop, at, kept, spans = set(lines), 0, [], []
    for number, line in enumerate(text.split("\n")):
        if number not in drop:
            kept.append(line)
            if spans and spans[-1][1] == at - 1:
                spans[-1] = spans[-1][0], at + len(line)
            else:
                spans.append((at, at + len(line)))
        at += len(line) + 1
    return "\n".join(kept), spans


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_removed (lines), text (what is left) and spans (start and end of each part left).

    Offsets count characters of the original, ends exclusive.  A null text counts as empty.  Rows equal in doc_id and
    text are one document delivered twice and are treated alike.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    later = written(later_lines(written(line_digests(rows), "line-digests")), "later-lines")
    changed = may_hold(docs.sparkSession, key_bits(later.select("key"), later.count()), F.col("key"))
    rows = rows.withColumn("changed", changed)
    found = rows.where("changed").join(
        later.toDF("id", "found", "lines"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("found")), "left")
    whole = rows.where("not changed").select("doc_id", "text", F.lit(None).cast("array<int>").alias("lines"))
    schema = "doc_id long, n_removed long, text string, spans array<struct<start: long, end: long>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            lines = [x or [] for x in batch.column("lines").to_pylist()]
            parts = [cut_lines(t.as_py(), x) for t, x in zip(batch.column("text"), lines, strict=True)]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in parts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, lines), pa.int64()), pa.array([t for t, _ in parts], pa.string()), pa.array(spans, span)],
                                  ["doc_id", "n_removed", "text", "spans"])

    untouched = whole.select("doc_id", F.lit(0).cast("long").alias("n_removed"), "text", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.length("text").cast("long").alias("end"))).alias("spans"))
    return found.select("doc_id", "text", "lines").mapInArrow(cut, schema).unionByName(untouched)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document, or an earlier line of its own, already has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
