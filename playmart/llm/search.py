"""Ranked lexical search, turned round: documents stream past an index of the questions.

The items to search for (such as benchmark questions) are few, the documents many.  So
the items' terms are indexed, the index is broadcast, and each document's term counts run
through it once.  A task keeps a heap of the best documents for every item; the heaps are
merged at the end.  Items too many for one index are searched for in several blocks.

Terms are runs of letters and digits (all characters from U+0080 on count as letters), A-Z
in lower case.  Scores weigh rare terms more, and lengthy documents less, in whole numbers,
so that every run ranks alike.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.words import blocks, ranges
from playmart.session import written
from playmart.tables import read_table

BEST = 10
#: What one index may hold: bytes of item text, where every item counts as 100 bytes more.
INDEX_BYTES = 8 << 20
#: Scores held at a time: documents times items.
CELLS = 1 << 21
#: Heaps of one item are merged in this many parts before they meet.
PARTS = 64
TERM_BREAKS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])


class Index(NamedTuple):
    """Items by term: ``terms`` is sorted, and term t is in the items ``items[starts[t] : starts[t + 1]]``, so often each."""

    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray


def build_index(texts: pa.Array) -> Index:
    """The inverted index of a block of items, which are numbered by their place."""
    terms, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, block in blocks(pc.ascii_lower(texts), blanks=TERM_BREAKS):
        terms.append(block.word_hash)
        items.append(begin + block.word_doc)
    terms, items = np.concatenate(terms), np.concatenate(items)
    vocabulary, number = np.unique(terms, return_inverse=True)
    pairs, times = np.unique(number * max(1, len(texts)) + items, return_counts=True)
    term, item = np.divmod(pairs, max(1, len(texts)))
    return Index(vocabulary, np.searchsorted(term, np.arange(len(vocabulary) + 1)), item, times)


def matched_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: doc_id, n (all its terms, repeats counted) and how often it has each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for begin, block in blocks(pc.ascii_lower(batch.column("text")), blanks=TERM_BREAKS):
                at = np.searchsorted(known, block.word_hash)
                at[at == len(known)] = 0
                hit = known[at] == block.word_hash if len(known) else np.zeros(len(at), bool)
                pairs, times = np.unique(block.word_doc[hit] * max(1, len(known)) + at[hit], return_counts=True)
                doc, term = np.divmod(pairs, max(1, len(known)))
                rows = np.flatnonzero(block.n_words)
                cuts = pa.array(np.append(np.searchsorted(doc, rows), len(doc)).astype(np.int32))
                yield pa.record_batch([
                    batch.column("doc_id").take(pa.array(begin + rows)), pa.array(block.n_words[rows]),
                    pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))), pa.ListArray.from_arrays(cuts, pa.array(times)),
                ], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(match, "doc_id long, n long, terms array<int>, times array<long>")


def document_frequencies(matched: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each term; tasks count, and only one row per term and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["term", "df"])

    counts = matched.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(n_terms, np.int64)
    df[counts.column("term").to_numpy()] = counts.column("df").to_numpy()
    return df


class Heaps:
    """The best documents of each item, at most ``best``; of equal scores the smaller doc_id is better, a null one worst."""

    def __init__(self, n_items: int, best: int):
        self.best, self.heaps = best, [[] for _ in range(n_items)]
        self.floors = np.ones(n_items, np.int64)

    def update(self, scores: np.ndarray, doc_ids: list[int | None]) -> None:
        """Take in a block of scores, one row per document and one column per item."""
        floors = self.floors
        if len(scores) > self.best:
            floors = np.maximum(floors, np.partition(scores, -self.best, axis=0)[-self.best])
        for row, item in zip(*np.nonzero(scores >= floors), strict=True):
            doc_id, heap = doc_ids[row], self.heaps[item]
            entry = int(scores[row, item]), doc_id is not None, -(doc_id or 0)
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.best:
                self.floors[item] = heap[0][0]

    def rows(self) -> list[tuple[int, int | None, int]]:
        return [(item, -neg if known else None, score) for item, heap in enumerate(self.heaps) for score, known, neg in heap]


def search_block(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """(item, item_id, doc_id, score): each task's best documents for every one of a block of items."""
    spark = docs.sparkSession
    held = items.select("item", "item_id", "text").toArrow().combine_chunks()
    index = build_index(pa.chunked_array(held.column("text").chunks, pa.string()).combine_chunks())
    matched = written(matched_terms(docs, index.terms), "document-terms")
    n_docs, n_terms = matched.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = document_frequencies(matched, len(index.terms))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df], np.int64)
    shared = spark.sparkContext.broadcast((index, weights))
    names = spark.sparkContext.broadcast((held.column("item").to_pylist(), held.column("item_id").to_pylist()))
    id_type = items.schema["item_id"].dataType.simpleString()
    n_items = held.num_rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        heaps = Heaps(n_items, best)
        step = max(1, CELLS // max(1, n_items))
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy())
            length = 25 + 75 * batch.column("n").to_numpy() * n_docs // n_terms
            gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
            spread = index.starts[terms + 1] - index.starts[terms]
            at = ranges(index.starts[terms], spread)
            scores = np.zeros(batch.num_rows * n_items, np.int64)
            np.add.at(scores, np.repeat(row * n_items, spread) + index.items[at], np.repeat(gains, spread) * index.times[at])
            heaps.update(scores.reshape(batch.num_rows, n_items), batch.column("doc_id").to_pylist())
        found = heaps.rows()
        item, item_id = ([x[i] for i, _, _ in found] for x in names.value)
        yield pa.RecordBatch.from_pydict(
            {"item": item, "item_id": item_id, "doc_id": [d for _, d, _ in found], "score": [s for _, _, s in found]},
            pa.schema([("item", pa.int64()), held.schema.field("item_id"), ("doc_id", pa.int64()), ("score", pa.int64())]))

    return matched.mapInArrow(search, f"item long, item_id {id_type}, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item by lexical score: item_id, rank (from 1), doc_id, score.

    Only scores above 0 are ranked, so an item may have fewer documents or none.  Of equal scores the smaller doc_id
    comes first, a null one last; repeated rows are ranked each.  Null and empty texts match nothing.  Items equal in
    item_id and text are one item; items that share only the id are ranked each on their own.  Without documents or
    items there are no rows.
    """
    items = written(items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct().withColumn("item", F.xxhash64("item_id", "text")), "search-items")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 100), F.lit(0))).first()[0]
    n_blocks = 1 + size // INDEX_BYTES
    block = F.pmod("item", F.lit(n_blocks))
    found = [search_block(docs, items.where(block == i), best) for i in range(n_blocks)]
    heaps = found[0]
    for more in found[1:]:
        heaps = heaps.unionByName(more)
    order = F.desc("score"), F.col("doc_id").asc_nulls_last()
    heaps = heaps.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(PARTS)))
    merged = heaps.withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order))).where(F.col("rank") <= best)
    merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= best)
    return merged.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, over the whole table."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
