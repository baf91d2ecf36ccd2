"""Phrases that occur together more often than their parts would by chance, per language.

Phrases are runs of two to five words between punctuation marks.  Every word begins a
suffix: itself and up to four words after it.  Suffixes are dealt out by their leading
words, and each task sorts pointers to its suffixes by multikey quicksort: a three-way
partition by one word, going on to the next word only among the equal ones.  The size of an
equal partition is the number of times its phrase occurs, and a partition too small to hold
a frequent phrase is left unsorted.

Most pairs of words are rare.  So pairs, then runs of three words, are first counted in a
table of hash cells, where a cell can only count too much; suffixes end where what follows
is rare for certain, so few of them travel.  The table's size has a limit, and beyond that more suffixes travel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.batches import bound_batches, frees_memory
from playmart.llm.words import STEP, Block, blocks, mix
from playmart.session import written
from playmart.tables import read_table

LONGEST = 5
LEAST = 100
MOST_LISTED = 2000
ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BREAKS = ENDS | np.isin(np.arange(256), list(b" \t"))
#: Cells of the table of pairs: about one for every so many bytes of text, up to a limit (128 MB of bits to broadcast).
BYTES_PER_CELL, LEAST_CELLS, MOST_CELLS = 8, 1 << 20, 1 << 30
CHUNK = 1 << 20
#: Counts that a task holds before it passes them on.
TALLY_ROWS = 1 << 17
#: Suffixes sorted at a time, more only if they share their leading words.
SORTED_ROWS = 1 << 18
#: Phrases of one language are ranked in this many parts before they meet.
PARTS = 64
WORDS = [f"w{k}" for k in range(LONGEST)]


def language_blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray, list[str]]]:
    """Blocks of texts with each word's hash, whether the next word is in the same piece, its language's number, and the languages."""
    langs = batch.column("lang").dictionary_encode()
    names = langs.dictionary.to_pylist()
    code = langs.indices.to_numpy(zero_copy_only=False)
    for begin, block in blocks(pc.ascii_lower(batch.column("text")), blanks=BREAKS):
        starts, ends = block.words
        ended = np.cumsum(ENDS[block.data])[starts]
        joined = np.zeros(len(ended), bool)
        joined[:-1] = ended[1:] == ended[:-1]
        yield block, block.word_hash, joined, code[begin + block.word_doc], names


def cell_keys(words: np.ndarray, joined: np.ndarray, lang: np.ndarray, names: list[str]) -> list[np.ndarray]:
    """A hash of each word in its language, of each word with the next one, and with the next two."""
    own = Block([x.encode() for x in names])
    keys = [mix(words + own.hashes(own.begins, own.begins + own.lengths)[lang])]
    for k in (1, 2):
        keys.append(np.zeros(len(words), np.uint64))
        keys[k][:-k] = mix(keys[k - 1][:-k] * STEP + words[k:])
    return keys


class Cells:
    """A bit map of hash cells, looked up by the low bits of a key."""

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, np.uint8)

    def hold(self, keys: np.ndarray) -> np.ndarray:
        at = (keys & np.uint64(8 * len(self.bits) - 1)).astype(np.int64)
        return (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def frequent_cells(docs: DataFrame, n_cells: int, least: int, pairs: Broadcast | None = None) -> Broadcast:
    """A bit map of the cells in which words and pairs of words fall ``least`` times (127 at most) or more.

    Given that of the ``pairs``, the bit map of runs of three words made of frequent pairs.
    """

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, joined, lang, names in language_blocks(batch):
                one, two, three = cell_keys(words, joined, lang, names)
                if pairs is None:
                    keys = np.concatenate([one, two[joined]])
                else:
                    often = joined & Cells(pairs.value).hold(two)
                    keys = three[:-1][often[:-1] & often[1:]]
                at, n = np.unique(keys & np.uint64(n_cells - 1), return_counts=True)
                cuts = np.flatnonzero(np.diff((at // np.uint64(CHUNK)).astype(np.int64), prepend=-1))
                if len(cuts):
                    places = np.split((at % np.uint64(CHUNK)).astype(np.uint32), cuts[1:])
                    counts = np.split(np.minimum(n, least).astype(np.uint8), cuts[1:])
                    yield pa.record_batch([
                        pa.array((at[cuts] // np.uint64(CHUNK)).astype(np.int64)),
                        pa.array([x.tobytes() for x in places], pa.binary()), pa.array([x.tobytes() for x in counts], pa.binary()),
                    ], ["chunk", "places", "counts"])

    @frees_memory
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, places, counts in zip(*batch.columns, strict=True):
                total, at = held.setdefault(chunk.as_py(), np.zeros(CHUNK, np.uint8)), np.frombuffer(places.as_buffer(), np.uint32)
                total[at] = np.minimum(total[at] + np.frombuffer(counts.as_buffer(), np.uint8), least)
        for chunk, total in held.items():
            yield pa.record_batch([pa.array([chunk], pa.int64()), pa.array([np.packbits(total >= least).tobytes()], pa.binary())], ["chunk", "bits"])

    counted = docs.mapInArrow(count, "chunk long, places binary, counts binary").repartition(max(1, n_cells // CHUNK), "chunk")
    chunks = {row.chunk: bytes(row.bits) for row in counted.mapInArrow(combine, "chunk long, bits binary").collect()}
    return docs.sparkSession.sparkContext.broadcast(b"".join(chunks.get(i, bytes(CHUNK // 8)) for i in range(n_cells // CHUNK)))


class Tally:
    """Counts by key, with the columns of the first row of each; equal keys are merged whenever many rows are held."""

    def __init__(self, most: int = TALLY_ROWS):
        self.most, self.merged, self.held, self.size = most, 0, [], 0

    def add(self, key: np.ndarray, times: np.ndarray, *columns: np.ndarray) -> None:
        self.held.append((key, times, *columns))
        self.size += len(key)

    def full(self) -> bool:
        """Whether there are too many rows even after merging."""
        if self.size - self.merged > self.most:
            self.merge()
        return self.merged > self.most

    def merge(self) -> None:
        key, times, *columns = (np.concatenate(x) for x in zip(*self.held, strict=True))
        key, first, number = np.unique(key, return_index=True, return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, number, times)
        self.held, self.size, self.merged = [(key, total, *(x[first] for x in columns))], len(key), len(key)

    def take(self) -> tuple[np.ndarray, ...]:
        """All counts and their columns, which are no longer held."""
        self.merge()
        (_, *rows), self.held, self.size, self.merged = self.held[0], [], 0, 0
        return tuple(rows)


def suffixes(docs: DataFrame, pairs: Broadcast, triples: Broadcast) -> DataFrame:
    """Counts by task, three kinds of rows: all words of a language (no w0), a word (with its text), a suffix of two words or more."""

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(times: np.ndarray, lang: np.ndarray, words: np.ndarray, length: np.ndarray, texts: np.ndarray | None = None) -> pa.RecordBatch:
            columns = [pa.array(words[:, k].view(np.int64), mask=length <= k) for k in range(LONGEST)]
            texts = pa.nulls(len(lang), pa.string()) if texts is None else pa.array(texts, pa.binary()).cast(pa.string())
            return pa.record_batch([pa.array(lang, pa.string()), *columns, texts, pa.array(times)], ["lang", *WORDS, "word", "times"])

        def word_rows() -> pa.RecordBatch:
            times, lang, words, texts = single.take()
            return rows(times, lang, np.repeat(words[:, None], LONGEST, axis=1), np.ones(len(times)), texts)

        often, often3, totals, single, longer = Cells(pairs.value), Cells(triples.value), Counter(), Tally(), Tally()
        for batch in batches:
            for block, words, joined, lang, names in language_blocks(batch):
                for k, n in enumerate(np.bincount(lang, minlength=len(names)).tolist()):
                    totals[names[k]] += n
                if not len(words):
                    continue
                one, two, three = cell_keys(words, joined, lang, names)
                named = np.array(names, object)
                keys, first, times = np.unique(one, return_index=True, return_counts=True)
                held = often.hold(keys)
                first, raw = first[held], block.data.tobytes()
                texts = np.array([raw[a:b] for a, b in zip(*(x[first] for x in block.words), strict=True)], object)
                single.add(keys[held], times[held], named[lang[first]], words[first], texts)
                pair = joined & often.hold(two)
                triple = np.zeros(len(pair), bool)
                triple[:-1] = pair[:-1] & pair[1:] & often3.hold(three[:-1])
                begin = np.flatnonzero(pair)
                length, whole = np.full(len(begin), 2), two[begin]
                for k in range(2, LONGEST):
                    more = length == k
                    more[more] = triple[begin[more] + k - 2]
                    length += more
                    whole[more] = mix(whole[more] * STEP + words[begin[more] + k])
                keys, first, times = np.unique(whole, return_index=True, return_counts=True)
                at = begin[first]
                longer.add(keys, times, named[lang[at]], words[np.minimum(at[:, None] + np.arange(LONGEST), len(words) - 1)], length[first])
                if single.full():
                    yield word_rows()
                if longer.full():
                    yield rows(*longer.take())
        if single.held:
            yield word_rows()
        if longer.held:
            yield rows(*longer.take())
        yield rows(np.array(list(totals.values()), np.int64), np.array(list(totals), object), np.zeros((len(totals), LONGEST), np.uint64), np.zeros(len(totals)))

    return docs.mapInArrow(cut, ", ".join(["lang string", *(f"{w} long" for w in WORDS), "word string", "times long"]))


def quicksort_counts(words: np.ndarray, lengths: np.ndarray, times: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(suffix, length, count) of every phrase that begins suffixes with a count of ``least`` or more in all.

    Suffixes are rows of ``words``, of which the first ``lengths`` count.  Pointers to them are parted three ways by the
    word at the current depth; equal ones are parted again one word deeper.
    """
    found, todo = [], [(np.arange(len(words)), 0)]
    while todo:
        at, depth = todo.pop()
        if times[at].sum() < least:
            continue
        word = words[at, depth]
        pivot = word[len(word) // 2]
        equal = at[word == pivot]
        todo += [(at[word < pivot], depth), (at[word > pivot], depth)]
        count = int(times[equal].sum())
        if count >= least:
            found.append((int(equal[0]), depth + 1, count))
            if depth + 1 < words.shape[1]:
                todo.append((equal[lengths[equal] > depth + 1], depth + 1))
    return found


def long_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """(lang, words, f) of the frequent phrases of three words or more."""
    schema = "lang string, words array<long>, f long"

    @frees_memory
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            columns = [table.column(w).combine_chunks() for w in WORDS]
            lengths = sum(x.is_valid().to_numpy(zero_copy_only=False).astype(np.int64) for x in columns)
            langs = table.column("lang").combine_chunks().dictionary_encode()
            # The language is sorted like a word before the first.
            words = np.stack([langs.indices.to_numpy(), *(x.fill_null(0).to_numpy() for x in columns)], axis=1)
            phrases = [x for x in quicksort_counts(words, lengths + 1, table.column("times").to_numpy(), least) if x[1] > 3]
            return pa.record_batch([
                langs.dictionary.take(pa.array([langs.indices[i].as_py() for i, _, _ in phrases], pa.int32())),
                pa.array([words[i, 1:n].tolist() for i, n, _ in phrases], pa.list_(pa.int64())), pa.array([f for _, _, f in phrases], pa.int64()),
            ], ["lang", "words", "f"])

        held, size = [], 0
        for batch in batches:
            if size >= SORTED_ROWS:
                # Suffixes with equal leading words lie together; the last such group may go on.
                table = pa.Table.from_batches(held)
                route = table.column("route").to_numpy()
                end = int(np.flatnonzero(route != route[-1])[-1]) + 1 if route[0] != route[-1] else 0
                if end:
                    yield found(table.slice(0, end))
                    held, size = table.slice(end).to_batches(), len(table) - end
            held.append(batch)
            size += batch.num_rows
        if held:
            yield found(pa.Table.from_batches(held))

    dealt = suffixes.where("w2 is not null").withColumn("route", F.xxhash64("lang", "w0", "w1", "w2"))
    return dealt.repartition("route").sortWithinPartitions("route").mapInArrow(sort, schema)


def part(start: Column | int, length: Column | int) -> Column:
    return F.slice("words", start, length)


def collocations(docs: DataFrame, least: int = LEAST, most: int = MOST_LISTED) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank (from 1), phrase, a, l, r, n, score.

    A phrase of two to five words occurs ``a`` times, ``least`` or more.  Cut in two, its parts occur l and r times, and
    its score is 1000 * a * n / (l * r), rounded down, for the cut that gives the lowest; n counts the language's words.
    A phrase that always occurs within the same longer one is left out.  Null languages count as ``und``, null and empty
    texts have no words, repeated rows count each.  An empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_cells = LEAST_CELLS
    while n_cells < min(MOST_CELLS, size // BYTES_PER_CELL):
        n_cells *= 2
    frequent = frequent_cells(docs, n_cells, min(least, 127))
    rows = written(suffixes(docs, frequent, frequent_cells(docs, n_cells, min(least, 127), frequent)), "suffixes")
    totals = rows.where("w0 is null").groupBy("lang").agg(F.sum("times").alias("n"))
    words = rows.where("word is not null").groupBy("lang", F.array("w0").alias("words")).agg(F.sum("times").alias("f"), F.first("word").alias("word"))
    words = written(words.where(F.col("f") >= least), "frequent-words")
    longer = written(rows.where("w1 is not null").groupBy("lang", *WORDS).agg(F.sum("times").alias("times")), "distinct-suffixes")
    pairs = longer.groupBy("lang", F.array("w0", "w1").alias("words")).agg(F.sum("times").alias("f")).where(F.col("f") >= least)
    phrases = written(pairs.unionByName(long_phrases(longer, least)), "phrases")

    counts = words.select("lang", "words", "f").unionByName(phrases)
    cuts = phrases.join(F.broadcast(totals), "lang").select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": part(1, F.col("k")), "rest": part(F.col("k") + 1, F.size("words") - F.col("k"))})
    cuts = cuts.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(1000 * f as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "n", F.col("f").alias("a"))).alias("best"))
    around = phrases.where(F.size("words") > 2).select("lang", F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words") - 1))).alias("words"), "f")
    around = around.groupBy("lang", "words").agg(F.max("f").alias("around"))
    scored = scored.join(around, ["lang", "words"], "left").where("around is null or around < best.a")

    spelled = scored.select("lang", "words", "best", F.posexplode("words").alias("place", "hash")).join(
        words.select("lang", F.col("words")[0].alias("hash"), "word"), ["lang", "hash"])
    spelled = spelled.groupBy("lang", "words").agg(F.first("best").alias("best"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    spelled = spelled.select("lang", F.array_join("spelled.word", " ").alias("phrase"), "best.*", F.pmod(F.xxhash64("words"), F.lit(PARTS)).alias("part"))
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    top = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return top.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language, over the whole table."""
    return collocations(read_table(spark, tables_dir, "documents"))
