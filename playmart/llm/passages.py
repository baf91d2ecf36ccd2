"""Removing passages of text that occur elsewhere, byte by byte, with suffix arrays.

A byte goes if it lies in a string of ``PASSAGE`` bytes that also starts somewhere
else in the corpus.  Such a string cannot be found by sorting all suffixes in one
place, so suffixes are dealt out first: each string of that length is filed under the
smallest hash of the ``SEED``-byte strings within it, and equal strings meet under the
same seed.  Only seeds that occur twice matter (a Bloom filter tells), and neighbouring
strings under one seed travel as one fragment.

A task sorts the suffixes of its fragments and looks, in suffix order, for previous and
next smaller and larger positions that share ``PASSAGE`` bytes: an earlier or later copy.
Seeds with very many fragments are split over tasks; the strings that stay unmatched
there are then compared across tasks by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.bloom import key_bits, look_up, may_hold, packed_bits
from playmart.llm.words import Block, blocks
from playmart.session import written
from playmart.tables import read_table

PASSAGE = 400
SEED = 128
SEEDS_INSIDE = PASSAGE - SEED + 1
POSITION_BITS = np.uint64(28)
CROWDED, PARTS = 3000, 64
SORTED_BYTES = 1 << 19
#: Hashing every position takes many times a text's size, so blocks are small.
HASHED_BYTES = 1 << 18


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima to both sides of every width-th place."""
    padded = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)]).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def fragments(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, first and last start of each run of ``PASSAGE``-byte strings filed under one seed."""
    if len(block.data) < PASSAGE + 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(block.data) - SEED)
    seeds = block.hashes(at, at + SEED)
    packed = (seeds >> POSITION_BITS << POSITION_BITS) | at.astype(np.uint64)
    chosen = (sliding_min(packed, SEEDS_INSIDE) & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)
    inside = np.zeros(len(block.data) + 1, np.int32)
    whole = block.lengths >= PASSAGE
    inside[block.begins[whole]] += 1
    inside[(block.begins + block.lengths - PASSAGE + 1)[whole]] -= 1
    starts = np.flatnonzero(np.cumsum(inside)[: len(chosen)])
    new = np.diff(chosen[starts], prepend=-1) != 0
    new[1:] |= np.diff(starts) > 1
    first = np.flatnonzero(new)
    return seeds[chosen[starts[first]]].view(np.int64), starts[first], starts[np.append(first[1:], len(starts)) - 1] if len(starts) else first


def copied_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the suffixes at ``starts`` share ``PASSAGE`` bytes with another one of them.

    Ranks by the first 8 bytes are doubled to 16, 32 ... 256 and then joined to ``PASSAGE`` bytes.  In suffix order, a
    suffix has a copy if an earlier or a later position lies beside it among those of equal rank.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(PASSAGE, np.uint8)]).astype(np.uint64)
    rank = np.zeros(n, np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | padded[k : n + k]
    depth = 8
    rank = np.unique(rank, return_inverse=True)[1]
    while depth < PASSAGE:
        step = min(depth, PASSAGE - depth)
        ahead = np.concatenate([rank[step:], np.zeros(step, rank.dtype)])
        rank = np.unique(rank * (n + 1) + ahead, return_inverse=True)[1]
        depth += step
    order = np.argsort(rank[starts], kind="stable")
    same = np.diff(rank[starts][order]) == 0
    copied = np.zeros(len(starts), bool)
    copied[order[1:]] |= same
    copied[order[:-1]] |= same
    return copied


def distinct_texts(docs: DataFrame, repeated) -> DataFrame:
    """(text_key, text), each text once; only texts that may repeat are shuffled."""
    rows = docs.where(F.octet_length("text") >= PASSAGE).select("text_key", "text").withColumn("again", may_hold(docs.sparkSession, repeated, F.col("text_key")))
    return rows.where("not again").select("text_key", "text").unionByName(rows.where("again").select("text_key", "text").dropDuplicates(["text_key"]))


def copied_passages(texts: DataFrame) -> DataFrame:
    """(text_key, start, end) of byte ranges that occur elsewhere in ``texts``; ranges may overlap."""
    spark = texts.sparkSession

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch.column("text"), HASHED_BYTES):
                yield pa.record_batch([pa.array(fragments(block)[0])], ["key"])

    counts = written(texts.select("text").mapInArrow(seeds, "key long").groupBy("key").count().where("count > 1"), "passage-seeds")
    many = counts.where(F.col("count") > CROWDED)
    repeated = spark.sparkContext.broadcast(packed_bits(key_bits(counts.select("key"), counts.count())))
    crowded = spark.sparkContext.broadcast(packed_bits(key_bits(many.select("key"), many.count())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, block in blocks(batch.column("text"), HASHED_BYTES):
                key, first, last = fragments(block)
                again = look_up(repeated.value, key)
                key, first, last = key[again], first[again], last[again]
                split = look_up(crowded.value, key)
                doc = np.searchsorted(block.begins, first, side="right") - 1
                raw = block.data.tobytes()
                for part in range(0, len(key), 2000):
                    x = slice(part, part + 2000)
                    yield pa.record_batch([
                        pa.array(key[x]), batch.column("text_key").take(pa.array(begin + doc[x])), pa.array(first[x] - block.begins[doc[x]]),
                        pa.array([raw[a : b + PASSAGE] for a, b in zip(first[x], last[x], strict=True)], pa.binary()), pa.array(split[x]),
                    ], ["key", "text_key", "start", "bytes", "split"])

    pieces = texts.select("text_key", "text").mapInArrow(cut, "key long, text_key long, start long, bytes binary, split boolean")
    pieces = pieces.withColumn("part", F.when(F.col("split"), F.pmod("text_key", F.lit(PARTS))).otherwise(0))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges found in this task (no hash), and each unmatched or first matched string of split seeds (with hash)."""
        def found(rows: list[tuple]) -> pa.RecordBatch:
            keys, begins, splits, parts = zip(*rows, strict=True)
            lengths = np.array([len(x) for x in parts])
            offsets = np.cumsum(lengths) - lengths
            block = Block([b"".join(parts)])
            windows = lengths - PASSAGE + 1
            owner = np.repeat(np.arange(len(rows)), windows)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = offsets[owner] + inner
            hashes = block.hashes(starts, starts + PASSAGE).view(np.int64)
            # Equal fragments are copies of each other; one of them is sorted with the rest.  A fragment in which no
            # string's hash occurs twice has no copies and need not be sorted.
            copies: dict[bytes, list[int]] = {}
            for i, part in enumerate(parts):
                copies.setdefault(part, []).append(i)
            single, copied_whole = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
            for same in copies.values():
                single[same[0]] = True
                copied_whole[same] = len(same) > 1
            often = np.unique(hashes[single[owner]], return_inverse=True, return_counts=True)
            maybe = np.zeros(len(rows), bool)
            maybe[owner[single[owner]][often[2][often[1]] > 1]] = True
            copied = copied_whole[owner]
            if maybe.any():
                chosen = np.flatnonzero(maybe)
                moved = np.zeros(len(rows), np.int64)
                moved[chosen] = np.cumsum(lengths[chosen]) - lengths[chosen]
                at = np.flatnonzero(maybe[owner])
                data = np.frombuffer(b"".join(parts[i] for i in chosen), np.uint8)
                copied[at] |= copied_starts(data, moved[owner[at]] + inner[at])
            at = np.flatnonzero(copied)
            edge = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(owner[at], prepend=-1) != 0))
            a, b = at[edge], at[np.append(edge[1:], len(at)) - 1] if len(at) else at
            keys, begins = np.array(keys), np.array(begins)
            loose = np.flatnonzero(np.array(splits)[owner])
            loose = loose[np.unique(hashes[loose], return_index=True)[1]]
            own = np.concatenate([owner[a], owner[loose]])
            start = begins[own] + np.concatenate([inner[a], inner[loose]])
            length = np.concatenate([inner[b] - inner[a], np.zeros(len(loose), np.int64)]) + PASSAGE
            mask = np.arange(len(own)) < len(a)
            return pa.record_batch([pa.array(keys[own]), pa.array(start), pa.array(start + length), pa.array(np.concatenate([np.zeros(len(a), np.int64), hashes[loose]]), mask=mask)],
                                   ["text_key", "start", "end", "hash"])

        held, size, last = [], 0, None
        for batch in batches:
            for key, text_key, start, split, data in zip(*(batch.column(c).to_pylist() for c in ("key", "text_key", "start", "split", "bytes")), strict=True):
                if size >= SORTED_BYTES and (key != last or split):
                    yield found(held)
                    held, size = [], 0
                held.append((text_key, start, split, data))
                size += len(data)
                last = key
        if held:
            yield found(held)

    dealt = pieces.repartition("key", "part").sortWithinPartitions("key", "part")
    ranges = written(dealt.mapInArrow(match, "text_key long, start long, end long, hash long"), "copied-passages")
    across = ranges.where("hash is not null")
    again = across.groupBy("hash").count().where("count > 1").select("hash")
    return ranges.where("hash is null").select("text_key", "start", "end").unionByName(across.join(again, "hash", "left_semi").select("text_key", "start", "end"))


def keep_rest(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside all ranges, and the maximal removed runs."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    edges = [0, *(x for run in runs for x in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), runs


def remove_copied_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes).

    All copies of a passage go, judged on the texts as they are given.  A null text counts as empty; texts shorter than
    ``PASSAGE`` bytes lose nothing; a longer text that occurs twice loses everything.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    keys = written(rows.where(F.octet_length("text") >= PASSAGE).select(F.col("text_key").alias("key"), F.octet_length("text").alias("size")), "text-keys")
    copies = keys.groupBy("key").agg(F.count("*").alias("n"), F.max("size").cast("long").alias("end")).where("n > 1")
    texts = written(distinct_texts(rows, key_bits(keys.select("key"), keys.count(), times=2)), "distinct-texts")
    passages = copied_passages(texts)
    ranges = passages.unionByName(copies.select(F.col("key").alias("text_key"), F.lit(0).cast("long").alias("start"), "end"))
    ranges = written(ranges.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "text-passages")
    rows = rows.withColumn("changed", may_hold(spark, key_bits(ranges.select(F.col("text_key").alias("key")), ranges.count()), F.col("text_key")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py().encode() for x in batch.column("text")]
            parts = [keep_rest(t, [(r["start"], r["end"]) for r in x or []]) for t, x in zip(texts, batch.column("ranges").to_pylist(), strict=True)]
            sizes = [len(t) for t in texts]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, (k, _) in zip(sizes, parts, strict=True)], pa.int64()),
                pa.array([len(r) for _, r in parts], pa.int64()), pa.array([k for k, _ in parts], pa.binary()),
            ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = rows.where("changed").select("doc_id", "text_key", "text").join(ranges, "text_key", "left").select("doc_id", "text", "ranges")
    none = F.lit(0).cast("long")
    rest = rows.where("not changed").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(rest)


def copied_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of copied passages takes from every document, with a digest of what it leaves."""
    return remove_copied_passages(read_table(spark, tables_dir, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
