"""Near-duplicate documents by weighted minwise hashing with darts.

A text is a weighted set: its runs of five words, each weighted by how often it
occurs (a text of one to four words is one run of all its words).  Every unit of
weight is a region into which the same darts fall in every text that holds it.
A dart has an arrival time and hits one of ``DARTS`` coordinates; a text keeps the
earliest dart of each coordinate.  Darts are thrown only until all coordinates are
hit, so long texts need no more darts than short ones.  Two texts agree in a
coordinate with a probability equal to their weighted Jaccard similarity.

Signatures are cut into bands.  Texts that agree in a band are linked to its most
central text, never all to all; each link is then checked against the exact similarity,
and linked texts form a class.

Where a band still holds several classes, as in a family of texts that share a template,
its texts are compared by a prefix filter that misses no pair.  Two texts that are alike
enough share one of their rarest runs of words, and how many of these must be looked at
depends on both lengths; so a template that alone does not make texts alike is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import bound_batches, frees_memory
from playmart.llm.bloom import key_bits, may_hold
from playmart.llm.linking import central_pairs, components, mixed_members
from playmart.llm.words import STEP, Block, blocks, mix, seen_before
from playmart.session import written
from playmart.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_DARTS = 44, 8
DARTS = BANDS * BAND_DARTS
#: Sizes of weighted sets, each level up to 2% above the one before.
LEVELS = np.unique(np.ceil(1.02 ** np.arange(1600)).astype(np.int64))
#: Runs of words are counted by the first bits of their hash to tell rare ones.
COUNTED_BITS = 22


def weight_units(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of each unit of weight: the n-th occurrence of a run of words in a text."""
    first, runs = block.windows(SHINGLE_WORDS, short=True)
    doc = block.word_doc[first]
    return doc, mix(runs + seen_before(doc, runs)[0].astype(np.uint64) * STEP)


def earliest_darts(doc: np.ndarray, units: np.ndarray, n_docs: int) -> np.ndarray:
    """For each text and coordinate its earliest dart, as arrival time (high half) and the dart's hash (low half)."""
    never = np.iinfo(np.uint64).max
    sizes = np.bincount(doc, minlength=n_docs)
    best = np.full(n_docs * DARTS, never)
    until = DARTS * (np.log(DARTS) + 4) / np.maximum(sizes, 1)
    todo = sizes > 0
    while todo.any():
        at = np.flatnonzero(todo[doc])
        time, throw = np.zeros(len(at)), 0
        while len(at):
            throw += 1
            dart = mix(units[at] + np.uint64(throw * int(STEP) % 2**64))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = time <= until[doc[at]]
            at, time, dart = at[near], time[near], mix(dart[near] + STEP)
            packed = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart >> np.uint64(32))
            np.minimum.at(best, doc[at] * DARTS + (dart % np.uint64(DARTS)).astype(np.int64), packed)
        todo &= (best.reshape(n_docs, DARTS) == never).any(axis=1)
        until[todo] *= 2
    return best.reshape(n_docs, DARTS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    parts = signatures.reshape(len(signatures), BANDS, BAND_DARTS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_DARTS):
        keys = mix(keys * STEP + parts[:, :, k])
    return keys.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: ``shingles`` (a hash of the whole weighted set, null without words), its sorted units and band keys."""
    schema = "doc_id long, text_key long, shingles long, units binary, bands array<long>"

    @frees_memory
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, block in blocks(batch.column("text")):
                doc, units = weight_units(block)
                bands = band_keys(earliest_darts(doc, units, block.size))
                order = np.lexsort((units, doc))
                cuts = np.searchsorted(doc[order], np.arange(1, block.size))
                small = np.split((units[order] >> np.uint64(32)).astype(np.uint32), cuts)
                sums = np.zeros(block.size, np.uint64)
                np.add.at(sums, doc, mix(units))
                empty = block.n_words == 0
                yield pa.record_batch([
                    batch.column("doc_id")[begin : begin + block.size],
                    batch.column("text_key")[begin : begin + block.size],
                    pa.array(mix(sums).view(np.int64), mask=empty),
                    pa.array([x.tobytes() for x in small], pa.binary()),
                    pa.array([None if e else b for e, b in zip(empty, bands, strict=True)], pa.list_(pa.int64())),
                ], ["doc_id", "text_key", "shingles", "units", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(sketch, schema)


def units_of(sketched: DataFrame, nodes: DataFrame) -> DataFrame:
    """(shingles, units) of at least the weighted sets in ``nodes``, each once."""
    bits = key_bits(nodes.select(F.col("shingles").alias("key")), nodes.count())
    units = sketched.select("shingles", "units").where("shingles is not null")
    return units.where(may_hold(units.sparkSession, bits, F.col("shingles"))).dropDuplicates(["shingles"])


def similar_links(sketched: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) of weighted sets whose weighted Jaccard similarity reaches ``SIMILARITY``."""
    units = units_of(sketched, pairs.select(F.explode(F.array("a", "b")).alias("shingles")).distinct())
    both = pairs.join(units.toDF("a", "units_a"), "a").join(units.toDF("b", "units_b"), "b")

    @frees_memory
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("units_a"), batch.column("units_b"), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
                if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
                    near.append(False)
                    continue
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                common = np.count_nonzero(merged[1:] == merged[:-1])
                near.append(common >= SIMILARITY * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.select("a", "b", "units_a", "units_b").mapInArrow(check, "a long, b long")


def band_members(sketched: DataFrame) -> DataFrame:
    """(key, node): the bands and the weighted sets that have them."""
    return sketched.where("shingles is not null").select(F.explode("bands").alias("key"), F.col("shingles").alias("node")).distinct()


def prefix_lengths(size: int) -> list[tuple[int, int]]:
    """For each level of sizes that similar sets can have: how many of the rarest units hold one in common with any such set."""
    least, most = int(np.ceil(SIMILARITY * size - 1e-6)), int(size / SIMILARITY + 1e-6)
    first, last = np.searchsorted(LEVELS, [least, most], side="right") - 1
    share = SIMILARITY / (1 + SIMILARITY)
    return [(k, size + 1 - int(np.ceil(share * (size + max(least, int(LEVELS[k]))) - 1e-6))) for k in range(first, last + 1)]


def prefix_pairs(sketched: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``nodes`` with different roots, among them all whose similarity reaches ``SIMILARITY``."""
    units = written(units_of(sketched, nodes).join(nodes, "shingles"), "near-unsettled")

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            at, n = np.unique(held >> np.uint32(32 - COUNTED_BITS), return_counts=True)
            total[at] += n
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["place", "n"])

    counts = units.select("units").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(1 << COUNTED_BITS, np.int64)
    often[counts.column("place").to_numpy()] = counts.column("n").to_numpy()
    shared = units.sparkSession.sparkContext.broadcast(often)

    @frees_memory
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filed(keys: list[np.ndarray], sides: list[int], batch: pa.RecordBatch, end: int) -> pa.RecordBatch:
            rows = pa.array(np.repeat(np.arange(end - len(keys), end), [len(x) for x in keys]))
            return pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), batch.column("shingles").take(rows), batch.column("root").take(rows), pa.array(np.concatenate(sides))],
                                   ["key", "shingles", "root", "side"])

        for batch in batches:
            held, sides, size = [], [], 0
            for row, value in enumerate(batch.column("units")):
                x = np.frombuffer(value.as_py(), np.uint32)
                x = x[np.lexsort((x, shared.value[x >> np.uint32(32 - COUNTED_BITS)]))].astype(np.uint64)
                own = int(np.searchsorted(LEVELS, len(x), side="right")) - 1
                held.append(np.concatenate([mix(x[:n] << np.uint64(32) | np.uint64(min(own, k) << 16 | max(own, k))) for k, n in prefix_lengths(len(x))]))
                sides.append(np.concatenate([np.full(min(n, len(x)), np.sign(k - own)) for k, n in prefix_lengths(len(x))]))
                size += len(held[-1])
                if size > 200_000:
                    yield filed(held, sides, batch, row + 1)
                    held, sides, size = [], [], 0
            if held:
                yield filed(held, sides, batch, batch.num_rows)

    prefixes = written(units.select("shingles", "root", "units").mapInArrow(file, "key long, shingles long, root long, side long"), "near-prefixes", spent=(shared,))
    mixed = prefixes.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("key")
    filed = prefixes.join(mixed, "key", "left_semi")
    # A key stands for two levels of sizes; sets of one level meet those of the other.
    left, right = filed.toDF("key", "a", "root_a", "side"), filed.select("key", F.col("shingles").alias("b"), F.col("root").alias("root_b"), (-F.col("side")).alias("side"))
    pairs = left.join(right, ["key", "side"]).where("a < b and root_a <> root_b").select("a", "b").distinct()
    return written(pairs, "near-pairs", spent=(units, prefixes))


def near_classes(sketched: DataFrame) -> DataFrame:
    """(node, root) for every weighted set that has near copies: those of one class share a root."""
    members = written(band_members(sketched), "near-bands")
    links = written(similar_links(sketched, written(central_pairs(members), "near-pairs")), "near-links")
    roots = components(links)
    rest = written(mixed_members(members, roots).withColumnRenamed("node", "shingles"), "near-unsettled")
    if rest.isEmpty():
        return roots
    return components(links.unionByName(similar_links(sketched, prefix_pairs(sketched, rest))))


def near_groups(docs: DataFrame) -> DataFrame:
    """One row per document: the class of near copies it belongs to.

    Columns: doc_id, class_id (the smallest doc_id of the class), class_size, kept (one row of each class), and
    text_key, a hash of the text.  Texts without words, null ones included, are classes of their own.  Repeated
    rows are members of one class.  An empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    sketched = written(sketches(docs), "near-sketches")
    roots = near_classes(sketched)
    rows = sketched.select("doc_id", "text_key", "shingles", F.monotonically_increasing_id().alias("row"))
    rows = rows.join(roots, rows["shingles"] == roots["node"], "left").withColumn("class", F.coalesce("root", "shingles"))
    rows = written(rows.select("doc_id", "text_key", "row", "class"), "near-classes")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    classes = rows.where("class is not null").groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("class_size"))
    grouped = rows.join(classes, "class").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_key")
    alone = rows.where("class is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"), "text_key")
    return grouped.unionByName(alone)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, all columns kept.

    Only documents that a Bloom filter takes for members of a class are shuffled with their texts.
    """
    members = near_groups(docs).where("class_size > 1").groupBy(F.col("doc_id").alias("member"), F.col("text_key").alias("member_key"))
    members = written(members.agg(F.max("kept").alias("stays")), "near-members")
    bits = key_bits(members.select(F.col("member_key").alias("key")), members.count())
    rows = docs.select(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    rows = rows.withColumn("shuffled", may_hold(docs.sparkSession, bits, F.col("key")))
    found = rows.where("shuffled").join(members, F.col("id").eqNullSafe(F.col("member")) & (F.col("key") == F.col("member_key")), "left")
    firsts = found.where("stays").groupBy("id", "key").agg(F.first("document").alias("document"))
    alone = rows.where("not shuffled").select("document.*").unionByName(found.where("stays is null").select("document.*"))
    return alone.unionByName(firsts.select("document.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_groups(read_table(spark, tables_dir, "documents"))
