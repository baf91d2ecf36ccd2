"""A quality classifier on document statistics.

Each text is described by a few statistics of its bytes, words and lines.  Random
Fourier features turn them into an approximation of a Gaussian kernel; a ridge
regression on the labelled documents is solved from normal equations that tasks sum
up over their rows.  Isotonic regression on labelled rows kept out of that fit then
turns raw scores into probabilities.  All that reaches the driver has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from playmart.llm.bloom import key_bits, may_hold
from playmart.llm.words import Block, blocks, seen_before
from playmart.session import written
from playmart.tables import read_table

FEATURES = 192
RIDGE = 0.02
ACCEPT = 0.3
FOLDS = 5
SCORE_BINS = 400
STATISTICS = 15


def byte_class(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


UPPER, LOWER, DIGITS = byte_class(bytes(range(65, 91))), byte_class(bytes(range(97, 123))), byte_class(bytes(range(48, 58)))
SYMBOLS, SENTENCE, HIGH = byte_class(b"#*$%&|<>{}=~^_\\/@+"), byte_class(b".,;:!?"), byte_class(bytes(range(128, 256)))


def statistics(block: Block) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text; all are defined for empty texts too."""
    def share(part, whole):
        return part / np.maximum(whole, 1)

    def count(doc, flags):
        return np.bincount(doc[flags], minlength=block.size)

    size, n_words, data = block.lengths, block.n_words, block.data
    upper, lower = block.per_doc(UPPER[data]), block.per_doc(LOWER[data])
    words, doc = block.word_hash, block.word_doc
    lines = block.hashes(*block.lines)
    after_same = np.concatenate([[False], (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])]) if len(words) else np.zeros(0, bool)
    first, runs = block.windows(5)
    run_doc = doc[first]
    n_lines = np.bincount(block.line_doc, minlength=block.size)
    return np.column_stack([
        np.log1p(size),
        np.log1p(n_words),
        share(size, n_words + 1) / 10,
        share(upper, upper + lower),
        share(block.per_doc(DIGITS[data]), size),
        np.sqrt(share(block.per_doc(SYMBOLS[data]), size)),
        np.sqrt(share(block.per_doc(data == 33), size)),
        np.sqrt(share(block.per_doc(SENTENCE[data]), n_words)),
        share(block.per_doc(HIGH[data]), size),
        np.sqrt(share(n_lines, n_words + 1)),
        share(count(block.line_doc, seen_before(block.line_doc, lines)[0] > 0), n_lines),
        share(count(doc, seen_before(doc, words)[0] > 0), n_words),
        share(count(doc, after_same), n_words),
        share(count(run_doc, seen_before(run_doc, runs)[0] > 0), n_words),
        np.log1p(share(size, n_lines)),
    ]).astype(np.float32)


@F.arrow_udf(ArrayType(FloatType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    rows = [statistics(block) for _, block in blocks(texts)]
    values = np.concatenate(rows).ravel() if rows else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, STATISTICS, dtype=np.int32), pa.array(values))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS).astype(np.float64)


@dataclass
class Model:
    """Everything that scoring needs: scaling, random projections, ridge weights and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        pick = np.random.RandomState(7)
        projection = pick.normal(size=(STATISTICS, FEATURES - 1)) / np.sqrt(STATISTICS)
        waves = np.cos((x - self.mean) / self.spread @ projection + pick.uniform(0, 2 * np.pi, FEATURES - 1))
        return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.curve), 0, 1)


def normal_equations(rows: DataFrame, model: Model) -> np.ndarray:
    """Sum of outer products of (features, label); tasks sum over their rows, and the sums are added by matrix row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 1))
        for batch in batches:
            z = np.column_stack([model.features(matrix(batch.column("statistics"))), batch.column("label").to_numpy()])
            total += z.T @ z
        yield pa.record_batch([pa.array(range(FEATURES + 1), pa.int64()), pa.array(x.tobytes() for x in total)], ["row", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column("row").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                held[row] = held.get(row, 0) + np.frombuffer(sums)
        if held:
            yield pa.record_batch([pa.array(held, pa.int64()), pa.array(x.tobytes() for x in held.values())], ["row", "sums"])

    schema = "row long, sums binary"
    added = rows.select("statistics", "label").mapInArrow(partial, schema).repartition(4, "row").mapInArrow(add, schema)
    out = np.zeros((FEATURES + 1, FEATURES + 1))
    for found in added.collect():
        out[found.row] = np.frombuffer(bytes(found.sums))
    return out


def isotonic(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve nearest to the labels: neighbours that fall are pooled until none do."""
    pools: list[list[float]] = []
    for s, y, w in zip(score, label, weight, strict=True):
        pools.append([s * w, y * w, w])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    s, y, w = np.array(pools).T
    # Smoothed alike everywhere, so that the curve still rises.
    return s / w, (y / w * w.sum() + 0.5) / (w.sum() + 1)


def fold(doc_id: Column) -> Column:
    """A fifth of the documents each, by id; fold 0 is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % FOLDS


def fit(described: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled rows of all folds but the first; a document labelled twice counts with its mean label.

    Folds 2 to 4 fit the regression, fold 1 the calibration.  Without labelled rows every text scores 1, so that
    nothing is rejected for want of evidence.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    rows = written(described.join(marks, "doc_id").where(fold(F.col("doc_id")) != 0), "quality-training")
    each = [F.struct(F.avg(x), F.stddev_pop(x)) for x in (F.col("statistics")[i].cast("double") for i in range(STATISTICS))]
    moments = rows.agg(*each).first()
    if moments[0][0] is None:
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES), (np.array([0.0]), np.array([1.0])))
    model = Model(np.array([m[0] for m in moments]), np.array([max(m[1], 1e-3) for m in moments]))
    sums = normal_equations(rows.where(fold(F.col("doc_id")) > 1), model)
    n = max(sums[-2, -2], 1)
    penalty = np.diag([RIDGE * n / FEATURES] * (FEATURES - 1) + [1e-9])
    model.weights = np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1])

    @F.arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(model.raw(matrix(x)))

    scored = rows.where(fold(F.col("doc_id")) == 1).select(raw("statistics").alias("score"), "label")
    bins = scored.groupBy(F.floor(F.greatest(F.lit(-1), F.least(F.lit(2), "score")) * (SCORE_BINS / 3)).alias("bin"))
    points = sorted(bins.agg(F.avg("score"), F.avg("label"), F.count("*").cast("double")).collect())
    model.curve = isotonic(*np.array([p[1:] for p in points]).T) if points else (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score_column(model: Model, described: Column) -> Column:
    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model.score(matrix(x)))

    return score(described)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out (never learned from), score (0 to 1) and predicted (1: good).

    Null and empty texts get the score of a text without words.  An empty table gives no rows.
    """
    described = written(docs.select("doc_id", text_statistics("text").alias("statistics")), "text-statistics")
    scored = described.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score_column(fit(described, labels), F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects.

    A Bloom filter of the labelled ids picks the texts to learn from, so that only their statistics are shuffled.
    """
    labelled = key_bits(labels.select(F.xxhash64(F.col("doc_id").cast("string")).alias("key")), labels.count())
    marked = docs.where(may_hold(docs.sparkSession, labelled, F.xxhash64(docs["doc_id"].cast("string"))))
    model = fit(marked.select("doc_id", text_statistics("text").alias("statistics")), labels)
    return docs.where(score_column(model, text_statistics(docs["text"])) >= ACCEPT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
