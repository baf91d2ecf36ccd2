"""Quality rules whose cutoffs come with a guarantee.

Fixed rules reject texts that are too short or repeat themselves.  Further rules
compare a rate (symbols, repeated lines, capitals ...) with a cutoff for the
document's language.  Together they reject at most ``RISK`` of a language's good documents:
each rule gets an equal share of that, and a cutoff is allowed only if the labelled good
documents prove, by an exact binomial bound, that it keeps to its share.  Cutoffs are tried from the loosest on and the first failure ends the search, and the
confidence is divided among all languages and rules tested.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from playmart.llm.words import Block, blocks, seen_before
from playmart.session import written
from playmart.tables import read_table

RISK = 0.02
DOUBT = 0.05
BINS = 200
#: Rejected bad documents that make up for one rejected good one, among the allowed cutoffs.
GOOD_WORTH = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]
RATES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations": "n_marks / greatest(n_words, 1)",
}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def counts(block: Block) -> np.ndarray:
    """One row of ``COUNTS`` per text."""
    data, size = block.data, block.size
    starts, ends = block.lines
    with_word = np.searchsorted(block.words[0], starts) < np.searchsorted(block.words[0], ends)
    line_doc = block.line_doc[with_word]
    again = seen_before(line_doc, block.hashes(starts[with_word], ends[with_word]))[0] > 0
    first, runs = block.windows(5)
    repeated = first[seen_before(block.word_doc[first], runs)[1] > 1]
    edges = np.zeros(len(block.word_doc) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + 5, -1)
    covered = np.cumsum(edges)[:-1] > 0
    return np.column_stack([
        block.n_words,
        block.per_doc(~block.blank & ((data & 0xC0) != 0x80)),
        block.per_doc(SYMBOLS[data]),
        np.bincount(line_doc[again], minlength=size),
        np.bincount(block.word_doc[covered], minlength=size),
        block.per_doc((data >= 65) & (data <= 90)),
        block.per_doc(data == 33),
        np.bincount(line_doc, minlength=size),
    ]).astype(np.int64)


@F.arrow_udf(ArrayType(LongType()))
def text_counts(texts: pa.Array) -> pa.Array:
    rows = [counts(block) for _, block in blocks(texts)]
    values = np.concatenate(rows).ravel() if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(COUNTS), dtype=np.int32), pa.array(values))


def at_most(k: int, n: int, p: float) -> float:
    """The exact binomial probability of at most k successes in n trials, summed from the k-th term down."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(total, 1.0)


def best_cutoff(good: np.ndarray, bad: np.ndarray, doubt: float) -> int | None:
    """The bin above which a rule rejects, from counts of good and bad documents by bin; none if no cutoff is allowed and useful."""
    n, best, worth = int(good.sum()), None, 0
    for cut in range(BINS - 1, -1, -1):
        lost = int(good[cut + 1 :].sum())
        if not n or at_most(lost, n, RISK / len(RATES)) > doubt:
            break
        if (gain := bad[cut + 1 :].sum() - GOOD_WORTH * lost) > worth:
            best, worth = cut, gain
    return best


def rate_bin(rate: str):
    """Square roots give small rates finer bins."""
    return F.least(F.lit(BINS), F.floor(F.sqrt(F.expr(rate)) * BINS)).cast("int")


def cutoffs(counted: DataFrame, labels: DataFrame) -> dict[tuple[str | None, str], int]:
    """Cutoffs by language and rule, from histograms of all labelled documents that pass the fixed rules."""
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    rates = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), rate_bin(rate).alias("bin")) for name, rate in RATES.items()]))
    labelled = counted.where("not base_failed").join(marks, "doc_id").select("lang", "good", rates.alias("rate"))
    histograms = defaultdict(lambda: np.zeros((2, BINS + 1), np.int64))
    for r in labelled.groupBy("lang", "rate.rule", "good", "rate.bin").count().collect():
        histograms[r.lang, r.rule][int(r.good), r.bin] += r["count"]
    found = {key: best_cutoff(h[1], h[0], DOUBT / len(histograms)) for key, h in histograms.items()}
    return {key: cut for key, cut in found.items() if cut is not None}


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, the ``COUNTS``, base_failed and kept.

    A null text counts as empty, and a null language is one of its own.  Where too few documents are labelled to prove
    any cutoff, only the fixed rules reject.  An empty table gives no rows.
    """
    counted = docs.select("doc_id", "lang", text_counts("text").alias("counts"))
    counted = counted.select("doc_id", "lang", *[F.col("counts")[i].alias(name) for i, name in enumerate(COUNTS)])
    counted = written(counted.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")), "text-counts")
    rejected = F.col("base_failed")
    for (lang, rule), cut in sorted(cutoffs(counted, labels).items(), key=str):
        rejected = rejected | (F.col("lang").eqNullSafe(F.lit(lang)) & (rate_bin(RATES[rule]) > cut))
    return counted.select("doc_id", *COUNTS, "base_failed", (~rejected).alias("kept"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, over the whole table."""
    return apply_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
