"""Language-model scores of documents: word counts and a small causal attention model.

The encoder splits every word into subwords, and a self-attention model reads them all: a
word is the sum of its subwords' vectors.  A word is generated in two steps.  The model
predicts the class of its first subword from the words before it, then the word is drawn
from those of this class, by their counts.
Counts cover all training documents.  The model is trained in numpy by all tasks at once:
each starts from the same weights, learns from windows of its own documents, and the
weights are averaged.

Texts are scored in overlapping windows; each window gives the first half of its
positions only as context, so every token is scored once.  Counts of the most frequent
words are sent to the tasks, at most ``FREQUENT`` of them; all other words are looked up
by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import bound_batches, frees_memory
from playmart.llm.bpe import CACHED_WORDS, WORD_FILE, WordBpe, load_spec
from playmart.llm.words import Block, blocks, ranges, seen_before
from playmart.session import written
from playmart.tables import read_table

CLASSES, WIDTH, CONTEXT = 128, 16, 32
END, OTHER = 0, 1
FREQUENT = 1 << 20
ROUNDS, BATCH, RATE = 2, 64, 0.01
FOLDS, HELD_OUT = 5, 1
#: A token's low bits tell its subword (from 1; an end is 0), the others one more than its class if it begins a word or is an end.
SUBWORD_BITS = 24
SUBWORD = (1 << SUBWORD_BITS) - 1


class Subwords:
    """All subwords of each word, as the encoder splits it; the first one is marked."""

    def __init__(self, encoder: WordBpe):
        self.encoder, self.known = encoder, {}

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of all words in a row, and how many each text has."""
        words, first, number = np.unique(block.word_hash, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words, known = words.tolist(), self.known
        new = [i for i, x in enumerate(words) if x not in known]
        raw = block.data.tobytes()
        for i, start, end in zip(new, *(x[first[new]].tolist() for x in block.words), strict=True):
            # Blanks that only the encoder knows leave nothing of a word; the first subword stands for it.
            known[words[i]] = self.encoder.encode(raw[start:end].decode()) or bytes(4)
        found = [known[x] for x in words]
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        ids = np.frombuffer(b"".join(found), np.uint32) + np.uint32(1)
        begins = np.cumsum(sizes) - sizes
        ids[begins] |= np.uint32(1 << SUBWORD_BITS)
        return ids[ranges(begins[number], sizes[number])], np.bincount(block.word_doc, sizes[number], block.size).astype(np.int64)


def split_texts(docs: DataFrame, encoder: Broadcast) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with A-Z in lower case and each text's subwords."""

    @frees_memory
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(encoder.value)
        for batch in batches:
            texts = pc.ascii_lower(batch.column("text"))
            for begin, block in blocks(texts):
                ids, sizes = subwords(block)
                ends = np.concatenate([[0], np.cumsum(4 * sizes)]).astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), block.size, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                part = batch.slice(begin, block.size)
                yield pa.record_batch([part.column("doc_id"), part.column("held_out"), texts.slice(begin, block.size), ids], ["doc_id", "held_out", "text", "subwords"])

    return docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(split, "doc_id long, held_out boolean, text string, subwords binary")


def split_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, Block, np.ndarray, np.ndarray]]:
    """Blocks of texts with their first row, all their subwords, and where in these each word begins."""
    for begin, block in blocks(batch.column("text")):
        tokens = np.frombuffer(b"".join(batch.column("subwords").slice(begin, block.size).to_pylist()), np.uint32)
        yield begin, block, (tokens & SUBWORD).astype(np.int64), np.flatnonzero(tokens >> SUBWORD_BITS)


def initial_weights(class_counts: np.ndarray, subwords: int = CLASSES) -> dict[str, np.ndarray]:
    """Small random weights; the bias starts at the classes' own frequencies."""
    pick = np.random.RandomState(11)
    shapes = {"tokens": (subwords, WIDTH), "places": (CONTEXT, WIDTH), "ask": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "mix": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}
    weights = {name: (pick.normal(size=shape) * (0.3 if name in ("tokens", "places") else WIDTH**-0.5)).astype(np.float32) for name, shape in shapes.items()}
    weights["out"] *= 0.1
    return weights | {"bias": np.log((class_counts + 0.5) / (class_counts.sum() + 0.5 * CLASSES)).astype(np.float32)}


#: By key and query: what comes later is not seen.
MASK = np.tril(np.full((CONTEXT, CONTEXT), -1e9, np.float32), -1)


def flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def forward(w: dict[str, np.ndarray], x: np.ndarray, start: int = 0) -> tuple[np.ndarray, ...]:
    """Hidden states of a batch of windows of words from place ``start`` on, with what the backward step needs."""
    e = w["tokens"][x] + w["places"][: x.shape[1]]
    last = e[:, start:]
    k, v = ((flat(e) @ w[name]).reshape(e.shape) for name in ("key", "value"))
    q = (flat(last) @ (w["ask"] * np.float32(WIDTH**-0.5))).reshape(last.shape)
    # Keys come before queries, so that sums over keys run along whole rows.
    a = k @ q.transpose(0, 2, 1)
    a += MASK[: x.shape[1], start : x.shape[1]]
    a -= a.max(axis=1, keepdims=True)
    np.exp(a, out=a)
    a /= np.ones((1, x.shape[1]), a.dtype) @ a
    seen = a.transpose(0, 2, 1) @ v
    return last + (flat(seen) @ w["mix"]).reshape(last.shape), e, q, k, v, a, seen


def log_probability(w: dict[str, np.ndarray], hidden: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of the next classes, and the probabilities of all classes (a row for each class)."""
    z = w["out"].T @ flat(hidden).T
    z += w["bias"][:, None]
    z -= z.max(axis=0)
    own = z[y.ravel(), np.arange(y.size)]
    # Smaller ones add nothing to the sum, and the tiniest numbers are slow to multiply.
    np.maximum(z, -30, out=z)
    np.exp(z, out=z)
    total = z.sum(axis=0)
    z /= total
    return (own - np.log(total)).reshape(y.shape), z


def summed(rows: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each key."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    out[keys[order[first]]] = np.add.reduceat(rows[order], first)
    return out


def gradients(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    hidden, e, q, k, v, a, seen = forward(w, x)
    dz = log_probability(w, hidden, y)[1]
    dz[y.ravel(), np.arange(y.size)] -= 1
    share = np.float32(1 / y.size)

    def outer(left, right):
        return flat(left).T @ flat(right)

    def back(right, name):
        return (flat(right) @ w[name].T).reshape(e.shape)

    dh = ((w["out"] @ dz).T * share).reshape(hidden.shape)
    dseen = back(dh, "mix")
    da = v @ dseen.transpose(0, 2, 1)
    da -= (seen * dseen).sum(axis=2)[:, None]
    da *= a
    dq, dk, dv = da.transpose(0, 2, 1) @ k * np.float32(WIDTH**-0.5), da @ q, a @ dseen
    de = dh + back(dq, "ask") + back(dk, "key") + back(dv, "value")
    return {"tokens": summed(flat(de), x.ravel(), len(w["tokens"])), "places": de.sum(axis=0), "ask": outer(e, dq), "key": outer(e, dk), "value": outer(e, dv), "mix": outer(seen, dh), "out": (dz @ flat(hidden)).T * share, "bias": dz.sum(axis=1) * share}


class Trainer:
    """Adam steps on batches of windows; of the subwords, only those in the batch move."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = {name: x.copy() for name, x in weights.items()}
        self.mean = {name: np.zeros_like(x) for name, x in weights.items()}
        self.square = {name: np.zeros_like(x) for name, x in weights.items()}
        self.steps = 0

    def step(self, tokens: np.ndarray) -> None:
        """Learn from windows of words, given as their tokens in a row; the last word of each is only predicted."""
        self.steps += 1
        begins = np.flatnonzero(tokens >> SUBWORD_BITS).reshape(-1, CONTEXT + 1)
        y = (tokens[begins[:, 1:]] >> SUBWORD_BITS).astype(np.int64) - 1
        tokens = np.delete(tokens, begins[:, -1])
        word = np.cumsum(tokens >> SUBWORD_BITS > 0) - 1
        met, subword = np.unique(tokens & SUBWORD, return_inverse=True)
        words = np.add.reduceat(self.w["tokens"][met][subword], np.flatnonzero(np.diff(word, prepend=-1)))
        found = gradients(self.w | {"tokens": words}, np.arange(y.size).reshape(y.shape), y)
        found["tokens"] = summed(found["tokens"][word], subword, len(met))
        for name, g in found.items():
            rows = met if name == "tokens" else slice(None)
            mean = self.mean[name][rows] = 0.9 * self.mean[name][rows] + 0.1 * g
            square = self.square[name][rows] = 0.99 * self.square[name][rows] + 0.01 * g * g
            self.w[name][rows] -= RATE * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)


def sequences(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words (or their classes) of all texts in a row, each text followed by its end, and where each text begins."""
    begins = np.cumsum(sizes + 1) - sizes - 1
    out = np.full(int(sizes.sum()) + len(sizes), END, np.int64)
    out[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)] = words
    return out, begins


def score_classes(w: dict[str, np.ndarray], words: np.ndarray, sizes: np.ndarray, classes: np.ndarray | None = None) -> np.ndarray:
    """Natural log probability of each text's classes and end; what precedes a text is an end.

    ``words`` are rows of the weights' tokens; without ``classes`` each is its own class.
    """
    tokens, begins = sequences(words, sizes)
    targets = tokens if classes is None else sequences(classes, sizes)[0]
    half = CONTEXT // 2
    scores = np.zeros(len(sizes))

    def add(text: np.ndarray, first: np.ndarray, start: int) -> None:
        """Score half a window of each text, which follows the ``start`` places from ``first`` on."""
        for part in range(0, len(text), BATCH):
            t, f = text[part : part + BATCH, None], first[part : part + BATCH, None]
            place = f + np.arange(start + half)
            at = np.minimum(begins[t] + place, len(tokens) - 1)
            x, y = np.where(place > 0, tokens[at - 1], END), targets[at[:, start:]]
            scored = place[:, start:] <= sizes[t]
            found = log_probability(w, forward(w, x, start)[0][scored], y[scored])[0]
            scores[:] += np.bincount(np.broadcast_to(t, y.shape)[scored], found, len(sizes))

    add(np.arange(len(sizes)), np.zeros(len(sizes), np.int64), 0)
    later = sizes // half
    add(np.repeat(np.arange(len(sizes)), later), ranges(np.zeros(len(sizes), np.int64), later) * half, half)
    return scores


def word_counts(docs: DataFrame) -> DataFrame:
    """(word hash, first subword, n) over all of ``docs``; tasks add up before they shuffle."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added() -> pa.RecordBatch:
            words, subs, ns = map(np.concatenate, zip(*held, strict=True))
            order = np.argsort(words)
            first = np.flatnonzero(np.diff(words[order], prepend=~words[order[:1]]) != 0) if len(order) else order
            return pa.record_batch([pa.array(words[order][first].view(np.int64)), pa.array(subs[order][first]), pa.array(np.add.reduceat(ns[order], first) if len(first) else ns)], ["word", "subword", "n"])

        for batch in batches:
            for _, block, subwords, begins in split_blocks(batch):
                words, at, n = np.unique(block.word_hash, return_index=True, return_counts=True)
                held.append((words, subwords[begins[at]], n))
                size += len(words)
                if size > 2_000_000:
                    yield added()
                    held, size = [], 0
        if held:
            yield added()

    return docs.select("text", "subwords").mapInArrow(count, "word long, subword long, n long").groupBy("word").agg(F.first("subword").alias("subword"), F.sum("n").alias("n"))


def train(windows: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Rounds of training in every task from common weights, which are then averaged by the windows each has seen."""
    for _ in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], start=weights) -> Iterator[pa.RecordBatch]:
            trainer, seen = Trainer(start), 0
            held = []
            for batch in batches:
                for window in batch.column(0).to_pylist():
                    held.append(window)
                    if len(held) == BATCH:
                        trainer.step(np.frombuffer(b"".join(held), np.uint32))
                        held, seen = [], seen + BATCH
            if held:
                trainer.step(np.frombuffer(b"".join(held), np.uint32))
                seen += len(held)
            if seen:
                yield pa.record_batch([pa.array(trainer.w), pa.array([seen] * len(trainer.w)), pa.array((x * np.float64(seen)).tobytes() for x in trainer.w.values())], ["name", "seen", "sums"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[str, list] = {}
            for batch in batches:
                for name, seen, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    before = held.get(name, [0, 0])
                    held[name] = [before[0] + seen, before[1] + np.frombuffer(sums)]
            if held:
                yield pa.record_batch([pa.array(held), pa.array([x[0] for x in held.values()]), pa.array(x[1].tobytes() for x in held.values())], ["name", "seen", "sums"])

        schema = "name string, seen long, sums binary"
        found = windows.mapInArrow(learn, schema).repartition(4, "name").mapInArrow(add, schema).collect()
        weights = weights | {r.name: (np.frombuffer(bytes(r.sums)) / r.seen).reshape(weights[r.name].shape).astype(np.float32) for r in found}
    return weights


def language_scores(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words, A-Z in lower case, and one end.  base_score is the log10 probability by word counts alone,
    score the model's.  Documents held out (a fifth, by id) teach nothing.  A null text counts as empty, and documents
    without an id are learned from.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    bpe = WordBpe(load_spec(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)))
    encoder = spark.sparkContext.broadcast(bpe)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
    bound_batches(spark)
    rows = written(split_texts(docs.select("doc_id", "text", held_out.alias("held_out")), encoder), "subwords")
    counts = written(word_counts(rows.where("not held_out")), "word-counts")
    ends = rows.where("not held_out").count()
    by_subword = counts.groupBy("subword").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    total = sum(r.n for r in by_subword) + ends
    size = np.log10(total + 0.5 * (sum(r.words for r in by_subword) + (ends > 0) + 1))
    classes = np.full(1 + len(bpe.strings), OTHER, np.int64)
    for k, r in enumerate(sorted(by_subword, key=lambda r: (-r.n, r.subword))[: CLASSES - 2]):
        classes[r.subword] = k + 2
    class_n, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    class_n[END] = ends
    for r in by_subword:
        class_n[classes[r.subword]] += r.n
        class_words[classes[r.subword]] += r.words
    class_size = np.log10(class_n + 0.5 * (class_words + 1))

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block, subwords, begins in split_blocks(batch):
                kinds = np.zeros(len(subwords), np.int64)
                kinds[begins] = classes[subwords[begins]] + 1
                ends = np.append(begins, len(subwords))[np.cumsum(block.n_words)]
                tokens = np.insert(subwords | kinds << SUBWORD_BITS, ends, (END + 1) << SUBWORD_BITS)
                # Ends fill the last window.
                fill = -(len(begins) + block.size) % CONTEXT
                tokens = np.pad(tokens, (1, fill), constant_values=(END + 1) << SUBWORD_BITS).astype(np.uint32)
                starts = np.flatnonzero(tokens >> SUBWORD_BITS)[::CONTEXT]
                yield pa.record_batch([pa.array([tokens[a : b + 1].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())], ["window"])

    windows = written(rows.where("not held_out").select("text", "subwords").mapInArrow(cut, "window binary"), "language-windows")
    weights = train(windows, initial_weights(class_n, len(classes)))

    ranks = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    least, sent = 1 << 62, 0
    for r in ranks.toLocalIterator():
        if (sent := sent + r.words) > FREQUENT:
            break
        least = r.n
    frequent = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    order = np.argsort(frequent.column(0).to_numpy())
    table = spark.sparkContext.broadcast((frequent.column(0).to_numpy()[order], frequent.column(1).to_numpy()[order]))

    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ns = table.value
        for batch in batches:
            for begin, block, subwords, begins in split_blocks(batch):
                kind, doc, word = classes[subwords[begins]], block.word_doc, block.word_hash.view(np.int64)
                at = np.minimum(np.searchsorted(words, word), max(len(words) - 1, 0))
                known = words[at] == word if len(words) else np.zeros(len(word), bool)
                logs = np.bincount(doc[known], np.log10(ns[at[known]] + 0.5), block.size)
                vectors = np.concatenate([weights["tokens"][[END]], np.add.reduceat(weights["tokens"][subwords], begins)])
                model = score_classes(weights | {"tokens": vectors}, np.arange(1, len(vectors)), block.n_words, kind) / np.log(10) - np.bincount(doc, class_size[kind], block.size)
                earlier, again = seen_before(doc[~known], word[~known])
                once = earlier == 0
                rare = np.searchsorted(doc[~known][once], np.arange(block.size + 1)).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(word[~known][once]), pa.array(again[once])], ["word", "times"])
                part = batch.slice(begin, block.size)
                yield pa.record_batch([part.column("doc_id"), part.column("held_out"), pa.array(block.n_words + 1), pa.array(np.bincount(doc[known], minlength=block.size)),
                                       pa.array(logs), pa.array(model), pa.ListArray.from_arrays(rare, pairs)],
                                      ["doc_id", "held_out", "n_tokens", "known", "logs", "model", "rare"])

    schema = "doc_id long, held_out boolean, n_tokens long, known long, logs double, model double, rare array<struct<word: long, times: long>>"
    scored = rows.mapInArrow(score, schema)
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "language-scores")
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", "rare.times").join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("found"), F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    logs = F.col("logs") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (logs + float(np.log10(ends + 0.5)) - F.col("n_tokens") * float(size)).alias("base_score"), (logs + F.col("model")).alias("score"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return language_scores(read_table(spark, tables_dir, "documents"))
