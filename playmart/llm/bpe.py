"""Byte-pair encoding and decoding of documents with a published vocabulary.

Reads a tokenizer file of the kind whose words end in a marked symbol and whose
text is lower-cased with blanks dropped.  A word starts as a doubly linked list of
symbols; a priority queue holds the known merges by rank.  The best merge joins two
neighbours and queues the pairs it creates; entries whose symbols have changed since
are stale and skipped.  Decoding concatenates the vocabulary's strings, with a space
between tokens, as files of this kind (which name no decoder) define it.

Letters and their composed forms follow the Unicode tables of the running Python;
characters newer than another program's tables may be split differently there.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import frees_memory
from playmart.tables import read_table

WORD_FILE = "word_bpe_49k.json"
SPACES = re.compile("[\\x09-\\x0d\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
NOT_SPACES = re.compile("[\\x1c-\\x1f]")
CACHED_WORDS, CACHED_LENGTH = 400_000, 64
SLICE_BYTES = 1 << 21


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordIds(dict):
    """Ids (as bytes) of lower-cased words, found by merging; short words are remembered."""

    def __init__(self, model: dict, pieces: str):
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.pieces = regex.compile(pieces)
        self.symbols = byte_symbols()
        self.ids = {x: vocab[x] for symbol in self.symbols for x in (symbol, symbol + self.end) if x in vocab}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def merge(self, ids: list[int]) -> list[int]:
        """Apply merges in order of rank, leftmost first."""
        size, merges = len(ids), self.merges
        after, before = [*range(1, size), -1], list(range(-1, size - 1))
        queue = [(found[0], i, ids[i], ids[i + 1], found[1]) for i in range(size - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, left, right, joined = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = joined, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if found := merges.get((joined, ids[k])):
                    heapq.heappush(queue, (found[0], i, joined, ids[k], found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], joined))):
                heapq.heappush(queue, (found[0], h, ids[h], joined, found[1]))
        return [x for x in ids if x >= 0]

    def encode_word(self, word: str) -> bytes:
        """Ids of a lower-cased string without blanks."""
        out = array("I")
        for piece in self.pieces.findall(word):
            symbols = [self.symbols[b] for b in piece.encode()]
            symbols[-1] += self.end
            out.extend(self.merge([self.ids[x] for x in symbols]))
        return out.tobytes()


class WordBpe:
    """An encoder and decoder for one tokenizer file, given as its parsed JSON."""

    def __init__(self, spec: dict):
        model = spec["model"]
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("not a lower-casing BPE tokenizer with word ends")
        vocab = model["vocab"]
        self.strings = [""] * (1 + max([*vocab.values(), *(x["id"] for x in spec["added_tokens"])]))
        for string, i in [*vocab.items(), *((x["content"], x["id"]) for x in spec["added_tokens"])]:
            self.strings[i] = string
        self.special = {x["content"]: array("I", [x["id"]]).tobytes() for x in spec["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = WordIds(model, spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; names of special tokens give their ids."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if self.special_text and self.special_text.search(text):
            return b"".join(self.special.get(part) or self.encode_plain(part) for part in self.special_text.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        # Lower-casing works letter by letter, so a capital sigma at the end of a word is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = [x for x in SPACES.split(text) if x] if NOT_SPACES.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, array("I", ids)))


def load_spec(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, decoded: bool = True) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids (little-endian unsigned 32-bit) and, if ``decoded``, the text they stand for.

    The driver reads the tokenizer file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names, and
    sends the encoder to the tasks.  A worker keeps one, with the words it has met, for all its tasks.
    A null text is encoded as an empty one, without ids.  An empty table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    encoder = docs.sparkSession.sparkContext.broadcast(WordBpe(load_spec(path)))

    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder.value
        names = ["doc_id", "n_tokens", "ids", *["decoded"] * decoded]
        types = [pa.int64(), pa.int64(), pa.binary(), *[pa.string()] * decoded]
        for batch in batches:
            held, size = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = bpe.encode(text.as_py() or "")
                held.append((doc_id.as_py(), len(ids) // 4, ids, *([bpe.decode(ids)] if decoded else [])))
                size += len(ids)
                if size > SLICE_BYTES:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held, strict=True), types, strict=True)], names)
                    held, size = [], 0
            if held:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held, strict=True), types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decoded)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
