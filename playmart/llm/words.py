"""Words, lines and their hashes for a block of texts at once, in numpy.

Words are runs of characters other than the six ASCII blanks (space and
U+0009 to U+000D); lines are split at ``\\n``.  Hashes are 64-bit and depend on
the bytes alone, so equal words hash alike in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

WORD = "[^ \\x09-\\x0D]+"
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES * 5 // 4)
        base = int(STEP)
        for k, x in enumerate((base, pow(base, -1, 1 << 64))):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def seen_before(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: how many earlier rows have the same group and value, and how many rows in all."""
    n = len(value)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.lexsort((value, group))
    g, v = group[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], (g[1:] != g[:-1]) | (v[1:] != v[:-1])]))
    length = np.diff(np.append(first, n))
    earlier, total = np.empty(n, np.int64), np.empty(n, np.int64)
    earlier[order] = np.arange(n) - np.repeat(first, length)
    total[order] = np.repeat(length, length)
    return earlier, total


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after another."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Block:
    """The bytes of several texts, joined by line breaks, with their words and lines.

    ``blanks`` tells for each byte value whether it parts words; the line break must.
    """

    def __init__(self, texts: list[bytes], blanks: np.ndarray = BLANKS):
        self.size, self.blanks = len(texts), blanks
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.lengths = np.array([len(x) for x in texts], np.int64)
        self.begins = np.cumsum(self.lengths + 1) - self.lengths - 1

    @cached_property
    def blank(self) -> np.ndarray:
        return self.blanks[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word."""
        edges = np.flatnonzero(np.diff(self.blank, prepend=True))
        return edges[::2], edges[1::2]

    @cached_property
    def word_doc(self) -> np.ndarray:
        return np.searchsorted(self.begins, self.words[0], side="right") - 1

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.word_doc, minlength=self.size)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        ends = np.flatnonzero(self.data == 10)
        return np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends, ends

    @cached_property
    def line_doc(self) -> np.ndarray:
        return np.searchsorted(self.begins, self.lines[0], side="right") - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        terms = BYTE_VALUES[self.data] * powers(len(self.data))[0][: len(self.data)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range, from running sums of a polynomial."""
        return mix((self._sums[ends] - self._sums[starts]) * powers(len(self.data))[1][starts])

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.hashes(*self.words)

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.begins + self.lengths] - sums[self.begins]

    def windows(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of n words within a text.

        With ``short``, a text of fewer than n words (but at least one) gives one run of all its words.
        """
        doc, words = self.word_doc, self.word_hash
        total = len(doc)
        left = np.cumsum(self.n_words)[doc] - np.arange(total)
        begins = left >= n
        if short:
            begins |= (left == self.n_words[doc]) & (left < n)
        first = np.flatnonzero(begins)
        out = np.zeros(len(first), np.uint64)
        for k in range(n):
            at = first + k
            inside = left[first] > k
            out = out * STEP + np.where(inside, words[np.minimum(at, total - 1)], np.uint64(k + 1))
        return first, mix(out)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, blanks: np.ndarray = BLANKS) -> Iterator[tuple[int, Block]]:
    """Whole texts in blocks of about ``limit`` bytes, with the first one's row; null counts as empty."""
    begin, size, held = 0, 0, []
    for i, text in enumerate(texts.cast(pa.large_binary())):
        x = text.as_py() or b""
        if held and size + len(x) > limit:
            yield begin, Block(held, blanks)
            begin, size, held = i, 0, []
        held.append(x)
        size += len(x)
    if held:
        yield begin, Block(held, blanks)
