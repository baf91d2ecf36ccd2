import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.llm import phrases
from tests.llm.conftest import SCHEMA


def expected(rows, least, most):
    n, f, out = Counter(), defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for i in range(len(words)):
                f[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, min(5, len(words) - i) + 1))
    for lang, counts in f.items():
        held = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in held.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= counts[p[i:j]]}
        found = []
        for p, a in held.items():
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def texts(seed, n):
    pick = random.Random(seed)
    words = ["the", "of", "Ünter", "new york", "new york city hall", "a\tb", "wh", "😀 x", "one very common passage of eight words", "rare"]
    return ["".join(pick.choice(words) + pick.choice([" ", " ", "  ", ", ", ".\n", " - "]) for _ in range(pick.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize(("least", "most"), [(10, 2000), (100, 7), (1, 2000)])
def test_phrases_match_brute_force(spark, least, most):
    rows = [(("en", "de", None, "und")[i % 4], t) for i, t in enumerate(texts(5, 240 if least > 1 else 12))]
    rows += [("en", None), ("fr", ""), (None, "...\n"), ("xx", "lone"), ("en", "again and " * 3000)]
    docs = spark.createDataFrame([(i, t, lang, "s", 0, "mine", 7) for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least, most).collect()) == expected(rows, least, most)


def test_crowded_cells_change_nothing(spark, monkeypatch):
    rows = [("en", t) for t in texts(9, 100)]
    monkeypatch.setattr(phrases, "LEAST_CELLS", 8)
    monkeypatch.setattr(phrases, "CHUNK", 8)
    monkeypatch.setattr(phrases, "MOST_CELLS", 8)
    monkeypatch.setattr(phrases, "SORTED_ROWS", 5)
    monkeypatch.setattr(phrases.Tally.__init__, "__defaults__", (9,))
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in phrases.collocations(docs, 10).collect()) == expected(rows, 10, 2000)


def test_quicksort_counts_equal_partitions():
    pick = np.random.default_rng(3)
    words, times = pick.integers(0, 4, (500, 5)), pick.integers(1, 4, 500)
    lengths = pick.integers(1, 6, 500)
    counts = Counter()
    for w, n, t in zip(words.tolist(), lengths, times, strict=True):
        counts.update({tuple(w[:k]): int(t) for k in range(1, n + 1)})
    found = {tuple(words[i, :n].tolist()): c for i, n, c in phrases.quicksort_counts(words, lengths, times, 20)}
    assert found == {p: c for p, c in counts.items() if c >= 20}


def test_empty_table(make):
    assert phrases.collocations(make([])).count() == 0
    assert phrases.collocations(make([(1, None, "s"), (2, "...", "s")]), least=1).count() == 0
