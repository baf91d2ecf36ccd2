import math
import re
from collections import Counter

import pytest

from playmart.llm import search
from tests.llm.conftest import prose

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return Counter(re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(docs, items, best):
    held = [(i, c) for i, c in ((i, terms(t)) for i, t, _ in docs) if c]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, n in terms(text).items() if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells", [search.CELLS, 40])
def test_ranks_match_brute_force(make, spark, odd_rows, monkeypatch, cells):
    monkeypatch.setattr(search, "CELLS", cells)
    rows = odd_rows + [(100 + i, prose(i % 90, 25 + i % 60) + " Common words, so COMMON", "s") for i in range(300)]
    items = [(i, " ".join(prose(i, 25).split()[3:20]) + " common words") for i in range(20)]
    items += [(20, None), (21, ""), (22, "nowhere-to-be-found"), (23, "çödé 😀"), (3, "common"), (0, items[0][1]), (None, "words words one")]
    table = spark.createDataFrame([(i, t, "mine") for i, t in items], "item_id long, text string, rank string")
    found = sorted((tuple(r) for r in search.ranked_search(make(rows), table, 7).collect()), key=str)
    assert found == expected(rows, items, 7)


def test_items_in_several_blocks_give_the_same(make, spark, monkeypatch):
    docs = make([(i, prose(i, 40), "s") for i in range(60)])
    items = spark.createDataFrame([(i, prose(i, 12)) for i in range(30)], "item_id long, text string")
    whole = sorted(search.ranked_search(docs, items).collect())
    monkeypatch.setattr(search, "INDEX_BYTES", 1500)
    assert sorted(search.ranked_search(docs, items).collect()) == whole and len(whole) > 30


def test_empty_tables(make, spark):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert search.ranked_search(make([]), items).count() == 0
    assert search.ranked_search(make([(1, "one two", "s")]), items.limit(0)).count() == 0
    assert search.ranked_search(make([(1, None, "s"), (2, "?!", "s")]), items).count() == 0
