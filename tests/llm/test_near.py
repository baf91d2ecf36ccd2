from collections import Counter

import numpy as np
import pytest

from playmart.llm import near
from playmart.llm.words import Block
from tests.llm.conftest import prose


def weights(text):
    words = (text or "").encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    x, y = weights(a), weights(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def edited(text, every, salt):
    words = text.split()
    return " ".join(f"edit{salt}x{i}" if i % every == salt % every else w for i, w in enumerate(words))


def classes(rows):
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(rows)):
        for j in range(i):
            if similarity(rows[i][1], rows[j][1]) >= near.SIMILARITY:
                root[find(i)] = find(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), set()).add(i)
    return {frozenset(str(rows[i][0]) for i in g) for g in groups.values()}


def test_classes_match_brute_force(make, odd_rows):
    rows = [r for r in odd_rows if r[0] != 7]
    for d in range(12):
        text = prose(500 + d, 150)
        rows += [(1000 + 10 * d, text, "s"), (1001 + 10 * d, edited(text, 75, d), "s"), (1002 + 10 * d, edited(text, 9, d), "s")]
    found = {}
    for r in near.near_groups(make(rows)).collect():
        found.setdefault((r.class_id, None if r.class_id is not None else r.text_key), set()).add(str(r.doc_id))
    assert {frozenset(g) for g in found.values()} == classes(rows)


def test_near_copies_within_a_family_of_one_template(make):
    template = prose(1, 200)
    rows = [(i, f"{template} {prose(10_000 + i, 43 if i < 600 else 18)}", "s") for i in range(605)]
    assert similarity(rows[0][1], rows[1][1]) < similarity(rows[0][1], rows[600][1]) < 0.78
    assert 0.82 < similarity(rows[600][1], rows[601][1]) < 0.86
    found = {r.doc_id: r.class_id for r in near.near_groups(make(rows)).collect()}
    assert found == {i: min(i, 600) for i in range(605)}


@pytest.mark.parametrize("size", [1, 4, 9, 57, 1000])
def test_prefixes_reach_every_similar_size(size):
    for other in range(1, 2 * size + 2):
        if min(size, other) >= near.SIMILARITY * max(size, other):
            common = next(c for c in range(size + 1) if c >= near.SIMILARITY * (size + other - c))
            level = np.searchsorted(near.LEVELS, other, side="right") - 1
            assert dict(near.prefix_lengths(size))[level] >= size - common + 1


def test_signatures_estimate_weighted_similarity():
    text = prose(7, 400) + " the same words again" * 40
    other = edited(text, 60, 3)
    block = Block([text.encode(), other.encode()])
    doc, units = near.weight_units(block)
    a, b = near.earliest_darts(doc, units, 2)
    assert abs(np.mean(a == b) - similarity(text, other)) < 0.15


def test_one_document_of_each_class_stays(make, odd_rows):
    docs = make(odd_rows)
    kept = near.drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = sorted(str(r.doc_id) for r in kept.collect())
    assert ids == sorted(["1", "2", "3", "None", "None", "4", "6", "7", "8", "9"])


def test_empty_table(make):
    assert near.near_groups(make([])).count() == 0
    assert near.drop_near_copies(make([])).count() == 0
