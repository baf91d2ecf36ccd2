from collections import defaultdict

import pytest

from playmart.llm import mix
from tests.llm.conftest import prose


def fair_targets(sizes):
    """Reshare the excess of capped sources again and again until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: mix.WEIGHTS[i % len(mix.WEIGHTS)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), mix.SHARE * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > mix.MOST_REPEATS * sizes[s]}
        for s in over or free:
            target[s] = mix.MOST_REPEATS * sizes[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        free -= over or free
    return target


@pytest.fixture(scope="module")
def rows(odd_rows):
    many = [(100 + i, prose(i, 1 + i % 60), "hot" if i % 3 == 0 else f"s{i % 7}") for i in range(900)]
    return odd_rows + many + [(5000, None, "only nulls")]


def test_targets_and_taken_words(make, rows):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    expected = fair_targets(sizes)
    found = mix.mixed_sizes(make(rows))
    assert found.count() == len(rows)
    docs = {(r.doc_id, r.size): r for r in found.collect()}
    taken, largest = defaultdict(int), defaultdict(int)
    for doc_id, text, source in rows:
        r = docs[doc_id, len((text or "").encode().split())]
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    for source, words in taken.items():
        assert abs(words - expected[source]) <= largest[source]
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in mix.mixed_sizes(make(rows)).collect()}


def test_documents_are_repeated_as_taken(make, rows):
    docs = make(rows)
    mixed = mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    words = mixed.selectExpr("sum(size(split(trim(text), '[ \\t\\n]+')))").first()[0]
    assert words == pytest.approx(mix.mixed_sizes(docs).groupBy().sum("taken").first()[0], rel=0.01)


def test_empty_table(make):
    assert mix.mixed_sizes(make([])).count() == 0
    assert mix.mix_sources(make([])).count() == 0
