import random

import numpy as np
import pytest

from playmart.llm import quality
from playmart.llm.words import Block
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def labelled(spark, make, odd_rows):
    """Prose is good; shouted, symbol-ridden and repetitive texts, made up here, are bad."""
    pick = random.Random(3)
    rows, marks = list(odd_rows), [(1, 1), (6, None), (None, 0), (7, 1), (7, 0)]
    for i in range(700):
        text = prose(i, pick.randint(20, 200))
        if i % 4 == 0:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", " $$# "), (text[:40] + " ") * 20][i % 3]
        rows.append((1000 + i, text, "s"))
        marks.append((1000 + i, int(i % 4 != 0)))
    return make(rows), spark.createDataFrame(marks, "doc_id long, quality int"), len(rows)


def test_held_out_accuracy(labelled):
    docs, labels, n = labelled
    scores = quality.quality_scores(docs, labels)
    found = {r.doc_id: r for r in scores.collect()}
    assert scores.count() == n and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    held = [(r.predicted, int((i - 1000) % 4 != 0)) for i, r in found.items() if i is not None and i >= 1000 and r.held_out]
    assert len(held) > 90 and np.mean([a == b for a, b in held]) > 0.95


def test_rejected_documents_go(labelled):
    docs, labels, _ = labelled
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    good = {r.doc_id for r in quality.quality_scores(docs, labels).where("predicted = 1").collect()}
    assert {r.doc_id for r in kept.collect()} == good


def test_without_rows_or_labels(make, labelled):
    docs, labels, n = labelled
    assert quality.quality_scores(make([]), labels).count() == 0
    assert quality.quality_scores(docs, labels.limit(0)).where("predicted = 1").count() == n


def test_pooling_gives_a_rising_curve():
    x, y = quality.isotonic(np.arange(6.0), np.array([0, 1, 0, 0.5, 1, 0.9]), np.full(6, 100.0))
    assert np.all(np.diff(x) > 0) and np.all(np.diff(y) >= 0)


def test_statistics_do_not_depend_on_neighbours():
    texts = [b"", b"One two.\nOne two.", "ÄÖ!! é".encode(), b"x" * 5000]
    together = quality.statistics(Block(texts))
    assert np.allclose(together, np.vstack([quality.statistics(Block([t])) for t in texts]))


def test_calibration_rises_where_weights_differ():
    at, value = quality.isotonic(np.array([0.1, 0.5, 0.9]), np.array([0.0, 0.01, 0.5]), np.array([1.0, 100.0, 2.0]))
    assert list(at) == sorted(at) and len(value) == 3 and (np.diff(value) > 0).all()
