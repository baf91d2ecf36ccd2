import math
import zlib
from collections import Counter

import numpy as np
import pytest

from playmart.llm import language
from tests.llm.conftest import prose


def held(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_base_scores_match_brute_force(make, odd_rows, monkeypatch, frequent):
    monkeypatch.setattr(language, "FREQUENT", frequent)
    rows = [r for r in odd_rows if r[0] is not None and r[0] != 7] + [(100 + i, prose(i % 50, 60).title(), "s") for i in range(300)]
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(x for i, t, _ in rows if not held(i) for x in tokens(t))
    n, v = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in language.language_scores(make(rows)).collect()}
    for doc_id, text, _ in rows:
        r, own = found[doc_id], tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(doc_id), len(own), sum(counts[x] > 0 for x in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in own))
        assert r.score < 0


def test_gradients_match_differences():
    pick = np.random.RandomState(0)
    w = {k: x.astype(np.float64) for k, x in language.initial_weights(pick.randint(1, 9, language.CLASSES)).items()}
    windows = pick.randint(0, language.CLASSES, (3, language.CONTEXT + 1))
    x, y = windows[:, :-1], windows[:, 1:]
    loss = lambda: -language.log_probability(w, language.forward(w, x)[0], y)[0].mean()
    for name, g in language.gradients(w, x, y).items():
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        w[name][at] += 1e-4
        up = loss()
        w[name][at] -= 2e-4
        assert (up - loss()) / 2e-4 == pytest.approx(g[at], rel=0.02)
        w[name][at] += 1e-4


def test_each_token_is_scored_once_with_its_context():
    pick = np.random.RandomState(1)
    w = language.initial_weights(pick.randint(1, 9, language.CLASSES))
    sizes = np.array([0, 5, 16, 40, 100])
    classes = pick.randint(1, language.CLASSES, sizes.sum())
    together = language.score_classes(w, classes, sizes)
    ends = np.cumsum(sizes)
    for k, n in enumerate(sizes):
        own = np.array([language.END, *classes[ends[k] - n : ends[k]], language.END])
        total = 0
        for t in range(1, len(own)):
            first = max(0, (t - 1) // 16 - 1) * 16
            x = np.zeros((1, language.CONTEXT), np.int64)
            x[0, : t - first] = own[first:t]
            hidden = language.forward(w, x)[0][:, t - first - 1]
            total += language.log_probability(w, hidden, own[t : t + 1])[0][0]
        assert together[k] == pytest.approx(total, rel=1e-4)


def test_every_training_token_is_learned(make, monkeypatch):
    windows, train = [], language.train

    def watched(found, weights):
        windows.extend(np.frombuffer(r.window, np.uint32) for r in found.collect())
        after = train(found, weights)
        assert (after["out"] != weights["out"]).any()
        return after

    monkeypatch.setattr(language, "train", watched)
    rows = [(i, prose(i, 70), "s") for i in range(60)]
    language.language_scores(make(rows)).count()
    learned = np.concatenate([w[1:] for w in windows])
    begins = (learned >> language.SUBWORD_BITS > 0) & (learned & language.SUBWORD != language.END)
    assert np.count_nonzero(begins) == 70 * sum(not held(i) for i, _, _ in rows)


def test_model_reads_all_subwords(make):
    # Both kinds of long words begin alike; only their last letters tell which word follows.
    rows = [(i, " ".join(["incomprehensible red" if (i * 7 + k * k) % 3 else "incomprehensibility blue" for k in range(40)]), "s") for i in range(400)]
    found = [r for r in language.language_scores(make(rows)).collect() if r.held_out]
    assert found and all(r.score > r.base_score + 20 for r in found)


def test_empty_table(make):
    assert language.language_scores(make([])).count() == 0
