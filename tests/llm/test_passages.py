from collections import Counter

import pytest

from playmart.llm import passages
from tests.llm.conftest import prose


def brute(rows):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(t[p : p + passages.PASSAGE] for _, t in texts for p in range(len(t) - passages.PASSAGE + 1))
    out = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - passages.PASSAGE + 1):
            if seen[t[p : p + passages.PASSAGE]] > 1:
                gone[p : p + passages.PASSAGE] = b"\1" * passages.PASSAGE
        runs = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(t)))
        out[i, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)] += 1
    return out


@pytest.mark.parametrize("crowded", [3000, 8])
def test_removal_matches_brute_force(make, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "SORTED_BYTES", 20_000)
    shared = [prose(i, 90) for i in range(3)]
    rows = [(1, None, "a"), (2, "", "a"), (None, prose(1, 100), "a"), (3, "ab" * 700, "a"), (4, "é" * 300, "a"), (4, "é" * 300, "a"), (5, prose(77, 300), "a"), (6, prose(77, 300), "a")]
    for i in range(40):
        rows.append((100 + i, prose(500 + i, 40 + i) + shared[i % 3][: 380 + 5 * (i % 9)] + prose(900 + i, 20), "s"))
        rows.append((200 + i, shared[0][i:] + " " + shared[1] if i % 4 == 0 else prose(i + 1300, 70), "s"))
    rows.append((300, prose(42, 80) + " x " + prose(42, 80), "s"))
    found = passages.remove_copied_passages(make(rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == brute(rows)


def test_empty_table(make):
    assert passages.remove_copied_passages(make([])).count() == 0
