from collections import Counter

from playmart.llm import lines
from tests.llm.conftest import prose


def brute(rows):
    seen, out = set(), Counter()
    for doc_id, text, _ in sorted({r[:2] + ("",) for r in rows}, key=lambda r: (r[0] is None, r[0] or 0)):
        kept = []
        for line in (text or "").split("\n"):
            words = tuple(line.encode().lower().split())
            if not words or words not in seen:
                kept.append(line)
            seen.add(words)
        out[doc_id, "\n".join(kept)] += sum(r[:2] == (doc_id, text) for r in rows)
    return out


def test_first_occurrences_stay(make, odd_rows):
    shared = [prose(i, 12) for i in range(6)]
    rows = [r for r in odd_rows if r[0] != 7]
    for i in range(150):
        rows.append((100 + i, "\n".join([prose(1000 + i, 9), shared[i % 6].upper() if i % 2 else shared[i % 6] + "  ", "short line", prose(2000 + i % 50, 8)]), "s"))
    docs = make(rows)
    found = lines.remove_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.text) for r in found) == brute(rows)
    originals = {i: t for i, t, _ in rows if i is not None and i >= 100}
    for r in found:
        if r.doc_id in originals:
            assert "\n".join(originals[r.doc_id][s.start : s.end] for s in r.spans) == r.text


def test_empty_table(make):
    assert lines.remove_repeated_lines(make([])).count() == 0
