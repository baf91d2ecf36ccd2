"""All addresses and numbers here are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from playmart.llm import personal
from tests.llm.conftest import prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    return sorted((k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0]))


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("a.@b-+0159 ()_é\n"), max_size=40))
@example("a@b.c_x@y.z.@q.w 1.2.3.4.5.6.7.8 +1 (389) 555-9541 4111 1111-1111 1111 000255.1.1.1")
@example("+1 2345678901 @a.b a@b a@b..c a@-.-")
def test_strict_spans_match_plain_patterns(text):
    assert sorted(personal.strict_spans(text)) == plain(text)


@pytest.mark.parametrize("address", ["ann.lee [at] example [dot] com", "ann.lee [AT] example [DOT] com", "ann.lee (At) example.com"])
def test_spelled_out_addresses_are_candidates_in_any_case(address):
    assert personal.loose_spans(f"Write to {address}", []) == [("email", 9, 9 + len(address))]


def test_documents(make, odd_rows):
    rows = [*odd_rows, (20, "9" * 60_000 + "@" + "a" * 60_000, "s")]
    rows += [(100 + i, f"{prose(i, 20)} call +1 (389) 555-{1000 + i} or mail ab.{i}@mail.example.com {prose(i + 7, 9)}", "s") for i in range(150)]
    rows += [(400 + i, f"{prose(i, 20)} phone (389) 555-{1000 + i}, {prose(i, 5)}", "s") for i in range(20)]
    found = {r.doc_id: r.spans for r in personal.personal_data(make(rows)).collect()}
    for doc_id, text, _ in rows:
        if doc_id not in (None, 7):
            strict = [(s.kind, s.start, s.end) for s in found[doc_id] if s.strict]
            assert sorted(strict) == (plain(text or "") if len(text or "") < 60_000 else [])
            if doc_id < 100:
                assert len(strict) == len(found[doc_id])
    added = [s for i in range(20) for s in found[400 + i]]
    assert len(added) == 20 and {s.kind for s in added} == {"phone"}


def test_counts_and_digest(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in personal.personal_data_spans(spark, small).collect():
        spans = sorted(plain(texts[r.doc_id]), key=lambda s: (s[1], personal.KINDS.index(s[0])))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in personal.KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_empty_table(make):
    assert personal.personal_data(make([])).count() == 0
