import random

import pytest
from pyspark.sql import functions as F

from playmart.llm import rules
from tests.llm.conftest import prose


def brute(text):
    words = (text or "").encode().split()
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {r for r in runs if runs.count(r) > 1} if len(runs) < 2000 else set()
    covered = {i + k for i, r in enumerate(runs) if r in twice for k in range(5)}
    lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


@pytest.fixture(scope="module")
def rows(odd_rows):
    pick = random.Random(5)
    out = list(odd_rows)
    for i in range(60):
        part = prose(i, pick.randint(4, 12))
        out.append((100 + i, "\n".join([part, prose(i + 1, 9), part, " " + part, "", "é#|" * (i % 3)][: 2 + i % 5]), "s"))
    return out


def test_counts_match_brute_force(make, spark, rows):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    found = rules.apply_rules(make(rows), labels).collect()
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == sorted((str(i), *brute(t)) for i, t, _ in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    assert all(r.kept != r.base_failed for r in found)


def test_proven_cutoffs_reject_bad_and_spare_good(make, spark):
    rows = [(i, prose(i % 97, 30) if i % 5 else prose(i % 97, 30).replace(" ", " $$# "), "s") for i in range(5000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(4500)], "doc_id long, quality int")
    found = rules.apply_rules(make(rows), labels).collect()
    assert sum(r.kept for r in found if r.doc_id % 5) == 4000
    assert not any(r.kept for r in found if r.doc_id % 5 == 0)


def test_binomial_bound():
    assert rules.at_most(2, 10, 0.3) == pytest.approx(0.3827827864)
    assert rules.at_most(0, 1000, 0.004) == pytest.approx(0.996**1000)
    assert rules.at_most(10, 10, 0.5) == 1


def test_empty_table(make, spark):
    assert rules.apply_rules(make([]), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_limit_holds_in_each_language(make, spark):
    """Symbols mark bad texts in two languages, one of them null, and good texts in a third."""
    rows, langs = [], {0: "en", 1: None, 2: "de"}
    for i in range(7500):
        good = i // 3 % 5 > 0
        text = prose(i % 97, 30)
        rows.append((i, text.replace(" ", " $$# ") if good == (i % 3 == 2) else text, "s"))
    docs = make(rows).withColumn("lang", F.expr("case doc_id % 3 when 0 then 'en' when 2 then 'de' end"))
    labels = spark.createDataFrame([(i, int(i // 3 % 5 > 0)) for i in range(7500)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in rules.apply_rules(docs, labels).collect()}
    for k, lang in langs.items():
        good = [kept[i] for i in range(k, 7500, 3) if i // 3 % 5 > 0]
        bad = [kept[i] for i in range(k, 7500, 3) if i // 3 % 5 == 0]
        assert good.count(False) <= rules.RISK * len(good), lang
        assert any(bad) == (lang == "de"), lang
