import hashlib
import re
from collections import defaultdict

from playmart.llm import bloom, exact
from tests.llm.conftest import prose


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub("[ \x09-\x0d]+", " ", text or "")].append(doc_id)
    return sorted(
        (str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )


def test_groups_match_brute_force(make, odd_rows):
    rows = odd_rows + [(100 + i, prose(i % 40, 30).replace(" ", "\n\t " if i % 3 else " "), "s") for i in range(200)]
    found = exact.duplicate_groups(make(rows)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected(rows)
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_copies_are_dropped_with_all_columns_kept(make, odd_rows):
    docs = make(odd_rows)
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns and {r.row for r in kept.collect()} == {"mine"}
    texts = [re.sub("[ \x09-\x0d]+", " ", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub("[ \x09-\x0d]+", " ", t or "") for _, t, _ in odd_rows})


def test_empty_table(make):
    assert exact.duplicate_groups(make([])).count() == 0
    assert exact.drop_copies(make([])).count() == 0


def test_only_possible_repeats_are_shuffled(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) key").union(spark.range(100).selectExpr("xxhash64(id) key"))
    checked = keys.withColumn("again", bloom.may_hold(spark, bloom.key_bits(keys, 20_100, times=2), keys["key"]))
    repeated = checked.where("again").select("key")
    assert repeated.count() < 700
    assert spark.range(100).selectExpr("xxhash64(id) key").subtract(repeated).count() == 0
