"""Merge laws on generated batches, and reader modes (all rows are made up for the tests)."""

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.operators.merge import insert_if_absent, upsert_columns, upsert_last_wins

ROW = st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y", None]))
SCHEMA = "k bigint, v string, w string, file string, line int"


def _batch(spark, rows, file):
    return spark.createDataFrame([(k, v, w, file, i) for i, (k, v, w) in enumerate(rows)], SCHEMA)


def _table(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _empty(spark):
    return spark.createDataFrame([], "k bigint, v string, w string")


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, max_size=6), st.lists(ROW, max_size=6))
def test_two_batches_equal_their_concatenation(spark, first, second):
    b1, b2 = _batch(spark, first, "f1"), _batch(spark, second, "f2")
    both = b1.unionByName(b2)
    cols = ["k", "v", "w"]

    _, once = insert_if_absent(_empty(spark), both, ["k"], ["file", "line"], ["v", "w"])
    _, step = insert_if_absent(_empty(spark), b1, ["k"], ["file", "line"], ["v", "w"])
    _, step = insert_if_absent(step, b2, ["k"], ["file", "line"], ["v", "w"])
    assert _table(once, cols) == _table(step, cols)

    once = upsert_columns(_empty(spark), both, ["k"], ["file", "line"], ["v"], ["w"])
    step = upsert_columns(_empty(spark), b1, ["k"], ["file", "line"], ["v"], ["w"])
    step = upsert_columns(step, b2, ["k"], ["file", "line"], ["v"], ["w"])
    assert _table(once, cols) == _table(step, cols)

    once = upsert_last_wins(_empty(spark), both, ["k"], ["file", "line"], ["v", "w"])
    step = upsert_last_wins(_empty(spark), b1, ["k"], ["file", "line"], ["v", "w"])
    step = upsert_last_wins(step, b2, ["k"], ["file", "line"], ["v", "w"])
    assert _table(once, cols) == _table(step, cols)


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, max_size=6))
def test_inserting_the_same_batch_again_changes_nothing(spark, rows):
    b = _batch(spark, rows, "f1")
    _, once = insert_if_absent(_empty(spark), b, ["k"], ["file", "line"], ["v", "w"])
    _, twice = insert_if_absent(once, b, ["k"], ["file", "line"], ["v", "w"])
    assert _table(once, ["k", "v", "w"]) == _table(twice, ["k", "v", "w"])
