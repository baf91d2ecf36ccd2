"""Operators on small hand-built rows (all values are made up for the tests)."""

import datetime as dt
from pyspark.sql import functions as F

from playmart.functions.casts import decimal_text, integer_text, whole_number_text
from playmart.functions.time import epoch_ms_to_seconds, weekday_mon0, weekday_sun0, weekday_sun1
from playmart.operators.ids import assign_dense_ids
from playmart.operators.matching import attach_first_match, first_by_order
from playmart.operators.merge import (
    ConstraintViolation, constraint_report, fail_on_violations, new_keys, upsert_columns, upsert_last_wins,
)


def test_first_by_order_takes_earliest_row_and_skips_null_keys(spark):
    df = spark.createDataFrame(
        [("a", "f2", 1, "late"), ("a", "f1", 5, "early"), (None, "f0", 0, "nokey"), ("b", "f1", 2, None)],
        "k string, file string, line int, v string",
    )
    got = {r.k: r.v for r in first_by_order(df, ["k"], ["file", "line"], ["v"]).collect()}
    assert got == {"a": "early", "b": None}


def test_upsert_columns_keeps_stored_names_and_takes_last_level_even_null(spark):
    target = spark.createDataFrame([(1, "Ann", "F", "free"), (2, "Bo", "M", "paid")],
                                   "user_id bigint, name string, gender string, level string")
    batch = spark.createDataFrame(
        [(1, "Anne", "F", "paid", "f1", 1), (1, "Anne", "F", None, "f1", 2), (3, "Cy", None, "free", "f1", 3),
         (3, "Cyd", "M", "paid", "f2", 0)],
        "user_id bigint, name string, gender string, level string, file string, line int",
    )
    out = upsert_columns(target, batch, ["user_id"], ["file", "line"], ["name", "gender"], ["level"])
    got = {r.user_id: (r.name, r.gender, r.level) for r in out.collect()}
    assert got == {1: ("Ann", "F", None), 2: ("Bo", "M", "paid"), 3: ("Cy", None, "paid")}


def test_upsert_last_wins_batch_replaces_stored_rows(spark):
    target = spark.createDataFrame([(1, 0, "old"), (2, 0, "keep")], "s bigint, i int, v string")
    batch = spark.createDataFrame([(1, 0, "new1", "f1", 5), (1, 0, "new2", "f1", 9), (3, 1, "x", "f0", 1)],
                                  "s bigint, i int, v string, file string, line int")
    out = upsert_last_wins(target, batch, ["s", "i"], ["file", "line"], ["v"])
    assert {(r.s, r.i): r.v for r in out.collect()} == {(1, 0): "new2", (2, 0): "keep", (3, 1): "x"}


def test_new_keys_null_safe_only_where_asked(spark):
    batch = spark.createDataFrame([(1, None), (2, 7), (None, 7)], "u bigint, s bigint")
    target = spark.createDataFrame([(1, None), (None, 7)], "u bigint, s bigint")
    got = sorted(new_keys(batch, target, ["u", "s"], null_safe=("s",)).collect(), key=str)
    assert [tuple(r) for r in got] == [(2, 7), (None, 7)]


def test_first_match_never_multiplies_or_drops_plays(spark):
    plays = spark.createDataFrame(
        [("t", "a", 1.5), ("t", "a", 1.5), ("t", "A", 1.5), (None, "a", 1.5)], "song string, artist string, length double"
    )
    lookup = spark.createDataFrame(
        [("S2", "R1", "t", "a", 1.5), ("S1", "R9", "t", "a", 1.5)],
        "song_id string, artist_id string, title string, artist_name string, duration double",
    )
    out = attach_first_match(plays, lookup).collect()
    assert len(out) == 4
    assert sorted((r.song_id or "-") for r in out) == ["-", "-", "S1", "S1"]
    assert {r.artist_id for r in out if r.song_id} == {"R9"}


def test_dense_ids_are_gapless_ordered_and_independent_of_partitioning(spark):
    rows = [(i % 7, dt.datetime(2025, 6, 1) + dt.timedelta(seconds=i * 13 % 101), i) for i in range(300)]
    df = spark.createDataFrame(rows, "u bigint, t timestamp, s bigint")
    order = [F.col("t").asc_nulls_first(), F.col("u").asc_nulls_first(), F.col("s").asc_nulls_first()]
    a = assign_dense_ids(df.repartition(3), order, 100, "id", num_partitions=4)
    b = assign_dense_ids(df.repartition(11), order, 100, "id", num_partitions=7)
    ga = {(r.u, r.t, r.s): r.id for r in a.collect()}
    gb = {(r.u, r.t, r.s): r.id for r in b.collect()}
    assert ga == gb
    assert sorted(ga.values()) == list(range(100, 400))
    ranked = [k for k, _ in sorted(ga.items(), key=lambda kv: kv[1])]
    assert ranked == sorted(ranked, key=lambda k: (k[1], k[0], k[2]))


def test_lenient_casts(spark):
    df = spark.createDataFrame([(" 12 ",), ("1.5",), ("",), ("1.74874E+12",), ("abc",), ("+4",), ("-0",)], "s string")
    out = df.select(
        integer_text("s", "int").alias("i"), decimal_text("s", "float").alias("f"), whole_number_text("s").alias("w")
    ).collect()
    assert [r.i for r in out] == [12, None, None, None, None, 4, 0]
    assert [r.w for r in out] == [12, None, None, 1748740000000, None, 4, 0]
    assert out[1].f == 1.5 and out[2].f is None and out[4].f is None


def test_epoch_seconds_floor_and_weekdays(spark):
    df = spark.createDataFrame([(1500,), (-1,), (None,), (1749340800000,)], "ms bigint")  # 2025-06-08 is a Sunday
    out = df.select(
        epoch_ms_to_seconds("ms").alias("s"),
        weekday_mon0(F.timestamp_millis("ms")).alias("m0"),
        weekday_sun0(F.timestamp_millis("ms")).alias("s0"),
        weekday_sun1(F.timestamp_millis("ms")).alias("s1"),
    ).collect()
    assert out[0].s == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert out[1].s == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert out[2].s is None
    assert (out[3].m0, out[3].s0, out[3].s1) == (6, 0, 1)


def test_constraint_report_counts_and_fails(spark):
    t = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "k bigint, c string")
    report = constraint_report({"t": t}, {"t": ("k",)}, {"t": ("k", "c")})
    got = {(r.table_name, r.constraint): r.violations for r in report.collect()}
    assert got == {("t", "primary_key"): 2, ("t", "not_null:k"): 0, ("t", "not_null:c"): 1}
    try:
        fail_on_violations(report)
    except ConstraintViolation:
        pass
    else:
        raise AssertionError("a broken constraint must fail the load")


def test_playlist_lookup_keeps_the_given_user(spark, small):
    from playmart.plans.serving import lookup_session_playlist

    assert lookup_session_playlist(spark, small, user=-1).count() == 0
    assert lookup_session_playlist(spark, small).count() > 0
