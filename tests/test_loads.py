"""Properties of the end-to-end loads and of the stored layouts."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playmart.operators import keyed
from playmart.plans import  serving, upsert
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.session import work_path


def _rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


@pytest.fixture(scope="module")
def four_files(spark, small):
    """A tables folder whose logs hold only the first four day files (built for these tests)."""
    out = tempfile.mkdtemp(prefix="playmart-four-files-")
    logs = spark.read.parquet(f"{small}/log_events.parquet")
    names = [r.file_name for r in logs.select("file_name").distinct().orderBy("file_name").limit(4).collect()]
    logs.where(F.col("file_name").isin(names)).write.parquet(f"{out}/log_events.parquet")
    for t in ("song_records", "song_dim", "artist_dim", "user_dim", "play_fact"):
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    return out


def test_second_keyed_load_changes_no_table(spark, small):
    root = work_path(spark, "rerun")
    store = upsert.load_keyed_star_into(spark, small, root)
    before = {s.name: _rows(store.read(s)) for s in (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)}
    upsert.load_keyed_star_into(spark, small, root)
    after = {s.name: _rows(store.read(s)) for s in (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)}
    assert before == after
    ids = [r.songplay_id for r in store.read(SONGPLAYS).collect()]
    assert len(ids) == len(set(ids)) and None not in ids


def _events(spark, rows):
    """Made-up plays of (file_name, line_no, ts, userId, sessionId)."""
    names = "file_name string, line_no int, ts long, userId string, sessionId long"
    rest = [F.lit(None).cast("string").alias(c) for c in
            ("firstName", "lastName", "gender", "level", "location", "userAgent", "song", "artist")]
    return spark.createDataFrame(rows, names).select("*", F.lit("NextSong").alias("page"), F.lit(None).cast("double").alias("length"), *rest)


def test_keyed_lookup_reads_one_bucket(spark, small):
    path = work_path(spark, "keyed")
    serving.store_table("song_in_session", serving.serving_song_in_session(spark, small), path, buckets=16)
    stored = serving.read_stored(spark, "song_in_session", path)
    assert keyed.stored_buckets(spark, path) == 16
    some = stored.select("sessionId").first().sessionId
    found = keyed.lookup(stored, {"sessionId": some}, None, keyed.stored_buckets(spark, path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_bucket" in plan and "= " in plan
    assert found.count() == stored.where(F.col("sessionId") == some).count()
    assert stored.groupBy("sessionId").agg(F.count_distinct("key_bucket").alias("n")).where("n > 1").count() == 0


def test_quoted_csv_has_header_quotes_and_crlf(spark, small):
    path = work_path(spark, "csv")
    serving.serving_extract(spark, small, csv_out=path)
    first = sorted(glob.glob(os.path.join(path.replace("file:", ""), "part-*.csv")))[0]
    raw = open(first, "rb").read().decode("utf-8")
    header, rest = raw.split("\r\n", 1)
    assert header == ",".join(f'"{c}"' for c in serving.EXTRACT_COLS)
    assert rest.startswith('"')


def test_reset_and_register_star_tables(spark, small):
    root = work_path(spark, "register")
    store = upsert.load_keyed_star_into(spark, small, root)
    specs = [SONGS, ARTISTS, USERS, TIME, SONGPLAYS]
    store.register("star_check", specs)
    n = spark.sql("SELECT count(*) AS n FROM star_check.songplays").first().n
    assert n == store.read(SONGPLAYS).count() > 0
    first = keyed.preview(spark.table("star_check.songplays"), ["songplay_id"], 3)
    assert [r.songplay_id for r in first.collect()] == [0, 1, 2]
    store.reset(specs)
    assert all(store.read(s).count() == 0 for s in specs)
    assert all(spark.table(f"star_check.{s.name}").schema.simpleString() == s.schema.simpleString() for s in specs)
    assert spark.table("star_check.songplays").count() == 0
