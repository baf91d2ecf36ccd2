"""Serving profile: denormalized lookup tables, one per question.

The CSV exports are cut to an eleven-column extract of rows that name an
artist; three tables are built from it, each one row per key where the row
last in (file_name, line_no) order wins, and stored by partition key with
rows sorted by clustering key (``operators.keyed``).  Lookups read one
bucket of a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.casts import decimal_text, integer_text
from playmart.functions.predicates import names_artist
from playmart.operators import keyed
from playmart.operators.matching import last_by_order
from playmart.operators.merge import upsert_last_wins
from playmart.plans import equivalent_sql as _r
from playmart.operators.sinks import read_csv_text, write_csv_quoted
from playmart.session import work_path
from playmart.tables import read_table

EXTRACT_COLS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                "location", "sessionId", "song", "userId"]
ORDER = ["file_name", "line_no"]

SONG_IN_SESSION = T.StructType([
    T.StructField("sessionId", T.LongType()), T.StructField("itemInSession", T.IntegerType()),
    T.StructField("artist", T.StringType()), T.StructField("song", T.StringType()),
    T.StructField("length", T.FloatType()),
])
PLAYLIST_SESSION = T.StructType([
    T.StructField("sessionId", T.LongType()), T.StructField("userId", T.LongType()),
    T.StructField("itemInSession", T.IntegerType()), T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()), T.StructField("artist", T.StringType()),
    T.StructField("song", T.StringType()),
])
SONG_HISTORY = T.StructType([
    T.StructField("song", T.StringType()), T.StructField("userId", T.LongType()),
    T.StructField("firstName", T.StringType()), T.StructField("lastName", T.StringType()),
])

# (schema, partition key, clustering key) of each lookup table
TABLES = {
    "song_in_session": (SONG_IN_SESSION, ["sessionId"], ["itemInSession"]),
    "song_playlist_session": (PLAYLIST_SESSION, ["sessionId", "userId"], ["itemInSession"]),
    "user_song_history": (SONG_HISTORY, ["song"], ["userId"]),
}


def extract(csv_events: DataFrame) -> DataFrame:
    """Rows that name an artist, cut to the eleven columns (text unchanged) plus
    file_name and line_no for arrival order."""
    return csv_events.where(names_artist("artist")).select(*ORDER, *EXTRACT_COLS)


def song_in_session_rows(ext: DataFrame) -> DataFrame:
    """Typed rows keyed by (sessionId, itemInSession), before deduplication."""
    return ext.select(
        *ORDER,
        integer_text("sessionId", "bigint").alias("sessionId"),
        integer_text("itemInSession", "int").alias("itemInSession"),
        "artist", "song",
        decimal_text("length", "float").alias("length"),
    ).where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())


def playlist_rows(ext: DataFrame) -> DataFrame:
    return ext.select(
        *ORDER,
        integer_text("sessionId", "bigint").alias("sessionId"),
        integer_text("userId", "bigint").alias("userId"),
        integer_text("itemInSession", "int").alias("itemInSession"),
        "firstName", "lastName", "artist", "song",
    ).where(F.col("sessionId").isNotNull() & F.col("userId").isNotNull() & F.col("itemInSession").isNotNull())


def history_rows(ext: DataFrame) -> DataFrame:
    return ext.select(
        *ORDER, "song", integer_text("userId", "bigint").alias("userId"), "firstName", "lastName",
    ).where(F.col("userId").isNotNull() & F.col("song").isNotNull())


_ROWS = {"song_in_session": song_in_session_rows, "song_playlist_session": playlist_rows,
         "user_song_history": history_rows}


def build_table(name: str, ext: DataFrame) -> DataFrame:
    """One row per key of the named lookup table; the last row in arrival order wins."""
    schema, pk, ck = TABLES[name]
    key = pk + ck
    values = [c for c in schema.fieldNames() if c not in key]
    return last_by_order(_ROWS[name](ext), key, ORDER, values).select(*schema.fieldNames())


def apply_batch(name: str, table: DataFrame, batch_ext: DataFrame) -> DataFrame:
    """The table after inserting a later batch: batch rows replace stored rows."""
    schema, pk, ck = TABLES[name]
    key = pk + ck
    values = [c for c in schema.fieldNames() if c not in key]
    return upsert_last_wins(table, _ROWS[name](batch_ext), key, ORDER, values).select(*schema.fieldNames())


def store_table(name: str, df: DataFrame, path: str, buckets: int = keyed.DEFAULT_BUCKETS) -> None:
    _, pk, ck = TABLES[name]
    keyed.write_keyed(df, path, pk, ck, buckets)


def read_stored(spark: SparkSession, name: str, path: str) -> DataFrame:
    return keyed.read_keyed(spark, path, TABLES[name][0])


# ---- lookups on stored tables ----------------------------------------------------


def song_at_position(stored: DataFrame, session: int, item: int, buckets: int = keyed.DEFAULT_BUCKETS) -> DataFrame:
    """Artist, song and length at one position of one session."""
    return keyed.lookup(stored, {"sessionId": session}, {"itemInSession": item}, buckets).select(
        "artist", "song", "length"
    )


def session_playlist(stored: DataFrame, user: int, session: int, buckets: int = keyed.DEFAULT_BUCKETS) -> DataFrame:
    """A user's session in play order (itemInSession is the position column)."""
    return (
        keyed.lookup(stored, {"sessionId": session, "userId": user}, None, buckets)
        .select("itemInSession", "artist", "song", "firstName", "lastName")
        .orderBy("itemInSession")
    )


def song_listeners(stored: DataFrame, song: str, buckets: int = keyed.DEFAULT_BUCKETS) -> DataFrame:
    """Every user who heard the song, in user-id order; namesakes stay separate rows."""
    return (
        keyed.lookup(stored, {"song": song}, None, buckets)
        .select("userId", "firstName", "lastName")
        .orderBy("userId")
    )


def busiest_key(table: DataFrame, key: list[str], tie_order: list[str]) -> dict:
    """The key value with the most rows (ties broken by ``tie_order`` ascending).
    Returns one small row to the driver."""
    row = (
        table.groupBy(*key).count()
        .orderBy(F.col("count").desc(), *[F.col(c).asc() for c in tie_order])
        .first()
    )
    return {} if row is None else {k: row[k] for k in key}


# ---- jobs over an input folder -------------------------------------------------


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract(read_table(spark, tables_dir, "csv_events"))


def filter_has_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV event rows that name an artist, all columns unchanged."""
    return read_table(spark, tables_dir, "csv_events").where(names_artist("artist"))


def serving_extract(spark: SparkSession, tables_dir: str, csv_out: str | None = None) -> DataFrame:
    ext = _extract(spark, tables_dir)
    if csv_out:
        write_csv_quoted(ext.select(*EXTRACT_COLS), csv_out)
    return ext


def serving_song_in_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_table("song_in_session", _extract(spark, tables_dir))


def serving_playlist_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_table("song_playlist_session", _extract(spark, tables_dir))


def serving_song_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_table("user_song_history", _extract(spark, tables_dir))


def _stored(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, int]:
    """Build and store one lookup table; return it with its recorded bucket count."""
    path = work_path(spark, name)
    store_table(name, build_table(name, _extract(spark, tables_dir)), path)
    return read_stored(spark, name, path), keyed.stored_buckets(spark, path)


def sink_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song-in-session table stored by bucket of sessionId, read back."""
    return _stored(spark, tables_dir, "song_in_session")[0]


def lookup_song_at_position(spark: SparkSession, tables_dir: str, session: int | None = None,
                            item: int | None = None) -> DataFrame:
    stored, buckets = _stored(spark, tables_dir, "song_in_session")
    if session is None:
        session = busiest_key(stored, ["sessionId"], ["sessionId"]).get("sessionId")
    if item is None:
        item = keyed.lookup(stored, {"sessionId": session}, None, buckets).agg(F.min("itemInSession")).first()[0]
    return song_at_position(stored, session, item, buckets)


def lookup_session_playlist(spark: SparkSession, tables_dir: str, user: int | None = None,
                            session: int | None = None) -> DataFrame:
    """A playlist; what is not given is chosen as the busiest among the rows that match what is."""
    stored, buckets = _stored(spark, tables_dir, "song_playlist_session")
    if user is None or session is None:
        given = stored if user is None else stored.where(F.col("userId") == user)
        given = given if session is None else given.where(F.col("sessionId") == session)
        top = busiest_key(given, ["sessionId", "userId"], ["sessionId", "userId"])
        user = top.get("userId") if user is None else user
        session = top.get("sessionId") if session is None else session
    return session_playlist(stored, user, session, buckets)


def lookup_song_listeners(spark: SparkSession, tables_dir: str, song: str | None = None) -> DataFrame:
    stored, buckets = _stored(spark, tables_dir, "user_song_history")
    if song is None:
        song = busiest_key(stored, ["song"], ["song"]).get("song")
    return song_listeners(stored, song, buckets)


def sink_csv_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extract as fully quoted CSV and read the files back as text."""
    path = work_path(spark, "extract-csv")
    write_csv_quoted(_extract(spark, tables_dir).select(*EXTRACT_COLS), path)
    return read_csv_text(spark, path, EXTRACT_COLS)


def serving_tables_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quoted extract and the three keyed tables; report their row counts."""
    root = work_path(spark, "serving")
    ext = _extract(spark, tables_dir).persist()
    try:
        write_csv_quoted(ext.select(*EXTRACT_COLS), f"{root}/extract")
        for name in TABLES:
            store_table(name, build_table(name, ext), f"{root}/{name}")
    finally:
        ext.unpersist()
    counts = [read_csv_text(spark, f"{root}/extract", EXTRACT_COLS).agg(
        F.lit("extract").alias("table_name"), F.count(F.lit(1)).alias("row_count"))]
    for name in TABLES:
        counts.append(read_stored(spark, name, f"{root}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---- equivalent SQL (DuckDB, input tables as views) --------------------------------

_EXTRACT = """
extract AS (
  SELECT file_name, line_no, artist, firstName, gender, itemInSession, lastName, length, level, location,
         sessionId, song, userId
  FROM csv_events WHERE artist IS NOT NULL AND artist <> ''
)"""
SERVING_EXTRACT_SQL = "WITH" + _EXTRACT + " SELECT * FROM extract"
FILTER_HAS_ARTIST_SQL = "SELECT * FROM csv_events WHERE artist IS NOT NULL AND artist <> ''"
SINK_CSV_QUOTED_SQL = "WITH" + _EXTRACT + " SELECT " + ", ".join(EXTRACT_COLS) + " FROM extract"

_SONG_IN_SESSION = "WITH" + _EXTRACT + f""",
typed AS (
  SELECT file_name, line_no, {_r.integer_text('sessionId')} AS sessionId,
         {_r.integer_text('itemInSession', 'INTEGER')} AS itemInSession, artist, song,
         {_r.decimal_text('length', 'FLOAT')} AS length
  FROM extract
),
song_in_session AS (
  SELECT sessionId, itemInSession, artist, song, length FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_name DESC, line_no DESC) AS rn
    FROM typed WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL) WHERE rn = 1
)"""
_PLAYLIST = "WITH" + _EXTRACT + f""",
typed AS (
  SELECT file_name, line_no, {_r.integer_text('sessionId')} AS sessionId, {_r.integer_text('userId')} AS userId,
         {_r.integer_text('itemInSession', 'INTEGER')} AS itemInSession, firstName, lastName, artist, song
  FROM extract
),
playlist AS (
  SELECT sessionId, userId, itemInSession, firstName, lastName, artist, song FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, userId, itemInSession
                                 ORDER BY file_name DESC, line_no DESC) AS rn
    FROM typed WHERE sessionId IS NOT NULL AND userId IS NOT NULL AND itemInSession IS NOT NULL) WHERE rn = 1
)"""
_HISTORY = "WITH" + _EXTRACT + f""",
typed AS (SELECT file_name, line_no, song, {_r.integer_text('userId')} AS userId, firstName, lastName FROM extract),
history AS (
  SELECT song, userId, firstName, lastName FROM (
    SELECT *, row_number() OVER (PARTITION BY song, userId ORDER BY file_name DESC, line_no DESC) AS rn
    FROM typed WHERE userId IS NOT NULL AND song IS NOT NULL) WHERE rn = 1
)"""
SERVING_SONG_IN_SESSION_SQL = _SONG_IN_SESSION + " SELECT * FROM song_in_session"
SERVING_PLAYLIST_SESSION_SQL = _PLAYLIST + " SELECT * FROM playlist"
SERVING_SONG_HISTORY_SQL = _HISTORY + " SELECT * FROM history"
LOOKUP_SONG_AT_POSITION_SQL = _SONG_IN_SESSION + """,
s AS (SELECT sessionId FROM song_in_session GROUP BY sessionId ORDER BY count(*) DESC, sessionId LIMIT 1),
i AS (SELECT min(itemInSession) AS item FROM song_in_session WHERE sessionId = (SELECT sessionId FROM s))
SELECT artist, song, length FROM song_in_session
WHERE sessionId = (SELECT sessionId FROM s) AND itemInSession = (SELECT item FROM i)"""
LOOKUP_SESSION_PLAYLIST_SQL = _PLAYLIST + """,
k AS (SELECT sessionId, userId FROM playlist GROUP BY sessionId, userId
      ORDER BY count(*) DESC, sessionId, userId LIMIT 1)
SELECT p.itemInSession, p.artist, p.song, p.firstName, p.lastName
FROM playlist p JOIN k ON p.sessionId = k.sessionId AND p.userId = k.userId ORDER BY p.itemInSession"""
LOOKUP_SONG_LISTENERS_SQL = _HISTORY + """,
t AS (SELECT song FROM history GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT h.userId, h.firstName, h.lastName FROM history h JOIN t ON h.song = t.song ORDER BY h.userId"""
SERVING_TABLES_BUILD_SQL = """
SELECT 'extract' AS table_name, (SELECT count(*) FROM (""" + SERVING_EXTRACT_SQL + """)) AS row_count
UNION ALL SELECT 'song_in_session', (SELECT count(*) FROM (""" + SERVING_SONG_IN_SESSION_SQL + """))
UNION ALL SELECT 'song_playlist_session', (SELECT count(*) FROM (""" + SERVING_PLAYLIST_SESSION_SQL + """))
UNION ALL SELECT 'user_song_history', (SELECT count(*) FROM (""" + SERVING_SONG_HISTORY_SQL + """))"""
