"""Keyed star schema ("upsert" profile).

Plays that match no song are kept with null ids, dimensions hold one row per
key (first record wins; a user's level follows their last play), and a
repeated load changes nothing.  Arrival order is (file_name, line_no) for
log events and (file_path, song_id) for song records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.predicates import digit_user_id, is_play
from playmart.functions.time import calendar_parts, epoch_ms_to_timestamp, weekday_mon0
from playmart.operators.ids import assign_dense_ids
from playmart.operators.matching import attach_first_match, first_by_order, song_artist_lookup
from playmart.operators.merge import insert_if_absent, new_keys, upsert_columns
from playmart.operators.store import TableStore, bucket_of
from playmart.plans import equivalent_sql as _r
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.session import ensure_utc, work_path
from playmart.tables import read_table

LOG_ORDER = ["file_name", "line_no"]
SONG_ORDER = ["file_path", "song_id"]
PLAY_KEY = ["user_id", "start_time", "session_id"]
PLAY_ATTRS = ["level", "location", "user_agent", "song", "artist", "length"]
MATCHED_ATTRS = ["level", "location", "user_agent", "song_id", "artist_id"]


def typed_plays(events: DataFrame) -> DataFrame:
    """All plays, typed: user_id bigint (null unless it is made of digits), start_time with ms."""
    return events.where(is_play("page")).select(
        "file_name", "line_no",
        digit_user_id("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("sessionId").alias("session_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level", "location",
        F.col("userAgent").alias("user_agent"),
        "song", "artist", "length",
    )


def keyed_plays(events: DataFrame) -> DataFrame:
    """Typed plays with a digit user id."""
    return typed_plays(events).where(F.col("user_id").isNotNull())


def song_rows(records: DataFrame) -> DataFrame:
    return records.select("file_path", "song_id", "title", "artist_id", "year", "duration")


def artist_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "file_path", "song_id", "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def build_songs(records: DataFrame) -> DataFrame:
    """One row per non-null song_id from its first record (every record of a file counts)."""
    return first_by_order(song_rows(records), ["song_id"], ["file_path"], ["title", "artist_id", "year", "duration"])


def build_artists(records: DataFrame) -> DataFrame:
    """One row per non-null artist_id from its first record."""
    return first_by_order(artist_rows(records), ["artist_id"], SONG_ORDER, ["name", "location", "latitude", "longitude"])


def build_users(plays: DataFrame) -> DataFrame:
    """Name and gender from a user's first play, level from the last (even if null)."""
    return upsert_columns(
        play_users_target(plays), plays, ["user_id"], LOG_ORDER,
        ["first_name", "last_name", "gender"], ["level"],
    )


def play_users_target(plays: DataFrame) -> DataFrame:
    """An empty users table with the right types (for building from nothing)."""
    return plays.sparkSession.createDataFrame([], USERS.schema)


def build_time(plays: DataFrame) -> DataFrame:
    """One row per distinct play start_time, weekday Monday 0 to Sunday 6."""
    t = plays.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    parts = calendar_parts("start_time")
    return t.select("start_time", *[c.alias(n) for n, c in parts.items()], weekday_mon0("start_time").alias("weekday"))


def first_play_per_key(plays: DataFrame, attributes: list[str] = PLAY_ATTRS) -> DataFrame:
    """One row per (user_id, start_time, session_id), attributes from the first play.

    A play without a session is a play like any other; one without a user or time is none.
    """
    return first_by_order(plays, PLAY_KEY, LOG_ORDER, attributes, nullable=("session_id",))


def batch_extent(plays: DataFrame) -> tuple[Column, list[int]]:
    """Whether a stored row's start_time lies in the batch's time range, and the user buckets the batch touches.

    Only rows in that range can share a key with the batch, and the range filter is
    pushed to the Parquet scan, where row-group statistics skip the files of
    other days (appends are sorted by start_time).  Bounds and buckets are one
    small aggregate brought to the driver.
    """
    bucket = F.when(F.col("user_id").isNotNull(), bucket_of(USERS))
    extent = plays.agg(F.min("start_time").alias("lo"), F.max("start_time").alias("hi"), F.collect_set(bucket).alias("buckets")).first()
    recent = F.lit(False) if extent["lo"] is None else F.col("start_time").between(F.lit(extent["lo"]), F.lit(extent["hi"]))
    return recent, sorted(extent["buckets"])


def match_plays(firsts: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Attach song_id and artist_id by the exact (title, artist name, duration) triple."""
    return attach_first_match(firsts, song_artist_lookup(songs, artists))


def build_songplays(plays: DataFrame, songs: DataFrame | None, artists: DataFrame | None, start_id: int = 0,
                    loaded: DataFrame | None = None, with_ids: bool = True) -> DataFrame:
    """Fact rows for the distinct plays not already in ``loaded``, with dense ids from ``start_id``.

    Without ``songs`` and ``artists``, the plays have their song_id and artist_id already.
    ``with_ids=False`` leaves songplay_id null, for questions that never read
    it: numbering costs a range shuffle and a checkpoint.
    """
    firsts = first_play_per_key(plays, PLAY_ATTRS if songs is not None else MATCHED_ATTRS)
    if loaded is not None:
        firsts = new_keys(firsts, loaded, PLAY_KEY, null_safe=("session_id",))
    matched = match_plays(firsts, songs, artists) if songs is not None else firsts
    if not with_ids:
        return matched.withColumn("songplay_id", F.lit(None).cast("bigint")).select(*SONGPLAYS.columns)
    order = [F.col(c).asc_nulls_first() for c in ("start_time", "user_id", "session_id")]
    return assign_dense_ids(matched, order, start_id).select(*SONGPLAYS.columns)


def load_catalogue(store: TableStore, records: DataFrame) -> None:
    """Add songs and artists whose key is new, each from its first record.

    A table that does not exist yet reads as empty and is created by its
    first append, so every table of the load exists afterwards.  Both tables
    are published in one commit.
    """
    with store.commit():
        _load_catalogue(store, records)


def _load_catalogue(store: TableStore, records: DataFrame) -> None:
    songs_added, _ = insert_if_absent(
        store.read(SONGS), song_rows(records), ["song_id"], ["file_path"], ["title", "artist_id", "year", "duration"]
    )
    store.append(SONGS, songs_added)
    artists_added, _ = insert_if_absent(
        store.read(ARTISTS), artist_rows(records), ["artist_id"], SONG_ORDER, ["name", "location", "latitude", "longitude"]
    )
    store.append(ARTISTS, artists_added)


def load_log_batch(store: TableStore, events: DataFrame) -> None:
    """Merge one batch of log events into users, time and songplays.

    Users are inserted or get their level replaced by their last play in the
    batch; time rows and plays are added only for new keys (plays compare
    session_id null-safe), and new plays get ids after the stored largest.
    The three tables are published in one commit, and loading a batch again
    adds nothing twice.
    """
    load_plays(store, typed_plays(events), store.read(SONGS), store.read(ARTISTS))


def load_plays(store: TableStore, all_plays: DataFrame, songs: DataFrame | None = None, artists: DataFrame | None = None) -> None:
    """``load_log_batch`` for typed plays; without a catalogue, they have their song_id and artist_id already."""
    with store.commit():
        _load_plays(store, all_plays, songs, artists)


def _load_plays(store: TableStore, all_plays: DataFrame, songs: DataFrame | None, artists: DataFrame | None) -> None:
    plays = all_plays.where(F.col("user_id").isNotNull())
    recent, touched = batch_extent(all_plays)
    users = upsert_columns(store.read(USERS, touched), plays, ["user_id"], LOG_ORDER,
                           ["first_name", "last_name", "gender"], ["level"])
    store.replace_buckets(USERS, users, touched)
    times = new_keys(build_time(all_plays), store.read(TIME).where(recent), ["start_time"])
    store.append(TIME, times.sortWithinPartitions("start_time"))
    fact = build_songplays(plays, songs, artists, store.next_id(SONGPLAYS, "songplay_id"), store.read(SONGPLAYS).where(recent))
    store.append(SONGPLAYS, fact.sortWithinPartitions("start_time"))


def load_keyed_star(store: TableStore, records: DataFrame, events: DataFrame) -> DataFrame:
    """Load the catalogue, then the logs, into the five keyed tables of ``store``.

    Null keys are never written, and running the load again with the same
    input leaves every table as it was.  Returns the songplays table.
    """
    with store.commit():
        load_catalogue(store, records)
        load_log_batch(store, events)
    return store.read(SONGPLAYS)


# ---- jobs over an input folder -------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "song_records"), read_table(spark, tables_dir, "log_events")


def upsert_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_songs(read_table(spark, tables_dir, "song_records"))


def upsert_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_artists(read_table(spark, tables_dir, "song_records"))


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_users(keyed_plays(read_table(spark, tables_dir, "log_events")))


def upsert_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_time(keyed_plays_all_users(read_table(spark, tables_dir, "log_events")))


def keyed_plays_all_users(events: DataFrame) -> DataFrame:
    """Play start times of every play, whatever its user id."""
    return events.where(is_play("page")).select(epoch_ms_to_timestamp("ts").alias("start_time"))


def upsert_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, events = _inputs(spark, tables_dir)
    return build_songplays(keyed_plays(events), build_songs(records), build_artists(records))


def song_artist_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song with its artist: the triple that identifies plays."""
    records = read_table(spark, tables_dir, "song_records")
    return song_artist_lookup(build_songs(records), build_artists(records))


def play_song_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play (repeats included) with the one song it names, or nulls."""
    records, events = _inputs(spark, tables_dir)
    plays = events.where(is_play("page")).select("file_name", "line_no", "song", "artist", "length")
    matched = attach_first_match(plays, song_artist_lookup(build_songs(records), build_artists(records)))
    return matched.select("file_name", "line_no", "song_id", "artist_id")


def upsert_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the keyed star schema into a fresh store and return its songplays."""
    records, events = _inputs(spark, tables_dir)
    store = TableStore(spark, work_path(spark, "keyed-star"))
    return load_keyed_star(store, records, events)


def load_keyed_star_into(spark: SparkSession, tables_dir: str, root: str) -> TableStore:
    """Run the keyed load into the store at ``root`` (reusable; a rerun changes nothing)."""
    records, events = _inputs(spark, tables_dir)
    store = TableStore(spark, root)
    load_keyed_star(store, records, events)
    return store


# ---- equivalent SQL (DuckDB, input tables as views) --------------------------------

UPSERT_SONGS_SQL = "WITH" + _r.KEYED_SONGS + " SELECT * FROM keyed_songs"
UPSERT_ARTISTS_SQL = "WITH" + _r.KEYED_ARTISTS + " SELECT * FROM keyed_artists"
UPSERT_USERS_SQL = "WITH" + _r.KEYED_PLAYS + "," + _r.KEYED_USERS + " SELECT * FROM keyed_users"
UPSERT_TIME_SQL = f"""
SELECT start_time, {_r.parts('start_time', 'isodow(start_time) - 1')}
FROM (SELECT DISTINCT {_r.ts_ms('ts')} AS start_time FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL)
"""
UPSERT_SONGPLAYS_SQL = _r.KEYED_STAR + " SELECT * FROM keyed_fact"
SONG_ARTIST_LOOKUP_SQL = (
    "WITH" + _r.KEYED_SONGS + "," + _r.KEYED_ARTISTS + "," + _r.best_match("keyed_songs", "keyed_artists")
    + " SELECT song_id, artist_id, title, artist_name, duration FROM song_lookup"
)
PLAY_SONG_FIRST_MATCH_SQL = (
    "WITH" + _r.KEYED_SONGS + "," + _r.KEYED_ARTISTS + "," + _r.best_match("keyed_songs", "keyed_artists")
    + """ SELECT e.file_name, e.line_no, m.song_id, m.artist_id
    FROM (SELECT * FROM log_events WHERE page = 'NextSong') e
    LEFT JOIN best_match m ON e.song = m.title AND e.artist = m.artist_name AND e.length = m.duration"""
)
