"""Event-level transforms: play filters, typed casts, times, staging and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.casts import decimal_text, integer_text, whole_number_text
from playmart.functions.predicates import is_play
from playmart.functions.text import truncate_utf8
from playmart.functions.time import (
    calendar_parts as parts_of, epoch_ms_to_seconds, epoch_ms_to_timestamp, weekday_mon0, weekday_sun0,
    weekday_sun1,
)
from playmart.operators.sinks import read_parquet, write_partitioned
from playmart.operators.store import TableStore
from playmart.plans import equivalent_sql as _r
from playmart.plans.warehouse import QUARANTINE, STAGING_EVENTS, stage_lines
from playmart.schemas import CSV_FIELDS, TableSpec
from playmart.session import ensure_utc, work_path
from playmart.tables import read_table


def typed_csv(csv_events: DataFrame) -> DataFrame:
    """CSV text columns as typed columns; empty or unreadable values become null."""
    numeric = {
        "itemInSession": integer_text("itemInSession", "int"),
        "status": integer_text("status", "int"),
        "sessionId": integer_text("sessionId", "bigint"),
        "userId": integer_text("userId", "bigint"),
        "length": decimal_text("length", "float"),
        "registration": decimal_text("registration", "double"),
        "ts": whole_number_text("ts"),
    }
    return csv_events.select(
        "file_name", "line_no", *[numeric.get(c, F.col(c)).alias(c) for c in CSV_FIELDS]
    )


def filter_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log events that are song plays, all columns unchanged, repeats kept."""
    return read_table(spark, tables_dir, "log_events").where(is_play("page"))


def epoch_ms_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "log_events").select(
        "file_name", "line_no", "ts",
        epoch_ms_to_timestamp("ts").alias("ts_ms"),
        epoch_ms_to_seconds("ts").alias("ts_s"),
    )


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every distinct play time, with all three weekday numberings."""
    ensure_utc(spark)
    t = (
        read_table(spark, tables_dir, "log_events").where(is_play("page"))
        .select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    )
    parts = parts_of("start_time")
    return t.select(
        "start_time", *[c.alias(n) for n, c in parts.items()],
        weekday_mon0("start_time").alias("weekday_mon0"),
        weekday_sun0("start_time").alias("weekday_sun0"),
        weekday_sun1("start_time").alias("weekday_sun1"),
    )


def truncate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_records").select(
        "file_path", "song_id",
        *[truncate_utf8(c).alias(c) for c in ("title", "artist_name", "artist_location")],
    )


def cast_csv_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_csv(read_table(spark, tables_dir, "csv_events"))


def timestamp_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC calendar date of every play, from its time and not from its file's name."""
    ensure_utc(spark)
    plays = read_table(spark, tables_dir, "log_events").where(is_play("page"))
    return plays.select("file_name", "line_no", epoch_ms_to_timestamp("ts").alias("start_time")).withColumn(
        "play_date", F.to_date("start_time"))


def stage_log_json_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the typed staging table from raw log lines and read it back."""
    ensure_utc(spark)
    store = TableStore(spark, work_path(spark, "staging"))
    validate_lines(store, read_table(spark, tables_dir, "log_lines"))
    return store.read(STAGING_EVENTS)


def raw_log_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid lines to staging and the rest to a quarantine; return the quarantine."""
    ensure_utc(spark)
    store = TableStore(spark, work_path(spark, "validation"))
    validate_lines(store, read_table(spark, tables_dir, "log_lines"))
    return store.read(QUARANTINE)


LINE_COUNTS = TableSpec(
    "line_counts", T.StructType([T.StructField("kind", T.StringType()), T.StructField("lines", T.LongType())]), key=("kind",),
)


def validate_lines(store: TableStore, lines: DataFrame) -> None:
    """Replace staging, quarantine and the report of how many lines went to each, in one commit."""
    with store.commit():
        counts = stage_lines(store, lines)
        store.replace(LINE_COUNTS, store.spark.createDataFrame([("valid", counts["staged"]), ("quarantined", counts["quarantined"])], LINE_COUNTS.schema))


PLAY_TIMES = T.StructType([
    T.StructField("start_time", T.TimestampType()), T.StructField("user_id", T.StringType()),
    T.StructField("level", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


def sink_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays written by year and month of their time, replacing the dataset; read back."""
    ensure_utc(spark)
    plays = read_table(spark, tables_dir, "log_events").where(is_play("page")).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
    ).withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    path = work_path(spark, "plays-by-month")
    write_partitioned(plays, path, ["year", "month"])
    return read_parquet(spark, path, PLAY_TIMES)


# ---- equivalent SQL (DuckDB, input tables as views) --------------------------------

FILTER_PLAYS_SQL = "SELECT * FROM log_events WHERE page = 'NextSong'"
TIMESTAMP_TO_DATE_SQL = f"""
SELECT file_name, line_no, {_r.ts_ms('ts')} AS start_time, CAST({_r.ts_ms('ts')} AS DATE) AS play_date
FROM log_events WHERE page = 'NextSong'"""
EPOCH_MS_TIMESTAMPS_SQL = f"""
SELECT file_name, line_no, ts, {_r.ts_ms('ts')} AS ts_ms, {_r.ts_s('ts')} AS ts_s FROM log_events"""
CALENDAR_PARTS_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday_mon0,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday_sun0, CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday_sun1
FROM (SELECT DISTINCT {_r.ts_ms('ts')} AS start_time FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL)"""
TRUNCATE_COLUMNS_SQL = f"""
SELECT file_path, song_id, {_r.truncate_256('title')} AS title, {_r.truncate_256('artist_name')} AS artist_name,
       {_r.truncate_256('artist_location')} AS artist_location
FROM song_records"""
_WHOLE_TS = (
    f"coalesce({_r.integer_text('ts')}, CASE WHEN floor({_r.decimal_text('ts')}) = {_r.decimal_text('ts')} "
    f"AND abs({_r.decimal_text('ts')}) < 9.2e18 THEN CAST({_r.decimal_text('ts')} AS BIGINT) END)"
)
CAST_CSV_COLUMNS_SQL = f"""
SELECT file_name, line_no, artist, auth, firstName, gender, {_r.integer_text('itemInSession', 'INTEGER')} AS itemInSession,
       lastName, {_r.decimal_text('length', 'FLOAT')} AS length, level, location, method, page,
       {_r.decimal_text('registration')} AS registration, {_r.integer_text('sessionId')} AS sessionId, song,
       {_r.integer_text('status', 'INTEGER')} AS status, {_WHOLE_TS} AS ts, {_r.integer_text('userId')} AS userId
FROM csv_events"""
SINK_PARQUET_PARTITIONED_SQL = f"""
SELECT {_r.ts_ms('ts')} AS start_time, userId AS user_id, level,
       CAST(year({_r.ts_ms('ts')}) AS INTEGER) AS year, CAST(month({_r.ts_ms('ts')}) AS INTEGER) AS month
FROM log_events WHERE page = 'NextSong'"""
