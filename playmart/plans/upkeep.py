"""Looking at a load's star tables, and starting them over."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.keyed import preview
from playmart.operators.store import TableStore
from playmart.plans import equivalent_sql as _r
from playmart.plans import upsert
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.session import work_path

#: Each star table with the order in which it is looked at.
PREVIEW_ORDER = {SONGPLAYS: upsert.PLAY_KEY, USERS: ["user_id"], SONGS: ["song_id"], ARTISTS: ["artist_id"], TIME: ["start_time"]}
RESET_COLUMNS = "table_name string, column_name string, position int, data_type string, rows_before bigint, rows_after bigint"


def preview_star(store: TableStore, rows: int) -> DataFrame:
    """The first rows of each star table in key order, with their position and the table's size."""
    parts = []
    for spec, order in PREVIEW_ORDER.items():
        table = store.read(spec)
        first = preview(table, order, rows).withColumn("position", F.row_number().over(Window.orderBy(*order)))
        parts.append(first.select(F.lit(spec.name).alias("table_name"), "position", F.lit(table.count()).cast("bigint").alias("table_rows"), *spec.columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def reset_star(store: TableStore, database: str) -> list[tuple]:
    """Start the star tables over; (table, column, position, type, rows before, rows after) as SQL users see them."""
    spark = store.spark
    specs = list(PREVIEW_ORDER)
    for spec in specs:
        store.create_empty(spec)
    store.register(database, specs)
    before = {s.name: spark.table(f"`{database}`.`{s.name}`").count() for s in specs}
    store.reset(specs)
    report = []
    for spec in specs:
        table = spark.table(f"`{database}`.`{spec.name}`")
        after = table.count()
        report += [(spec.name, f.name, i, f.dataType.simpleString(), before[spec.name], after) for i, f in enumerate(table.schema, 1)]
    return report


# ---- jobs over an input folder -------------------------------------------------


def preview_tables(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """Load the keyed star tables and return the first rows of each."""
    return preview_star(upsert.load_keyed_star_into(spark, tables_dir, work_path(spark, "preview")), rows)


def schema_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the keyed star tables, start them over and report each column and the rows before and after."""
    store = upsert.load_keyed_star_into(spark, tables_dir, work_path(spark, "reset"))
    database = f"star_{uuid.uuid4().hex[:12]}"
    try:
        report = reset_star(store, database)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    return spark.createDataFrame(report, RESET_COLUMNS)


# ---- equivalent SQL (DuckDB, input tables as views) --------------------------------

_STAR_TIMES = f"""
keyed_time AS (
  SELECT start_time, {_r.parts('start_time', 'isodow(start_time) - 1')}
  FROM (SELECT DISTINCT {_r.ts_ms('ts')} AS start_time FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL)
)"""
_SOURCES = {SONGPLAYS: "keyed_fact", USERS: "keyed_users", SONGS: "keyed_songs", ARTISTS: "keyed_artists", TIME: "keyed_time"}


def _first_rows(spec, table: str) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in PREVIEW_ORDER[spec])
    return (f"SELECT '{spec.name}' AS table_name, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, "
            f"count(*) OVER () AS table_rows, {', '.join(spec.columns)} FROM {table} QUALIFY position <= 5")


PREVIEW_TABLES_SQL = _r.KEYED_STAR + "," + _r.KEYED_USERS + "," + _STAR_TIMES + "\n" + "\nUNION ALL BY NAME ".join(
    f"({_first_rows(spec, table)})" for spec, table in _SOURCES.items())
_SQL_TYPES = "(VALUES " + ", ".join(
    f"('{s.name}', '{f.name}', {i}, '{f.dataType.simpleString()}')" for s in _SOURCES for i, f in enumerate(s.schema, 1)
) + ") AS c(table_name, column_name, position, data_type)"
SCHEMA_RESET_SQL = _r.KEYED_STAR + "," + _r.KEYED_USERS + "," + _STAR_TIMES + f""",
sizes AS ({' UNION ALL '.join(f"SELECT '{s.name}' AS table_name, count(*) AS rows_before FROM {t}" for s, t in _SOURCES.items())})
SELECT table_name, column_name, position, data_type, rows_before, CAST(0 AS BIGINT) AS rows_after
FROM {_SQL_TYPES} JOIN sizes USING (table_name)"""
