"""Keep the session-playlist lookup table current as CSV event files arrive.

Upserts on immutable files are merged on read: every micro-batch appends its
rows (reduced to the last row per key within the batch) together with their
arrival position, so a write costs in proportion to the batch, not the table.
The table's content is the row last in arrival order per key over all stored
rows; a compaction every few batches rewrites that content as a new
committed version, which bounds how much a reader has to merge.  Appending
the same micro-batch twice (a replay after a failure) changes nothing,
because identical rows collapse in the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.store import TableStore
from playmart.plans import serving
from playmart.schemas import CSV_FIELDS, TableSpec
from playmart.sources.files import CSV_READ_OPTIONS
from playmart.sources.positions import qualified_uri, relative_path, with_file_position

KEY = ["sessionId", "userId", "itemInSession"]
VALUES = ["firstName", "lastName", "artist", "song"]
ORDER = ["file_name", "line_no"]

# The stored table keeps each row's arrival position so that a later insert
# wins however micro-batches are replayed.
PLAYLIST_STATE = TableSpec(
    "song_playlist_session",
    T.StructType(list(serving.PLAYLIST_SESSION.fields)
                 + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]),
    key=tuple(KEY),
)


def last_per_key(rows: DataFrame) -> DataFrame:
    """The row last in (file_name, line_no) order for each key, keeping that position."""
    return (
        rows.groupBy(*KEY)
        .agg(F.max(F.struct(*ORDER, *VALUES)).alias("_last"))
        .select(*KEY, *[F.col(f"_last.{c}").alias(c) for c in VALUES + ORDER])
    )


def current_playlist(store: TableStore) -> DataFrame:
    """The table as it stands: stored rows merged, the last insert winning per key."""
    return last_per_key(store.read(PLAYLIST_STATE)).select(*serving.PLAYLIST_SESSION.fieldNames())


def start_playlist_upsert(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                          available_now: bool = True, processing_time: str = "1 minute",
                          compact_every: int = 8, files_per_trigger: int = 100):
    store = TableStore(spark, store_root)
    store.create_empty(PLAYLIST_STATE)
    root_uri = qualified_uri(spark, landing)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_FIELDS])
    rows = (
        spark.readStream.schema(schema)
        .options(**CSV_READ_OPTIONS, recursiveFileLookup="true", mode="FAILFAST")
        .option("maxFilesPerTrigger", files_per_trigger)
        .csv(landing)
        .select("*",
                F.col("_metadata.file_path").alias("_file_path"),
                F.col("_metadata.file_block_start").alias("_split_start"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is a plain scan here, so the per-split counter can be projected.
        batch = batch.withColumn("_row_mid", F.monotonically_increasing_id())
        positioned = with_file_position(batch, "_pos").select(
            relative_path("_file_path", root_uri).alias("file_name"),
            (F.col("_pos") + F.lit(2)).cast("int").alias("line_no"),
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_FIELDS],
        )
        typed = serving.playlist_rows(serving.extract(positioned))
        store.append(PLAYLIST_STATE, last_per_key(typed))
        if (batch_id + 1) % compact_every == 0:
            store.replace(PLAYLIST_STATE, last_per_key(store.read(PLAYLIST_STATE)))

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def upsert_until_caught_up(spark: SparkSession, landing: str, store_root: str, checkpoint: str) -> DataFrame:
    query = start_playlist_upsert(spark, landing, store_root, checkpoint, available_now=True)
    query.awaitTermination()
    return current_playlist(TableStore(spark, store_root))
