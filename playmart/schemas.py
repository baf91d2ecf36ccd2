"""Input schemas and the declared shape of every output table.

A table is described once (columns, key, not-null columns, partition
columns); readers, casts, constraint checks and empty-table creation all
derive from these descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 18 fields of one activity-log event, in the order the log files write them.
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

# The 17 header columns of a CSV event export (the log fields without userAgent).
CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userId",
]

# The 10 fields of one song record.
SONG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude",
    "artist_location", "artist_name", "song_id", "title", "duration", "year",
]

_LOG_TYPES = {
    "itemInSession": T.LongType(), "sessionId": T.LongType(), "ts": T.LongType(),
    "status": T.IntegerType(), "length": T.DoubleType(), "registration": T.DoubleType(),
}

LOG_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, _LOG_TYPES.get(f, T.StringType()), True) for f in LOG_FIELDS]
)

_SONG_TYPES = {
    "num_songs": T.IntegerType(), "artist_latitude": T.DoubleType(),
    "artist_longitude": T.DoubleType(), "duration": T.DoubleType(), "year": T.IntegerType(),
}

SONG_RECORD_SCHEMA = T.StructType(
    [T.StructField(f, _SONG_TYPES.get(f, T.StringType()), True) for f in SONG_FIELDS]
)

CSV_EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in CSV_FIELDS])

# Typed staging columns for raw log lines: integer ids where the warehouse declares them.
_STAGED_TYPES = {
    "itemInSession": T.IntegerType(), "status": T.IntegerType(), "sessionId": T.LongType(),
    "ts": T.LongType(), "userId": T.LongType(), "length": T.DoubleType(),
    "registration": T.DoubleType(),
}
STAGED_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, _STAGED_TYPES.get(f, T.StringType()), True) for f in LOG_FIELDS]
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = field(default=())
    #: Parts by hash of the key in which the table is stored, each replaced on its own.
    buckets: int = 1

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()

SONGPLAYS = TableSpec(
    "songplays",
    _struct(("songplay_id", L), ("start_time", TS), ("user_id", L), ("level", S),
            ("song_id", S), ("artist_id", S), ("session_id", L), ("location", S),
            ("user_agent", S)),
    key=("songplay_id",),
)
USERS = TableSpec(
    "users",
    _struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    key=("user_id",),
    buckets=8,
)
SONGS = TableSpec(
    "songs",
    _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)),
    key=("song_id",),
)
ARTISTS = TableSpec(
    "artists",
    _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    key=("artist_id",),
)
TIME = TableSpec(
    "time",
    _struct(("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
            ("year", I), ("weekday", I)),
    key=("start_time",),
)

STAR_TABLES = {t.name: t for t in (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)}

# Constraints the warehouse declares: primary keys, and these not-null columns.
WAREHOUSE_NOT_NULL = {
    "songplays": ("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
    "users": ("user_id",),
    "songs": ("song_id", "artist_id"),
    "artists": ("artist_id",),
    "time": ("start_time",),
}
