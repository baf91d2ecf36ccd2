"""Play-to-song matching under the three profiles' rules.

* keyed profile: exact (title, artist name, duration) triple, one song per
  play (lowest song_id), unmatched plays kept with null ids;
* warehouse profile: title alone, every matching catalogue record;
* lake profile: title to songs, artist name to artists, each independently.

All are equi-joins; Catalyst chooses broadcast or sort-merge from statistics
and AQE re-plans at runtime, so no side is forced to broadcast (the catalogue
can be large).  Null keys never match in an equi-join, as required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, key: list[str], order: list[str], values: list[str],
                   nullable: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null key: the values of the first row in ``order``.

    Key columns listed in ``nullable`` may be null; nulls there are equal to each other.

    A grouped ``min`` over a struct led by the order columns; partial
    aggregation runs before the shuffle, so a hot key is reduced map-side
    instead of landing whole in one task.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order + values])).alias("_first")
    out = df.where(_all_not_null([k for k in key if k not in nullable])).groupBy(*key).agg(packed)
    return out.select(*key, *[F.col(f"_first.{v}").alias(v) for v in values])


def last_by_order(df: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the last row in ``order`` (nulls included)."""
    packed = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_last")
    return (
        df.where(_all_not_null(key))
        .groupBy(*key)
        .agg(packed)
        .select(*key, *[F.col(f"_last.{v}").alias(v) for v in values])
    )


def first_and_last_by_order(df: DataFrame, key: list[str], order: list[str], first_values: list[str],
                            last_values: list[str]) -> DataFrame:
    """One row per non-null key with ``first_values`` from its first row and
    ``last_values`` from its last row in ``order``, in a single aggregation."""
    first = F.min(F.struct(*[F.col(c) for c in order + first_values])).alias("_first")
    last = F.max(F.struct(*[F.col(c) for c in order + last_values])).alias("_last")
    return (
        df.where(_all_not_null(key))
        .groupBy(*key)
        .agg(first, last)
        .select(*key, *[F.col(f"_first.{v}").alias(v) for v in first_values],
                *[F.col(f"_last.{v}").alias(v) for v in last_values])
    )


def _all_not_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def song_artist_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs joined to their artists: (song_id, artist_id, title, artist_name, duration).

    ``songs`` has (song_id, title, artist_id, duration, ...) and ``artists``
    (artist_id, name, ...); both are one row per key.  Values are unchanged.
    """
    a = artists.select("artist_id", F.col("name").alias("artist_name"))
    return songs.select("song_id", "artist_id", "title", "duration").join(a, "artist_id").select(
        "song_id", "artist_id", "title", "artist_name", "duration"
    )


def best_match_per_triple(lookup: DataFrame) -> DataFrame:
    """One candidate per (title, artist_name, duration): the lowest song_id."""
    return (
        lookup.groupBy("title", "artist_name", "duration")
        .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
        .select(
            F.col("title").alias("_m_title"),
            F.col("artist_name").alias("_m_artist"),
            F.col("duration").alias("_m_duration"),
            F.col("_m.song_id").alias("song_id"),
            F.col("_m.artist_id").alias("artist_id"),
        )
    )


def attach_first_match(
    plays: DataFrame,
    lookup: DataFrame,
    song: str = "song",
    artist: str = "artist",
    length: str = "length",
) -> DataFrame:
    """Every play with the one song it names exactly, or null song_id and artist_id.

    The lookup is reduced to one row per triple first, so the left join can
    neither multiply nor drop plays.
    """
    m = best_match_per_triple(lookup)
    cond = (
        (plays[song] == m["_m_title"])
        & (plays[artist] == m["_m_artist"])
        & (plays[length] == m["_m_duration"])
    )
    return plays.join(m, cond, "left").drop("_m_title", "_m_artist", "_m_duration")


def title_pairs(plays: DataFrame, records: DataFrame, song: str = "song") -> DataFrame:
    """Each play paired with every catalogue record whose title equals its song.

    Unmatched plays give no row and nothing is deduplicated; the fan-out is
    the warehouse profile's semantics.
    """
    r = records.select(
        F.col("title").alias("_r_title"), F.col("song_id"), F.col("artist_id")
    )
    return plays.join(r, plays[song] == r["_r_title"], "inner").drop("_r_title")
