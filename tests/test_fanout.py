"""Facts that hold many rows per play: the combinations are made after the last shuffle."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from playmart.operators.ids import reserve_ids

DAY = 1_700_000_000_000
EVENTS = "page string, ts long, userId string, level string, sessionId long, location string, userAgent string, song string, artist string, firstName string, lastName string, gender string"
RECORDS = "song_id string, title string, artist_id string, artist_name string, artist_location string, artist_latitude double, artist_longitude double, year int, duration double"


@pytest.fixture(scope="module")
def plays(spark):
    """Made-up plays: 40 users hear one title, the first of them in two sessions within a second."""
    rows = [("NextSong", DAY + 1000 * n, str(n), "free", n, "Here", "Agent", "Echo", "Duo", "A", "B", "F") for n in range(40)]
    rows += [("NextSong", DAY + 1, "0", "free", 99, "Here", "Agent", "Echo", "Duo", "A", "B", "F"),
             ("NextSong", DAY + 2, "0", "free", 99, "Here", "Agent", "Other", "Duo", "A", "B", "F")]
    return spark.createDataFrame(rows, EVENTS).cache()


@pytest.fixture(scope="module")
def records(spark):
    """Made-up songs: 30 of one title, the first of which is also filed under another title and twice."""
    rows = [(f"S{n:02d}", "Echo", f"A{n % 3}", "Duo", "", None, None, 0, 1.0) for n in range(30)]
    return spark.createDataFrame([*rows, rows[0], ("S00", "Other", "A0", "Duo", "", None, None, 0, 1.0)], RECORDS).cache()


def test_reserved_ids_have_no_gaps_over_blocks_and_null_times(spark):
    times = [None, *(dt.datetime(2024, 1, 1, 0, m % 7, m) for m in range(50))]
    df = spark.createDataFrame([(t, n % 4) for n, t in enumerate(times)], "t timestamp, n int")
    out = reserve_ids(df, F.floor(F.unix_seconds("t") / 60), [F.col("t").asc_nulls_first()], F.col("n"), 10, "id").orderBy(F.col("t").asc_nulls_first()).collect()
    expected = 10
    for row in out:
        assert row.id == expected
        expected += row.n
