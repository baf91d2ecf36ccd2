"""Shared SQL fragments for the equivalent DuckDB queries of this package.

Each job module states, next to its code, a plain SQL query over the input
tables (registered as views under their names) that computes the same
result; tests compare the Spark job with it.  These fragments are the
common table expressions those queries share.
"""

# Epoch milliseconds as a naive UTC timestamp keeping milliseconds.
TS_MS = "make_timestamp({c} * 1000)"
# Epoch milliseconds floored to whole seconds, as a naive UTC timestamp.
TS_S = "make_timestamp(({c} - (({c} % 1000) + 1000) % 1000) * 1000)"


def ts_ms(c: str) -> str:
    return TS_MS.format(c=c)


def ts_s(c: str) -> str:
    return TS_S.format(c=c)


def parts(t: str, weekday: str) -> str:
    """Calendar-part columns of timestamp ``t`` plus a weekday expression."""
    return (
        f"CAST(hour({t}) AS INTEGER) AS hour, CAST(day({t}) AS INTEGER) AS day, "
        f"CAST(week({t}) AS INTEGER) AS week, CAST(month({t}) AS INTEGER) AS month, "
        f"CAST(year({t}) AS INTEGER) AS year, CAST({weekday} AS INTEGER) AS weekday"
    )


# JSON white space around a raw log line.
JSON_TRIM = "trim({c}, ' ' || chr(9) || chr(10) || chr(13))"

INTEGER_RE = "'[+-]?[0-9]+'"
DECIMAL_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def integer_text(c: str, t: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {INTEGER_RE}) THEN TRY_CAST(trim({c}) AS {t}) END"


def decimal_text(c: str, t: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {DECIMAL_RE}) THEN TRY_CAST(trim({c}) AS {t}) END"


def truncate_256(c: str) -> str:
    """Longest prefix of at most 256 UTF-8 bytes ending on a character boundary."""
    return (
        f"CASE WHEN {c} IS NULL OR strlen({c}) <= 256 THEN {c} ELSE "
        f"left({c}, CAST(list_max(list_filter(range(0, length({c}) + 1), "
        f"lambda k: strlen(left({c}, CAST(k AS BIGINT))) <= 256)) AS BIGINT)) END"
    )


KEYED_PLAYS = f"""
keyed_plays AS (
  SELECT file_name, line_no, TRY_CAST(userId AS BIGINT) AS user_id, {ts_ms('ts')} AS start_time,
         sessionId AS session_id, firstName AS first_name, lastName AS last_name, gender, level,
         location, userAgent AS user_agent, song, artist, length
  FROM log_events
  WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL
)"""

KEYED_SONGS = """
keyed_songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, title, artist_id, year, duration) AS rn
    FROM song_records WHERE song_id IS NOT NULL) WHERE rn = 1
)"""

KEYED_ARTISTS = """
keyed_artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, song_id) AS rn
    FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1
)"""


def best_match(songs: str, artists: str) -> str:
    return f"""
song_lookup AS (
  SELECT s.song_id, s.artist_id, s.title, a.name AS artist_name, s.duration
  FROM {songs} s JOIN {artists} a ON s.artist_id = a.artist_id
),
best_match AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
  FROM song_lookup GROUP BY title, artist_name, duration
)"""


FIRST_PLAYS = """
first_plays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, start_time, session_id ORDER BY file_name, line_no) AS rn
    FROM keyed_plays) WHERE rn = 1
)"""

KEYED_USERS = """
keyed_users AS (
  SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level FROM
    (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_name, line_no) AS rn
                    FROM keyed_plays) WHERE rn = 1) f
  JOIN
    (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) AS rn
                    FROM keyed_plays) WHERE rn = 1) l
  ON f.user_id = l.user_id
)"""

MATCHED_FACT = """
keyed_fact AS (
  SELECT row_number() OVER (ORDER BY p.start_time NULLS FIRST, p.user_id NULLS FIRST, p.session_id NULLS FIRST) - 1
           AS songplay_id,
         p.start_time, p.user_id, p.level, m.song_id, m.artist_id, p.session_id, p.location, p.user_agent
  FROM first_plays p LEFT JOIN best_match m
    ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
)"""

KEYED_STAR = (
    "WITH" + KEYED_PLAYS + "," + KEYED_SONGS + "," + KEYED_ARTISTS + ","
    + best_match("keyed_songs", "keyed_artists") + "," + FIRST_PLAYS + "," + MATCHED_FACT
)
