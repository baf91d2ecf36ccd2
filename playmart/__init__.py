"""playmart: listening-activity ETL on Spark.

Builds star schemas (songplays, users, songs, artists, time) from a song
catalogue and activity logs under three load profiles, and keyed lookup
tables that answer session and listener questions.  Everything is expressed
with the DataFrame API so that Catalyst plans the joins, aggregations and
shuffles.

Subpackages:

* ``functions``  column expressions: play filters, lenient casts, epoch and
  calendar conversions, byte-width truncation.
* ``sources``    readers for JSON logs, the song file tree, CSV exports,
  typed staging loads, arrival positions and load counts.
* ``operators``  reusable table operators: song matching, anti-joins,
  upserts, surrogate ids, constraint checks, sinks and keyed tables.
* ``plans``      the table builds and end-to-end loads of each profile.
* ``streaming``  Structured Streaming ingest of arriving log and CSV files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
