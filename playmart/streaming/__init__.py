"""Structured Streaming ingest of arriving log and CSV files.

Both jobs read a landing folder as a file stream (one file per trigger, in
arrival order) and merge each micro-batch with ``foreachBatch``.  Merges are
idempotent (anti-join or last-wins on a stored order key), so a micro-batch
replayed after a failure neither loses nor repeats rows, and the stream's
checkpoint records which files were consumed.
"""
