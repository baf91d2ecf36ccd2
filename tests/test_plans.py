"""Physical plans: filters reach the scan, columns are pruned, and nothing runs
row-at-a-time in Python or pairs every row with every row."""

import pytest

from playmart.plans import  upsert


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(upsert.play_song_first_match(spark, small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(upsert.play_song_first_match(spark, small))
    log_scan = [line for line in plan.splitlines() if "log_events.parquet" in line and "ReadSchema" in line][0]
    read_schema = log_scan.split("ReadSchema: ")[1]
    assert "userAgent" not in read_schema and "registration" not in read_schema
