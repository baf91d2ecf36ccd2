"""Multiset comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "song_records", "log_events", "csv_events", "log_lines",
    "user_dim", "play_fact", "song_dim", "artist_dim",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if not os.path.exists(f"{tables_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else (int(v) if v.is_integer() and abs(v) < 2**53 else repr(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else (int(v) if v.is_integer() and abs(v) < 2**53 else repr(v))
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    # DuckDB's frames hold dates as midnights.
    return v if not hasattr(v, "isoformat") else pd.Timestamp(v).isoformat()


def rows(frame: pd.DataFrame) -> Counter:
    cols = list(frame.columns)
    out = Counter()
    for rec in frame.itertuples(index=False, name=None):
        out[tuple(_canon(x) for x in rec)] += 1
    return out, cols


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    got, got_cols = rows(spark_df.toPandas())
    want, want_cols = rows(duckdb_frame(tables_dir, sql))
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    missing = want - got
    extra = got - want
    return False, (
        f"spark {sum(got.values())} rows, duckdb {sum(want.values())}; "
        f"missing {sum(missing.values())} e.g. {list(missing)[:2]}; extra {sum(extra.values())} e.g. {list(extra)[:2]}"
    )
