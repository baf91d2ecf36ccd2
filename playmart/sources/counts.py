"""Load report: records, files and plays of each raw input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.predicates import is_play


def _count(df: DataFrame, source: str, file_col: str, with_plays: bool) -> DataFrame:
    plays = F.count_if(is_play("page")).cast("bigint") if with_plays else F.lit(None).cast("bigint")
    return df.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(file_col).alias("files"),
        plays.alias("plays"),
    )


def load_counts(inputs: dict[str, tuple[DataFrame, str, bool]]) -> DataFrame:
    """One row per source: ``{name: (df, file column, counts plays)}``.

    Each input is scanned by a single aggregation (count, distinct files and
    a conditional play count), so only three columns are read.
    """
    parts = [_count(df, name, fcol, plays) for name, (df, fcol, plays) in inputs.items()]
    return reduce(DataFrame.unionByName, parts)
