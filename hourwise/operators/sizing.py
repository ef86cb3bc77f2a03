"""Size-checked broadcast of lookup tables.

A side is broadcast only after counting it: fixed lookup tables (holiday
dates, vocabularies, split windows) are small by construction, but the count
proves it on every run. Above the limit the join stays a shuffle join, and
adaptive execution may still pick a broadcast from runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`broadcast(df)` when it has at most `limit` rows, else `df` unchanged."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
