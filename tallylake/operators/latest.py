"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key; nulls sort lowest.

    Uses an aggregation rather than a window: every task emits one candidate per key, so a hot
    key's rows are never sorted in a single task, and it also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)
