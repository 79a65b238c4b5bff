"""Event sessionization that handles hot keys with too many events to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import null_safe_join


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: str,
    distinct_col: str,
    min_events: int = 1,
) -> DataFrame:
    """Split each key's events into sessions wherever inactivity exceeds ``gap``, such as "30 minutes".

    Returns the sessions with at least ``min_events`` events: the keys, ``first_at``, ``last_at``, the event
    count (``total``) and the exact number of distinct non-null values in ``distinct_col`` (``distinct``).

    Events in one tumbling window (slot) of length ``gap`` always share a session. They are pre-aggregated per
    slot and the slots merged per day, so a key with continuous traffic sends one row per day to its task.
    """
    max_gap = F.expr(f"INTERVAL {gap}")
    slotted_events = events.select(
        *keys, time_col, distinct_col, F.window(time_col, gap)["start"].alias("slot")
    )
    slots = slotted_events.groupBy(*keys, "slot").agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("total"),
    )
    daily_sessions = _merge_spans(
        slots.withColumn("day", F.to_date("slot")), [*keys, "day"], max_gap
    )
    sessions = _merge_spans(daily_sessions, keys, max_gap).filter(
        F.col("total") >= min_events
    )

    session_slots = sessions.withColumn(
        "slot", F.explode(F.sequence("slot", "last_at", max_gap))
    )
    return (
        null_safe_join(slotted_events, session_slots, [*keys, "slot"])
        .groupBy(*keys, "first_at", "last_at", "total")
        .agg(F.count_distinct(distinct_col).alias("distinct"))
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: Column) -> DataFrame:
    """Merge each key's consecutive spans that are at most ``max_gap`` apart; ``slot`` is a span's first slot."""
    window = Window.partitionBy(*keys).orderBy("slot")
    return (
        spans.withColumn(
            "after_pause", F.col("first_at") - F.lag("last_at").over(window) > max_gap
        )
        .withColumn("pauses", F.count_if("after_pause").over(window))
        .groupBy(*keys, "pauses")
        .agg(
            F.min("slot").alias("slot"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("total").alias("total"),
        )
    )
