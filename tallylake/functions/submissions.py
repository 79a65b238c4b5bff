"""Expressions that classify records in the form's live submission feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A respondent's latest submission sorts last by these columns; null timestamps sort first.
SUBMISSION_ORDER = ("submitted_at", "submission_id")
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def is_answer() -> Column:
    """Return true for a full form response."""
    return F.col("change_kind") == "answer"


def is_withdrawal() -> Column:
    """Return true for a request to delete the respondent's answers."""
    return F.col("change_kind") == "withdraw"


def is_late() -> Column:
    """Return true if the submission was received more than 24 hours after it was sent; null if either time is null."""
    return F.col("received_at") - F.col("submitted_at") > F.expr(LATENESS_THRESHOLD)


def classify_timeliness() -> Column:
    """Classify a submission as ``unknown``, ``clock_ahead`` (timestamped after receipt), ``late`` or ``on_time``."""
    return (
        F.when(F.isnull("submitted_at"), "unknown")
        .when(F.col("submitted_at") > F.col("received_at"), "clock_ahead")
        .when(is_late(), "late")
        .otherwise("on_time")
    )
