"""Answer counts shared by toplines, trends and codebook checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallylake.functions.text import is_not_blank
from tallylake.operators.frequencies import value_counts
from tallylake.questionnaire import EDITION


def answer_counts(
    gold: DataFrame, questions: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count rows (``total``) per edition, ``question`` and non-blank ``answer``; multi-select answers are not split."""
    return value_counts(
        gold, [EDITION, *group_cols], questions, "question", "answer"
    ).filter(is_not_blank("answer"))
