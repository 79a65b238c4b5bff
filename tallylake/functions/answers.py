"""Business rules for survey answers: latest edition, pay bands, high pay and generative AI use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.expressions import evaluate_once
from tallylake.questionnaire import AI_USE, EDITION, LATEST_EDITION_PREFIX

# Substrings that identify the first band above R$ 16,000, the open-ended top band, and no AI use.
FIRST_HIGH_BAND = "16.001"
OPEN_BAND_MARKER = "acima de"
NO_AI_USE = "Não utilizo"

# Labels of the two groups in the AI reports.
AI_NON_USER = "Não usa"
AI_USER = "Usa IA"

HIGH_PAY_FLOOR = 16_000


def in_latest_edition() -> Column:
    """Return true for rows in the latest edition. Enables partition pruning on the gold table."""
    return F.col(EDITION).startswith(LATEST_EDITION_PREFIX)


def has_high_pay(band: str = "faixa_salarial") -> Column:
    """Return whether the standard reports treat the band as high pay; false for a null band.

    This is a substring match, so it misses the bands between the first high band and the open-ended one.
    """
    return F.coalesce(
        F.col(band).contains(FIRST_HIGH_BAND)
        | F.lower(band).contains(OPEN_BAND_MARKER),
        F.lit(False),
    )


def parse_pay_band(band: str = "faixa_salarial") -> Column:
    """Parse a pay band label into ``struct<low, high>``, or null if it cannot be parsed.

    The lowest band starts at 0 and the open-ended top band has a null ``high``.
    """

    def make_bounds(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.cast("double").alias("high"))

    def infer_bounds(amounts: Column) -> Column:
        first = F.get(amounts, 0)
        second = F.get(amounts, 1)
        num_amounts = F.array_size(amounts)
        return (
            F.when((num_amounts == 2) & (first < second), make_bounds(first, second))
            .when(
                (num_amounts == 1) & F.lower(band).contains(OPEN_BAND_MARKER),
                make_bounds(first, F.lit(None)),
            )
            .when((num_amounts == 1) & (first > 0), make_bounds(F.lit(0.0), first))
        )

    return evaluate_once(
        F.regexp_extract_all(F.replace(band, F.lit(".")), F.lit("[0-9]+"), 0).cast(
            "array<double>"
        ),
        infer_bounds,
    )


def band_midpoint(bounds: Column) -> Column:
    """Return the midpoint of a pay band, or its lower bound if it is open-ended."""
    return F.coalesce((bounds["low"] + bounds["high"]) / 2, bounds["low"])


def uses_ai(answer_col: str = AI_USE) -> Column:
    """Return true for any answer, even an empty one, that does not contain ``NO_AI_USE``; null for null input."""
    return ~F.col(answer_col).contains(NO_AI_USE)


def ai_status(answer_col: str = AI_USE) -> Column:
    """Map ``uses_ai`` to its report label; null for null input."""
    return F.when(uses_ai(answer_col), AI_USER).when(
        F.isnotnull(answer_col), AI_NON_USER
    )
