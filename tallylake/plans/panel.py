"""Panel analyses that link respondents across editions by invitation token.

An id identifies a single respondent only if all its rows within an edition are identical. This allows
exact duplicates and excludes shared tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.expressions import null_safe_hash
from tallylake.functions.stats import percent, wilson_interval
from tallylake.functions.text import empty_to_null, is_not_blank, parse_distinct_options
from tallylake.operators.frequencies import (
    count_by,
    total_where,
    value_counts,
    with_group_total,
    with_parsed,
)
from tallylake.questionnaire import CLOUDS, EDITION, EDITION_NAMES, GOLD_COLUMNS
from tallylake.sources.storage import materialize

PANEL_EDITIONS = EDITION_NAMES[-2:]
RETENTION_SEGMENTS = ("genero", "regiao", "senioridade", "modelo_trabalho")


def build_panel(
    gold: DataFrame,
    answer_cols: Sequence[str],
    editions: Sequence[str] = PANEL_EDITIONS,
) -> DataFrame:
    """Return one row per non-blank id, with its answers from the two editions in ``before`` and ``after`` structs.

    A struct is null if the id has no rows or conflicting rows in that edition; ``returned`` indicates
    whether it has any row in the later edition. Conflicts are detected by comparing the min and max row
    hash, so each task shuffles one narrow row per id, regardless of how many rows share it.
    """
    earlier_edition, later_edition = editions
    responses_df = gold.filter(
        is_not_blank("id") & F.col(EDITION).isin(earlier_edition, later_edition)
    ).select(
        "id",
        EDITION,
        F.struct(null_safe_hash(GOLD_COLUMNS).alias("fingerprint"), *answer_cols).alias(
            "form"
        ),
    )

    def get_unique_response(edition: str) -> Column:
        response = F.when(F.col(EDITION) == edition, F.col("form"))
        return F.when(
            F.min(response)["fingerprint"] == F.max(response["fingerprint"]),
            F.min(response),
        )

    return responses_df.groupBy("id").agg(
        get_unique_response(earlier_edition).alias("before"),
        get_unique_response(later_edition).alias("after"),
        F.bool_or(F.col(EDITION) == later_edition).alias("returned"),
    )


def seniority_transitions(
    gold: DataFrame, editions: Sequence[str] = PANEL_EDITIONS
) -> DataFrame:
    """Count seniority transitions and role changes among respondents who answered in both editions."""
    role_changed = (
        is_not_blank("before.cargo")
        & is_not_blank("after.cargo")
        & (F.col("before.cargo") != F.col("after.cargo"))
    )
    transitions_df = (
        build_panel(gold, ["senioridade", "cargo"], editions)
        .filter(is_not_blank("before.senioridade") & is_not_blank("after.senioridade"))
        .groupBy(
            F.col("before.senioridade").alias("level_before"),
            F.col("after.senioridade").alias("level_after"),
        )
        .agg(
            F.count("*").alias("total"), F.count_if(role_changed).alias("changed_role")
        )
    )
    return with_group_total(
        materialize(transitions_df, "moves"), ["level_before"], "base"
    ).select(
        "level_before",
        "level_after",
        "total",
        percent("total", "base").alias("pct"),
        "changed_role",
    )


def panel_retention(
    gold: DataFrame, editions: Sequence[str] = PANEL_EDITIONS
) -> DataFrame:
    """Compute the retention rate and its 95% Wilson interval for each segment of the earlier edition.

    If retention differs between segments, findings about returning respondents do not generalize to everyone.
    """
    panel_df = (
        build_panel(gold, RETENTION_SEGMENTS, editions)
        .filter(F.isnotnull("before"))
        .select("returned", "before.*")
    )
    segments_df = (
        value_counts(panel_df, ["returned"], RETENTION_SEGMENTS, "question", "answer")
        .filter(is_not_blank("answer"))
        .groupBy("question", "answer")
        .agg(
            F.sum("total").alias("respondents"),
            total_where(F.col("returned")).alias("returned"),
        )
    )
    ci_lower, ci_upper = wilson_interval(F.col("returned"), F.col("respondents"))
    return segments_df.withColumns(
        {
            "pct": percent("returned", "respondents"),
            "low_pct": ci_lower,
            "high_pct": ci_upper,
        }
    )


def cloud_switching(
    gold: DataFrame, editions: Sequence[str] = PANEL_EDITIONS
) -> DataFrame:
    """Count the users each cloud ``kept``, ``lost`` and ``gained`` among those who listed clouds in both editions.

    Unlike a change in shares, this is not affected by differences in sample composition between editions.
    """
    panel_df = build_panel(gold, [CLOUDS], editions).select(
        F.col("before")[CLOUDS].alias("before"), F.col("after")[CLOUDS].alias("after")
    )
    transitions_df = count_by(panel_df.dropna(), "before", "after")
    for col_name in ("before", "after"):
        transitions_df = with_parsed(
            transitions_df, col_name, empty_to_null(parse_distinct_options(col_name))
        )

    used_before, used_after = (
        F.array_contains(col_name, F.col("cloud")) for col_name in ("before", "after")
    )
    return (
        transitions_df.withColumn("cloud", F.explode(F.array_union("before", "after")))
        .groupBy("cloud")
        .agg(
            total_where(used_before & used_after).alias("kept"),
            total_where(used_before & ~used_after).alias("lost"),
            total_where(~used_before & used_after).alias("gained"),
            percent(
                total_where(used_before & used_after), total_where(used_before)
            ).alias("kept_pct"),
        )
    )
