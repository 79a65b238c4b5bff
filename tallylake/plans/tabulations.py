"""Survey tabulations: toplines, banner crosstabs, cubes and breakdowns by role."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.answers import has_high_pay, uses_ai
from tallylake.functions.stats import percent
from tallylake.functions.text import (
    blank_to_null,
    empty_to_null,
    is_not_blank,
    parse_distinct_options,
)
from tallylake.operators.crosstabs import association, crosstabs
from tallylake.operators.frequencies import (
    sum_counts_by,
    share_matrix,
    count_by,
    top_k_per_group,
    with_parsed,
)
from tallylake.operators.joins import null_safe_join
from tallylake.plans.answers import answer_counts
from tallylake.questionnaire import (
    AI_USE,
    EDITION,
    LIST_QUESTIONS,
    MAIN_SENIORITY_LEVELS,
    MIN_RESPONDENTS,
    PLAUSIBLE_AGES,
    QUESTIONS,
    SINGLE_CHOICE_QUESTIONS,
)

BANNERS = ("genero", "cor_raca_etnia", "regiao", "senioridade")
CUBE_DIMENSIONS = (EDITION, "regiao", "senioridade", "genero")
LEVEL_COLUMNS = dict(
    zip(
        MAIN_SENIORITY_LEVELS,
        ("junior_pct", "pleno_pct", "senior_pct", "especialista_pct"),
    )
)


def topline_frequencies(gold: DataFrame) -> DataFrame:
    """Compute each answer's frequency as a share of the respondents who answered the question.

    A multi-select answer counts once per selected option. All questions are counted in a single scan.
    """
    options = F.when(
        F.col("question").isin(*LIST_QUESTIONS), parse_distinct_options("answer")
    ).otherwise(F.array("answer"))
    parsed_df = with_parsed(
        answer_counts(gold, QUESTIONS), "given", empty_to_null(options)
    )
    counts_df = sum_counts_by(
        parsed_df.withColumn("answer", F.explode("given")),
        EDITION,
        "question",
        "answer",
    )
    totals_df = sum_counts_by(parsed_df, EDITION, "question", name="answered")
    return null_safe_join(counts_df, totals_df, [EDITION, "question"]).withColumn(
        "pct", percent("total", "answered")
    )


def banner_crosstabs(gold: DataFrame) -> DataFrame:
    """Cross-tabulate each single-choice question by gender, race, region and seniority.

    ``representation`` is the answer's share in the segment divided by its overall share; 1 is parity.
    """
    pairs = [
        pair
        for pair in combinations(SINGLE_CHOICE_QUESTIONS, 2)
        if set(pair) & set(BANNERS)
    ]
    crosstabs_df = crosstabs(_single_choices(gold), EDITION, pairs)

    def build_banner_struct(banner_side: str, question_side: str) -> Column:
        return F.struct(
            F.col(f"column_{banner_side}").alias("banner"),
            F.col(banner_side).alias("segment"),
            F.col(f"column_{question_side}").alias("question"),
            F.col(question_side).alias("answer"),
            "total",
            F.col(f"total_{banner_side}").alias("base"),
            percent("total", f"total_{banner_side}").alias("pct"),
        )

    # A crosstab of two banner columns is computed once and emitted in both orientations.
    both_orientations = F.inline(
        F.array(build_banner_struct("a", "b"), build_banner_struct("b", "a"))
    )
    representation = (
        F.col("total") / F.col("total_a") * F.col("table_total") / F.col("total_b")
    )
    exploded_df = crosstabs_df.select(
        EDITION, both_orientations, representation.alias("representation")
    )
    return exploded_df.filter(F.col("banner").isin(*BANNERS))


def question_association(gold: DataFrame) -> DataFrame:
    """Compute chi-square and Cramer's V for every pair of single-choice questions in each edition."""
    crosstabs_df = crosstabs(
        _single_choices(gold), EDITION, list(combinations(SINGLE_CHOICE_QUESTIONS, 2))
    )
    rename_map = {
        "column_a": "question_a",
        "column_b": "question_b",
        "table_total": "total",
    }
    return association(crosstabs_df, EDITION).withColumnsRenamed(rename_map)


def segment_cube(gold: DataFrame) -> DataFrame:
    """Aggregate respondent count, high pay and AI use by edition, region, seniority and gender, with all subtotals.

    ``rolled_up`` is the bitmask of the rolled-up dimensions, which distinguishes a subtotal from a null answer.
    The sixteen grouping sets are computed from the finest-grained aggregate rather than from the input rows.
    """
    pre_aggregated_df = gold.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("total"),
        F.count_if(has_high_pay()).alias("high_pay"),
        F.count(AI_USE).alias("ai_answers"),
        F.count_if(uses_ai()).alias("ai_users"),
    )
    cube_df = pre_aggregated_df.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(
            F.sum(name).alias(name)
            for name in ("total", "high_pay", "ai_answers", "ai_users")
        ),
    )
    ai_pct = percent("ai_users", "ai_answers").alias("ai_pct")
    return cube_df.select(
        "rolled_up", *CUBE_DIMENSIONS, "total", "high_pay", "ai_answers", ai_pct
    )


def role_seniority_matrix(gold: DataFrame) -> DataFrame:
    """Return the seniority distribution per role and edition, pivoted to one percentage column per main level."""
    answered_df = gold.filter(is_not_blank("cargo") & is_not_blank("senioridade"))
    return share_matrix(answered_df, [EDITION, "cargo"], "senioridade", LEVEL_COLUMNS)


def edition_seniority_matrix(gold: DataFrame) -> DataFrame:
    """Return the seniority report in wide format for a stacked bar chart, with one row per edition."""
    return share_matrix(
        gold.filter(is_not_blank("senioridade")),
        [EDITION],
        "senioridade",
        LEVEL_COLUMNS,
    )


def top_roles_by_state(gold: DataFrame) -> DataFrame:
    """Return the ten most common roles per state and edition, with each role's share of the group total."""
    group_cols = [EDITION, "estado"]
    counts_df = count_by(
        gold.filter(is_not_blank("estado") & is_not_blank("cargo")),
        *group_cols,
        "cargo",
    )
    top_roles_df = null_safe_join(
        top_k_per_group(counts_df, group_cols, "cargo"),
        sum_counts_by(counts_df, *group_cols, name="base"),
        group_cols,
    )
    return top_roles_df.select(
        *group_cols, "place", "cargo", "total", percent("total", "base").alias("pct")
    )


def age_quartiles_by_role(gold: DataFrame) -> DataFrame:
    """Compute the exact mean and quartiles of ages 14 to 100 for each role and edition with at least ten such rows.

    The quartiles are computed from a histogram, which has one row per year of age regardless of group size.
    """
    histogram_df = count_by(
        gold.filter(is_not_blank("cargo") & F.col("idade").between(*PLAUSIBLE_AGES)),
        EDITION,
        "cargo",
        "idade",
    )
    quartiles = F.percentile("idade", [0.25, 0.5, 0.75], F.col("total"))
    stats_df = histogram_df.groupBy(EDITION, "cargo").agg(
        F.sum("total").alias("total"),
        (F.sum(F.col("idade") * F.col("total")) / F.sum("total")).alias("mean_age"),
        *(quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))),
    )
    return stats_df.filter(F.col("total") >= MIN_RESPONDENTS)


def _single_choices(gold: DataFrame) -> DataFrame:
    return gold.select(
        EDITION, *(blank_to_null(name).alias(name) for name in SINGLE_CHOICE_QUESTIONS)
    )
