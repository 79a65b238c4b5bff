"""Trends across consecutive editions. In a comparison, the edition column holds the later edition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.answers import has_high_pay, uses_ai
from tallylake.functions.expressions import nested_literal
from tallylake.functions.stats import percent, two_proportion_z
from tallylake.functions.text import is_not_blank, split_list_answer
from tallylake.operators.frequencies import count_by, with_rank
from tallylake.operators.joins import null_safe_join
from tallylake.plans.answers import answer_counts
from tallylake.questionnaire import (
    AI_USE,
    EDITION,
    EDITION_NAMES,
    LANGUAGES,
    MAIN_SENIORITY_LEVELS,
    MEN,
    SINGLE_CHOICE_QUESTIONS,
    WOMEN,
)

_PERIODS = ("before", "after")


def headline_figures(gold: DataFrame) -> DataFrame:
    """Compute the executive summary metrics in a single scan, returning one row per edition.

    The shares of women, juniors and AI users use the same denominators as the standard reports. The others
    use the respondents who answered the question. A share is null if the edition did not ask the question.
    """

    def percent_matching(condition: Column, base_condition: Column) -> Column:
        return percent(F.count_if(condition), F.count_if(base_condition))

    def language_percent(language: str) -> Column:
        return percent_matching(
            F.array_contains("languages", language), is_not_blank(LANGUAGES)
        )

    by_edition = gold.withColumn("languages", split_list_answer(LANGUAGES)).groupBy(
        EDITION
    )
    return by_edition.agg(
        F.count("*").alias("total"),
        percent_matching(
            F.col("genero") == WOMEN, F.col("genero").isin(WOMEN, MEN)
        ).alias("women_pct"),
        percent_matching(
            F.col("senioridade") == MAIN_SENIORITY_LEVELS[0],
            is_not_blank("senioridade"),
        ).alias("junior_pct"),
        percent_matching(uses_ai(), F.isnotnull(AI_USE)).alias("ai_pct"),
        percent_matching(has_high_pay(), is_not_blank("faixa_salarial")).alias(
            "high_pay_pct"
        ),
        language_percent("Python").alias("python_pct"),
        language_percent("SQL").alias("sql_pct"),
    )


def share_change_between_editions(
    gold: DataFrame, editions: Sequence[str] = EDITION_NAMES
) -> DataFrame:
    """Compare each single-choice answer's share and rank between editions, with a z-score for the share change."""
    counts = answer_counts(gold, SINGLE_CHOICE_QUESTIONS)
    answers = _compare_consecutive_editions(
        with_rank(counts, [EDITION, "question"]),
        editions,
        ["question", "answer"],
        ["rank"],
    )
    comparison = null_safe_join(
        answers,
        _comparison_bases(counts, editions, ["question"]),
        [EDITION, "question"],
    )

    pct_before, pct_after = (
        percent(f"total_{period}", f"base_{period}") for period in _PERIODS
    )
    z_score = two_proportion_z(
        *(
            F.col(f"{measure}_{period}")
            for period in _PERIODS
            for measure in ("total", "base")
        )
    )
    return comparison.select(
        EDITION,
        "question",
        "answer",
        pct_before.alias("pct_before"),
        pct_after.alias("pct_after"),
        *(F.col(f"rank_{period}").cast("int") for period in _PERIODS),
        (pct_after - pct_before).alias("change_points"),
        z_score.alias("z_score"),
    )


def high_pay_change_decomposition(
    gold: DataFrame, editions: Sequence[str] = EDITION_NAMES
) -> DataFrame:
    """Decompose the change in the high-pay rate into a seniority mix effect and a within-level rate effect.

    Uses the Kitagawa decomposition: the effects of all levels sum to the overall change in percentage points.
    """
    counts = count_by(
        gold.filter(is_not_blank("senioridade")),
        EDITION,
        "senioridade",
        has_high_pay().alias("high"),
    )
    pay_counts = counts.withColumn(
        "hits", F.when(F.col("high"), F.col("total")).otherwise(0)
    )
    levels = _compare_consecutive_editions(
        pay_counts, editions, ["senioridade"], ["hits"]
    )
    levels = null_safe_join(levels, _comparison_bases(counts, editions, []), [EDITION])

    observed_rates = [
        percent(f"hits_{period}", f"total_{period}") for period in _PERIODS
    ]
    rate_before = F.coalesce(*observed_rates)
    rate_after = F.coalesce(*reversed(observed_rates))
    mix_before, mix_after = (
        F.col(f"total_{period}") / F.col(f"base_{period}") for period in _PERIODS
    )
    return levels.select(
        EDITION,
        "senioridade",
        rate_before.alias("rate_before"),
        rate_after.alias("rate_after"),
        ((mix_after - mix_before) * (rate_before + rate_after) / 2).alias("mix_effect"),
        ((rate_after - rate_before) * (mix_before + mix_after) / 2).alias(
            "rate_effect"
        ),
    )


def _compare_consecutive_editions(
    counts: DataFrame, editions: Sequence[str], keys: list[str], measures: list[str]
) -> DataFrame:
    """Sum each measure into ``<measure>_before`` and ``<measure>_after`` per key and pair of consecutive editions.

    If a key is missing from an edition, its ``total`` is 0 and the other measures are null.
    """
    periods_by_edition: dict[str, list[dict[str, str]]] = {}
    for pair in pairwise(editions):
        for edition, period in zip(pair, _PERIODS):
            periods_by_edition.setdefault(edition, []).append(
                {"later": pair[1], "side": period}
            )
    lookup = nested_literal(
        periods_by_edition, "map<string,array<struct<later:string,side:string>>>"
    )

    def sum_for_period(measure: str, period: str) -> Column:
        return F.sum(F.when(F.col("side") == period, F.col(measure)))

    return (
        counts.select("*", F.inline(F.try_element_at(lookup, EDITION)))
        .groupBy(F.col("later").alias(EDITION), *keys)
        .agg(
            *(
                F.zeroifnull(sum_for_period("total", period)).alias(f"total_{period}")
                for period in _PERIODS
            ),
            *(
                sum_for_period(name, period).alias(f"{name}_{period}")
                for name in measures
                for period in _PERIODS
            ),
        )
    )


def _comparison_bases(
    counts: DataFrame, editions: Sequence[str], keys: list[str]
) -> DataFrame:
    """Return the denominators ``base_before`` and ``base_after`` for comparisons with rows in both editions."""
    bases = _compare_consecutive_editions(counts, editions, keys, []).toDF(
        EDITION, *keys, "base_before", "base_after"
    )
    return bases.filter((F.col("base_before") > 0) & (F.col("base_after") > 0))
