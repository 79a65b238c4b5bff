"""Survey weighting: weight respondents to the workforce population, or a sample to all respondents.

``targets`` holds the known workforce size (``population``) per edition, question and option.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.stats import Z_95, percent
from tallylake.functions.text import is_not_blank
from tallylake.operators import sampling
from tallylake.operators.frequencies import sum_counts_by, count_by
from tallylake.operators.joins import null_safe_join
from tallylake.operators.raking import rake
from tallylake.plans.answers import answer_counts
from tallylake.questionnaire import EDITION, SINGLE_CHOICE_QUESTIONS
from tallylake.sources.storage import materialize

RAKING_MARGINS = ("genero", "regiao", "nivel_ensino")
RAKING_SWEEPS = 25
SAMPLE_FRACTION = Fraction(1, 10)


def raking_weights(gold: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute raking weights for each edition's respondents by gender, region and education level.

    Runs 25 iterations of iterative proportional fitting over the three margins. Weights are not trimmed.
    Respondents with an answer that has no target get no weight.
    """
    cells = count_by(gold, EDITION, *RAKING_MARGINS)
    for question in RAKING_MARGINS:
        cells = cells.join(
            _get_targets(targets, question, f"{question}_target"), [EDITION, question]
        )
    return rake(cells, EDITION, RAKING_MARGINS, RAKING_SWEEPS)


def weighted_topline(gold: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the unweighted and raked share of each answer to the nine single-choice questions.

    Both shares use the same base, so they differ only by weighting: respondents who answered the question
    and have a weight, i.e. whose gender, region and education level all have a target.
    ``margin_pct`` is the 95% margin of error of the raked share, treating the weights as fixed.
    ``effective_base`` is Kish's effective sample size: the size of an equally precise unweighted sample.
    """
    weights = raking_weights(gold, targets).drop("total")
    counts = null_safe_join(
        answer_counts(gold, SINGLE_CHOICE_QUESTIONS, *RAKING_MARGINS),
        weights,
        [EDITION, *RAKING_MARGINS],
    )
    answers = counts.groupBy(EDITION, "question", "answer").agg(
        F.sum("total").alias("total"),
        F.sum(F.col("total") * F.col("weight")).alias("people"),
        F.sum(F.col("total") * F.col("weight") ** 2).alias("squares"),
    )
    answers = materialize(answers, "weighted-answers")
    bases = answers.groupBy(EDITION, "question").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("total", "people", "squares"))
    )

    share = F.col("people") / F.col("all_people")
    variance_numerator = (
        F.col("squares") * (1 - share) ** 2
        + (F.col("all_squares") - F.col("squares")) * share**2
    )
    return null_safe_join(answers, bases, [EDITION, "question"]).select(
        EDITION,
        "question",
        "answer",
        "total",
        percent("total", "all_total").alias("raw_pct"),
        (100 * share).alias("weighted_pct"),
        percent(Z_95 * F.sqrt(variance_numerator), "all_people").alias("margin_pct"),
        (F.col("all_people") ** 2 / F.col("all_squares")).alias("effective_base"),
    )


def poststratified_shares(gold: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the share of each work model, both unweighted and post-stratified by regional workforce size."""
    region_key = [EDITION, "regiao"]
    counts = count_by(
        gold.filter(is_not_blank("modelo_trabalho")), *region_key, "modelo_trabalho"
    )
    strata = null_safe_join(
        sum_counts_by(counts, *region_key, name="respondents"),
        _get_targets(targets, "regiao", "population"),
        region_key,
    )
    bases = strata.groupBy(EDITION).agg(
        F.sum("respondents").alias("base"), F.sum("population").alias("workforce")
    )

    weighted_count = F.col("population") / F.col("respondents") * F.col("total")
    work_model_totals = (
        null_safe_join(counts, strata, region_key)
        .groupBy(EDITION, "modelo_trabalho")
        .agg(
            F.sum("total").alias("total"),
            F.sum(weighted_count).alias("estimated_people"),
        )
    )
    return null_safe_join(work_model_totals, bases, [EDITION]).select(
        *work_model_totals.columns,
        percent("total", "base").alias("raw_pct"),
        percent("estimated_people", "workforce").alias("weighted_pct"),
    )


def stratified_sample(
    gold: DataFrame, fraction: Fraction = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, exact-size sample (10% by default) per edition and region, with sampling weights.

    ``gold`` must be read directly from Parquet, because rows are identified by their file position.
    """
    return sampling.stratified_sample(
        gold, [EDITION, "regiao"], fraction, sampling.file_position(gold), seed
    )


def _get_targets(targets: DataFrame, question: str, output_col: str) -> DataFrame:
    """Return the target population per edition and option, keeping the lowest ``target_id`` among duplicates."""
    by_option = targets.filter(F.col("question") == question).groupBy(
        EDITION, F.col("option_text").alias(question)
    )
    return by_option.agg(F.min_by("population", "target_id").alias(output_col))
