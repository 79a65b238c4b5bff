"""Validation of answers against the codebook, which lists the options for each edition and question.

Answers are aggregated first, so every comparison runs once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.stats import percent
from tallylake.functions.text import normalize_spelling, is_not_blank, split_list_answer
from tallylake.operators.frequencies import sum_counts_by, count_by, with_parsed
from tallylake.operators.joins import null_safe_join
from tallylake.plans.answers import answer_counts
from tallylake.questionnaire import EDITION, LIST_QUESTIONS, SINGLE_CHOICE_QUESTIONS
from tallylake.sources.storage import materialize

MAX_EDIT_DISTANCE = 2

_QUESTION_KEY = [EDITION, "question"]


def off_codebook_answers(gold: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return the single-choice answers that are not in the codebook.

    ``repaired`` is the option that differs from the answer only in case, accents or surrounding whitespace.
    """
    options = (
        codebook.withColumn("folded", normalize_spelling("option_text"))
        .groupBy(*_QUESTION_KEY, "folded")
        .agg(
            F.collect_set("option_text").alias("listed"),
            F.min_by("option_text", "option_id").alias("repaired"),
        )
    )
    answers = answer_counts(gold, SINGLE_CHOICE_QUESTIONS).withColumn(
        "folded", normalize_spelling("answer")
    )
    is_unlisted = F.isnull("listed") | ~F.array_contains("listed", F.col("answer"))
    return (
        null_safe_join(answers, options, [*_QUESTION_KEY, "folded"], "left")
        .filter(is_unlisted)
        .drop("folded", "listed")
    )


def code_free_text_roles(gold: DataFrame, codebook: DataFrame) -> DataFrame:
    """Fuzzy-match each free-text job title to the nearest codebook role within two edits, ignoring case.

    An edit changes the length by at most one, so length is used as a blocking key to limit candidate pairs.
    """
    roles = (
        codebook.filter(F.col("question") == "cargo")
        .select(F.col("option_text").alias("listed_role"))
        .distinct()
    )
    roles = roles.withColumn("spelling", F.lower(F.trim("listed_role")))
    length_range = F.sequence(
        F.length("spelling") - MAX_EDIT_DISTANCE,
        F.length("spelling") + MAX_EDIT_DISTANCE,
    )
    titles = count_by(gold.filter(is_not_blank("cargo")), "cargo").withColumn(
        "typed", F.lower(F.trim("cargo"))
    )
    candidate_pairs = titles.withColumn("length", F.length("typed")).join(
        roles.withColumn("length", F.explode(length_range)), "length", "left"
    )
    scored = candidate_pairs.withColumn(
        "distance", F.levenshtein("typed", "spelling", MAX_EDIT_DISTANCE)
    )
    nearest = F.min(F.when(F.col("distance") >= 0, F.struct("distance", "listed_role")))
    best_matches = scored.groupBy("cargo", "total").agg(nearest.alias("nearest"))
    return best_matches.select(
        "cargo", "total", "nearest.listed_role", "nearest.distance"
    )


def answer_repairs(gold: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return unlisted single-choice answers that can be ``repaired`` by normalization, or else a fuzzy role match."""
    unlisted_answers = materialize(
        off_codebook_answers(gold, codebook), "unknown-answers"
    )
    titles = unlisted_answers.filter(F.col("question") == "cargo").select(
        F.col("answer").alias("cargo")
    )
    fuzzy_matches = code_free_text_roles(titles, codebook).select(
        F.lit("cargo").alias("question"), F.col("cargo").alias("answer"), "listed_role"
    )
    repaired = F.coalesce("repaired", "listed_role").alias("repaired")
    return (
        unlisted_answers.join(fuzzy_matches, ["question", "answer"], "left")
        .select(*_QUESTION_KEY, "answer", repaired)
        .dropna()
    )


def region_state_conflicts(gold: DataFrame, codebook: DataFrame) -> DataFrame:
    """Find state and region pairs that conflict with the state's most frequent region (``usual_region``).

    ``pct`` is the pair's share of the state's rows in the edition. Only codebook options are compared, so
    each window partition holds at most one row per edition and codebook region.
    """
    location_counts = count_by(gold, EDITION, "estado", "regiao")
    for question in ("estado", "regiao"):
        options = codebook.filter(F.col("question") == question).select(
            EDITION, F.col("option_text").alias(question)
        )
        location_counts = location_counts.join(options.distinct(), [EDITION, question])

    pair_total = F.sum("total").over(Window.partitionBy("estado", "regiao"))
    modal_region = F.first("regiao").over(
        Window.partitionBy("estado").orderBy(F.desc("votes"), "regiao")
    )
    pct = percent("total", F.sum("total").over(Window.partitionBy("estado", EDITION)))
    return (
        location_counts.withColumn("votes", pair_total)
        .select(
            EDITION,
            "estado",
            "regiao",
            modal_region.alias("usual_region"),
            "total",
            pct.alias("pct"),
        )
        .filter(F.col("regiao") != F.col("usual_region"))
    )


def codebook_multiselect_counts(gold: DataFrame, codebook: DataFrame) -> DataFrame:
    """Count the respondents who selected each multi-select option, keeping options that contain commas intact."""

    def join_with_delimiters(tokens: Column) -> Column:
        return F.concat(F.lit(","), F.array_join(tokens, ","), F.lit(","))

    options = codebook.filter(F.col("question").isin(*LIST_QUESTIONS))
    option_patterns = options.select(
        *_QUESTION_KEY,
        "option_id",
        split_list_answer("option_text")[0].alias("piece"),
        join_with_delimiters(split_list_answer("option_text")).alias("needle"),
    )
    answers = answer_counts(gold, LIST_QUESTIONS)
    parsed = with_parsed(answers, "pieces", split_list_answer("answer")).withColumn(
        "haystack", join_with_delimiters(F.col("pieces"))
    )
    answer_tokens = parsed.withColumn("piece", F.explode(F.array_distinct("pieces")))
    selections = null_safe_join(
        answer_tokens, option_patterns, [*_QUESTION_KEY, "piece"]
    ).filter(F.contains("haystack", "needle"))

    counts = options.join(sum_counts_by(selections, "option_id"), "option_id", "left")
    counts = null_safe_join(
        counts,
        sum_counts_by(answers, *_QUESTION_KEY, name="answered"),
        _QUESTION_KEY,
        "left",
    )
    counts = counts.fillna(0, ["total", "answered"])
    return counts.select(
        *_QUESTION_KEY,
        "option_text",
        "total",
        "answered",
        percent("total", "answered").alias("pct"),
    )
