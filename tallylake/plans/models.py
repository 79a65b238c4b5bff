"""Models trained on survey responses: high-pay classification, seniority imputation and comment topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.answers import has_high_pay, in_latest_edition
from tallylake.functions.text import blank_to_null, is_not_blank
from tallylake.operators.conform import union_by_name
from tallylake.operators.frequencies import (
    sum_counts_by,
    share_table_from_counts,
    count_by,
    top_k_per_group,
)
from tallylake.operators.naive_bayes import NaiveBayes
from tallylake.operators.topics import content_words, discover_themes, with_main_theme
from tallylake.questionnaire import EDITION, SENIORITY_LEVELS
from tallylake.sources.storage import materialize

HIGH_PAY_INPUTS = ("cargo", "senioridade", "regiao", "nivel_ensino")
SENIORITY_INPUTS = ("idade", "cargo", "nivel_ensino", "faixa_salarial", EDITION)
COMMENT_QUESTION = "comentario_livre"
COMMENT_THEMES = 6
THEME_KEYWORDS = 8


def high_pay_model(gold: DataFrame) -> DataFrame:
    """Predict the ``probability`` of high pay for the latest edition's respondents, training on earlier editions."""
    labeled_df = gold.filter(F.isnotnull("faixa_salarial")).withColumn(
        "high_pay", has_high_pay()
    )
    model = NaiveBayes.fit(
        labeled_df.filter(~in_latest_edition()),
        HIGH_PAY_INPUTS,
        "high_pay",
        [False, True],
    )
    latest_df = labeled_df.filter(in_latest_edition()).select(
        "id", *HIGH_PAY_INPUTS, "high_pay"
    )
    return model.with_probability(latest_df, "probability", True)


def impute_seniority(gold: DataFrame) -> DataFrame:
    """Predict seniority for respondents with a role; ``completed`` fills blank answers with ``predicted``."""
    employed_df = gold.filter(is_not_blank("cargo"))
    model = NaiveBayes.fit(
        employed_df, SENIORITY_INPUTS, "senioridade", SENIORITY_LEVELS
    )
    imputed = F.coalesce(blank_to_null("senioridade"), "predicted").alias("completed")
    return model.with_prediction(employed_df, "predicted").select(
        "id", EDITION, "senioridade", "predicted", imputed
    )


def comment_themes(
    silver: Mapping[str, DataFrame], themes: int = COMMENT_THEMES
) -> DataFrame:
    """Extract themes from free-text comments, with their ``keywords`` and share of each edition's comments.

    Themes are fitted on all editions together so that their shares are comparable. Each non-blank
    comment is assigned to its dominant theme, or to theme 0 if none matches.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("portuguese")
    comments_df = union_by_name(
        df.filter(is_not_blank(col_name)).select(
            EDITION, content_words(F.col(col_name), stop_words).alias("words")
        )
        for df in silver.values()
        for col_name in df.columns
        if col_name.endswith(COMMENT_QUESTION)
    )
    comments_df = materialize(count_by(comments_df, EDITION, "words"), "comment-words")
    theme_words_df = discover_themes(comments_df, "words", themes)
    counts_df = sum_counts_by(
        with_main_theme(comments_df, "words", theme_words_df), EDITION, "theme"
    )
    shares_df = share_table_from_counts(
        materialize(counts_df, "theme-counts"), EDITION, "theme", closed="theme"
    )
    top_words_by_theme = top_k_per_group(
        theme_words_df, ["theme"], "word", by="weight", k=THEME_KEYWORDS
    ).groupBy("theme")
    keywords_df = top_words_by_theme.agg(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
            "keywords"
        )
    )
    return shares_df.join(keywords_df, "theme", "left").select(
        EDITION,
        "theme",
        F.concat_ws(", ", "keywords").alias("keywords"),
        F.col("total").alias("comments"),
        "pct",
    )
