"""The twelve standard reports over the gold table: five rankings and seven share tables.

Published figures must stay comparable, so the reports use answers as is: rows are not deduplicated,
spellings are not normalized, and each report has its own rule for blank answers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.answers import ai_status, has_high_pay, in_latest_edition
from tallylake.functions.text import is_not_blank
from tallylake.operators.frequencies import (
    hit_rates,
    count_mentions,
    share_table,
    count_by,
    top_k,
)
from tallylake.questionnaire import (
    AI_USE,
    CLOUDS,
    EDITION,
    LANGUAGES,
    MAIN_SENIORITY_LEVELS,
    MEN,
    MIN_RESPONDENTS,
    WOMEN,
)


def top_roles(gold: DataFrame) -> DataFrame:
    """Return the ten most common non-blank roles in the latest edition."""
    return top_k(
        count_by(gold.filter(in_latest_edition() & is_not_blank("cargo")), "cargo"),
        "cargo",
    )


def high_pay_volume_by_role(
    gold: DataFrame, high_pay: Callable[[], Column] = has_high_pay
) -> DataFrame:
    """Return the ten roles with the most high earners (``altas``) in the latest edition."""
    high_earners_df = gold.filter(
        in_latest_edition() & F.isnotnull("cargo") & high_pay()
    )
    return top_k(count_by(high_earners_df, "cargo"), "cargo").withColumnRenamed(
        "total", "altas"
    )


def high_pay_rate_by_role(
    gold: DataFrame, high_pay: Callable[[], Column] = has_high_pay
) -> DataFrame:
    """Return the top ten roles by high-pay rate in the latest edition.

    ``pct`` is the percentage of high earners (``alta``) among all of a role's rows (``tot``), including those
    without a pay band. Roles with fewer than ten rows or no high earners are excluded.
    """
    rates_df = hit_rates(
        gold.filter(in_latest_edition() & F.isnotnull("cargo")),
        ["cargo"],
        high_pay(),
        MIN_RESPONDENTS,
    )
    return top_k(
        rates_df.filter(F.col("hits") > 0), "cargo", by="pct"
    ).withColumnsRenamed({"total": "tot", "hits": "alta"})


def top_languages(gold: DataFrame) -> DataFrame:
    """Return the ten most mentioned languages in the latest edition, which asked for preferred languages."""
    return _most_mentioned(gold, LANGUAGES, "lang")


def top_clouds(gold: DataFrame) -> DataFrame:
    """Return the ten most mentioned cloud providers in the latest edition."""
    return _most_mentioned(gold, CLOUDS, "cloud")


def seniority_mix_by_edition(gold: DataFrame) -> DataFrame:
    """Compute the share of the four main seniority levels in each edition.

    Other levels are omitted from the output but stay in the denominator, so the shares may sum to less than 100.
    """
    levels = F.lit(list(MAIN_SENIORITY_LEVELS))
    level_order = F.array_position(levels, F.col("senioridade")).cast("int")
    answered_df = gold.filter(is_not_blank("senioridade")).withColumn(
        "level_order", level_order
    )
    shares_df = share_table(
        answered_df, EDITION, "level_order", closed="level_order"
    ).filter(F.col("level_order") > 0)
    return shares_df.select(
        EDITION,
        F.try_element_at(levels, "level_order").alias("senioridade"),
        *shares_df.columns[1:],
    )


def gender_mix_by_edition(gold: DataFrame) -> DataFrame:
    """Compute the share of women and men in each edition, excluding other answers from the denominator."""
    return share_table(
        gold.filter(F.col("genero").isin(MEN, WOMEN)),
        EDITION,
        "genero",
        closed="genero",
    )


def gender_mix_by_seniority(gold: DataFrame) -> DataFrame:
    """Compute the share of women and men per seniority level in the latest edition."""
    answered_df = gold.filter(
        in_latest_edition()
        & F.col("genero").isin(MEN, WOMEN)
        & F.isnotnull("senioridade")
    )
    return share_table(answered_df, "senioridade", "genero", closed="genero")


def ai_use_by_edition(gold: DataFrame) -> DataFrame:
    """Compute the share of generative AI users and non-users in each edition that included the question."""
    answered_df = gold.filter(F.isnotnull(AI_USE)).withColumn("status", ai_status())
    return share_table(answered_df, EDITION, "status", closed="status")


def ai_use_by_seniority(gold: DataFrame) -> DataFrame:
    """Compute the share of generative AI users and non-users per seniority level in the latest edition."""
    answered_df = gold.filter(
        in_latest_edition() & F.isnotnull("senioridade") & F.isnotnull(AI_USE)
    )
    return share_table(
        answered_df.withColumn("status", ai_status()),
        "senioridade",
        "status",
        closed="status",
    )


def region_mix_by_edition(gold: DataFrame) -> DataFrame:
    """Compute the share of respondents by region of residence in each edition."""
    return share_table(
        gold.filter(is_not_blank("regiao")), EDITION, "regiao", closed=EDITION
    )


def work_model_mix_by_edition(gold: DataFrame) -> DataFrame:
    """Compute the share of remote, hybrid and on-site work in each edition that included the question."""
    return share_table(
        gold.filter(is_not_blank("modelo_trabalho")),
        EDITION,
        "modelo_trabalho",
        closed=EDITION,
    )


def _most_mentioned(gold: DataFrame, question: str, output_col: str) -> DataFrame:
    return top_k(
        count_mentions(gold.filter(in_latest_edition()), question, output_col),
        output_col,
    ).withColumnRenamed("total", "count")


RANKINGS = (
    top_roles,
    high_pay_volume_by_role,
    high_pay_rate_by_role,
    top_languages,
    top_clouds,
)
SHARE_TABLES = (
    seniority_mix_by_edition,
    gender_mix_by_edition,
    gender_mix_by_seniority,
    ai_use_by_edition,
    ai_use_by_seniority,
    region_mix_by_edition,
    work_model_mix_by_edition,
)
REPORTS = {report.__name__: report for report in (*RANKINGS, *SHARE_TABLES)}
