"""Language and cloud usage reports. Unlike the standard rankings, these count a respondent once per option."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.answers import in_latest_edition
from tallylake.functions.stats import percent
from tallylake.functions.text import empty_to_null, is_not_blank, parse_distinct_options
from tallylake.operators.clustering import cluster_item_sets
from tallylake.operators.cover import greedy_cover
from tallylake.operators.frequencies import (
    count_option_sets,
    sum_counts_by,
    count_by,
    with_parsed,
)
from tallylake.operators.itemsets import frequent_itemsets
from tallylake.operators.joins import null_safe_join
from tallylake.questionnaire import (
    CLOUDS,
    EDITION,
    LANGUAGES,
    MIN_RESPONDENTS,
    NO_LANGUAGE,
)
from tallylake.sources.storage import materialize

COVER_STEPS = 10
STACK_SEGMENTS = 6
MIN_TOOL_SET_SHARE = Fraction(1, 100)


def language_reach_by_role(gold: DataFrame) -> DataFrame:
    """Return the percentage of respondents who selected each language, per role in the latest edition.

    Only respondents who selected at least one language are counted. Roles with fewer than ten are excluded.
    """
    stacks = count_option_sets(
        gold.filter(in_latest_edition() & is_not_blank("cargo")), LANGUAGES, "cargo"
    )
    role_totals = sum_counts_by(stacks, "cargo", name="respondents").filter(
        F.col("respondents") >= MIN_RESPONDENTS
    )
    lang_counts = sum_counts_by(
        stacks.withColumn("lang", F.explode_outer("items")), "cargo", "lang"
    )
    return null_safe_join(lang_counts, role_totals, ["cargo"]).withColumn(
        "pct", percent("total", "respondents")
    )


def language_cloud_affinity(gold: DataFrame) -> DataFrame:
    """Compute the ``lift`` of each language-cloud pair: the ratio of observed to expected co-occurrence.

    Only rows with both a language and a cloud are counted. Pairs with fewer than ten rows are excluded.
    Lift is computed per edition, because some asked for preferred tools and others for tools in use.
    """
    responses = count_by(
        gold.dropna(subset=[LANGUAGES, CLOUDS]), EDITION, LANGUAGES, CLOUDS
    )
    responses = with_parsed(
        responses, "langs", empty_to_null(parse_distinct_options(LANGUAGES))
    )
    responses = with_parsed(
        responses, "clouds", empty_to_null(parse_distinct_options(CLOUDS))
    )

    # A null option acts as a wildcard, so one aggregation yields the pair counts and all marginal totals.
    wildcard = F.lit(None).cast("string")
    exploded = responses.withColumn(
        "lang", F.explode(F.array_append("langs", wildcard))
    )
    exploded = exploded.withColumn(
        "cloud", F.explode(F.array_append("clouds", wildcard))
    )
    counts = materialize(
        sum_counts_by(exploded, EDITION, "lang", "cloud"), "tool-pairs"
    )

    any_lang = F.isnull("lang")
    any_cloud = F.isnull("cloud")
    pairs = counts.filter(~any_lang & ~any_cloud & (F.col("total") >= MIN_RESPONDENTS))
    lang_totals = counts.filter(~any_lang & any_cloud).select(
        EDITION, "lang", F.col("total").alias("lang_total")
    )
    cloud_totals = counts.filter(any_lang & ~any_cloud).select(
        EDITION, "cloud", F.col("total").alias("cloud_total")
    )
    bases = counts.filter(any_lang & any_cloud).select(
        EDITION, F.col("total").alias("base")
    )

    joined = (
        pairs.join(lang_totals, [EDITION, "lang"])
        .join(cloud_totals, [EDITION, "cloud"])
        .join(bases, EDITION)
    )
    lift = F.col("total") / F.col("lang_total") * F.col("base") / F.col("cloud_total")
    return joined.select(
        *pairs.columns, "lang_total", "cloud_total", lift.alias("lift")
    )


def language_cover_sequence(gold: DataFrame) -> DataFrame:
    """Select languages per edition by greedy set cover, each step adding the most uncovered respondents."""
    languages = empty_to_null(
        F.array_remove(parse_distinct_options(LANGUAGES), NO_LANGUAGE)
    )
    stacks = sum_counts_by(
        with_parsed(count_by(gold, EDITION, LANGUAGES), "items", languages),
        EDITION,
        "items",
    )
    return greedy_cover(stacks, EDITION, COVER_STEPS).withColumnRenamed("item", "lang")


def frequent_tool_sets(gold: DataFrame) -> DataFrame:
    """Return the language and cloud itemsets with at least 1% support among the latest edition's tool users."""

    def prefix_options(question: str, prefix: str) -> Column:
        options = parse_distinct_options(F.coalesce(question, F.lit("")))
        return F.transform(options, lambda option: F.concat(F.lit(prefix), option))

    tools = empty_to_null(
        F.sort_array(
            F.concat(
                prefix_options(LANGUAGES, "lang:"), prefix_options(CLOUDS, "cloud:")
            )
        )
    )
    baskets = with_parsed(
        count_by(gold.filter(in_latest_edition()), LANGUAGES, CLOUDS), "items", tools
    )
    itemsets = frequent_itemsets(
        sum_counts_by(baskets, "items"), MIN_RESPONDENTS, MIN_TOOL_SET_SHARE
    )
    return itemsets.select(
        F.array_join("items", ",").alias("tools"),
        F.array_size("items").alias("set_size"),
        "total",
        "pct",
    )


def language_stack_segments(gold: DataFrame) -> DataFrame:
    """Cluster the latest edition's respondents into six segments by their set of languages (``stack``)."""
    segments = cluster_item_sets(
        count_option_sets(gold.filter(in_latest_edition()), LANGUAGES), STACK_SEGMENTS
    )
    return segments.select(
        F.array_join("items", ",").alias("stack"), "total", "segment"
    )
