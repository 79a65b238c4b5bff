"""Data quality profiling for the gold table: missing values, duplicate ids, frequent values and survey breakoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.stats import percent
from tallylake.functions.text import is_not_blank, concat_matching_names
from tallylake.operators.frequencies import count_by, total_where, value_counts
from tallylake.operators.joins import salted_join
from tallylake.operators.sketches import distinct_cube, heavy_hitters
from tallylake.questionnaire import (
    CLOUDS,
    EDITION,
    GOLD_COLUMNS,
    LANGUAGES,
    QUESTIONS_IN_FORM_ORDER,
    RESPONDENT_KEY,
)
from tallylake.sources.storage import materialize

HIGH_CARDINALITY_COLUMNS = ("id", "cargo", LANGUAGES, CLOUDS)


def repeated_ids(gold: DataFrame) -> DataFrame:
    """Return materialized row counts for the non-blank ids that appear more than once in an edition."""
    counts_df = count_by(gold.filter(is_not_blank("id")), *RESPONDENT_KEY)
    return materialize(counts_df.filter(F.col("total") > 1), "repeated-ids")


def duplicate_respondents(gold: DataFrame) -> DataFrame:
    """Report the row count, number of distinct ``versions`` and conflicting columns for each duplicate id.

    Full rows are compared only for duplicate ids, and the join is salted to avoid skew from shared tokens.
    """
    duplicates_df = repeated_ids(gold)
    versions_df = count_by(
        salted_join(
            gold, duplicates_df, RESPONDENT_KEY, "semi", key_sizes=duplicates_df
        ),
        *GOLD_COLUMNS,
    )

    def has_conflict(col_name: str) -> Column:
        return (F.min(col_name) != F.max(col_name)) | F.count(col_name).between(
            1, F.count("*") - 1
        )

    conflicting_cols = concat_matching_names(
        {
            name: has_conflict(name)
            for name in GOLD_COLUMNS
            if name not in RESPONDENT_KEY
        }
    )
    return versions_df.groupBy(*RESPONDENT_KEY).agg(
        F.sum("total").alias("total"),
        F.count("*").alias("versions"),
        conflicting_cols.alias("differing_columns"),
    )


def gold_column_profile(gold: DataFrame) -> DataFrame:
    """Profile each column per edition: null, blank and distinct counts, maximum length and most frequent value."""
    columns = [name for name in GOLD_COLUMNS if name != EDITION]
    counts_df = value_counts(gold, [EDITION], columns, "column_name", "value")
    mode = F.min(
        F.when(
            F.isnotnull("value"), F.struct((-F.col("total")).alias("negated"), "value")
        )
    )
    return counts_df.groupBy(EDITION, "column_name").agg(
        F.sum("total").alias("total"),
        total_where(F.isnull("value")).alias("nulls"),
        total_where(F.trim("value") == "").alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        mode["value"].alias("top_value"),
        F.zeroifnull(-mode["negated"]).alias("top_count"),
    )


def questionnaire_breakoff(gold: DataFrame) -> DataFrame:
    """Count the respondents who answered, reached and stopped at each question, numbered in form order."""
    answered_flags = (
        is_not_blank(name).alias(name) for name in QUESTIONS_IN_FORM_ORDER
    )
    answered_positions = (
        F.when(F.col(name), position)
        for position, name in enumerate(QUESTIONS_IN_FORM_ORDER, 1)
    )
    patterns_df = count_by(gold, EDITION, *answered_flags).withColumn(
        "last", F.greatest(*answered_positions)
    )
    unpivoted_df = patterns_df.unpivot(
        [EDITION, "last", "total"], list(QUESTIONS_IN_FORM_ORDER), "question", "given"
    )

    question_no = F.array_position(
        F.lit(list(QUESTIONS_IN_FORM_ORDER)), F.col("question")
    ).cast("int")
    reached_count = total_where(F.col("last") >= F.col("question_no"))
    return (
        unpivoted_df.withColumn("question_no", question_no)
        .groupBy(EDITION, "question", "question_no")
        .agg(
            total_where(F.col("given")).alias("answered"),
            reached_count.alias("reached"),
            total_where(F.col("last") == F.col("question_no")).alias("stopped"),
            percent(reached_count, F.sum("total")).alias("reached_pct"),
        )
    )


def approx_distinct_respondents(gold: DataFrame) -> DataFrame:
    """Estimate the number of distinct ids per edition and region, with subtotals."""
    cube_df = distinct_cube(gold, [EDITION, "regiao"], "id")
    return cube_df.select(
        "rolled_up", EDITION, "regiao", "total", F.col("distinct").alias("distinct_ids")
    )


def approx_frequent_values(gold: DataFrame) -> DataFrame:
    """Find the tokens, free-text roles and unsplit multi-select answers that make up at least 1% of their column."""
    return heavy_hitters(
        gold, HIGH_CARDINALITY_COLUMNS, min_percent=1
    ).withColumnRenamed("total", "estimate")
