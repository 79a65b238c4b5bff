"""Analyses of the silver tables, which retain every column of their edition.

``silver`` maps edition names to their tables, oldest first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from tallylake.functions.casts import parse_day_first_timestamp
from tallylake.functions.expressions import nested_literal, nulls_last_key
from tallylake.functions.stats import exact_product
from tallylake.functions.text import is_not_blank, split_list_answer
from tallylake.operators.conform import conform, union_by_name
from tallylake.operators.frequencies import sum_counts_by, count_by, total_where
from tallylake.operators.joins import null_safe_join
from tallylake.questionnaire import (
    EDITION,
    EDITIONS,
    GOLD_SCHEMA,
    LANGUAGES,
    LOAD_TIME,
    RESPONDENT_KEY,
    Edition,
    get_editions_by_name,
)
from tallylake.sources.lake import DIGIT_PREFIX, resolve_silver_column

_QUESTION_NUMBER_PATTERN = f"^(?:{DIGIT_PREFIX})?[0-9]+_[a-z]_(?:[0-9]+_)*"
_ANSWER_COLUMNS = ("cargo", "senioridade", "faixa_salarial")


def latest_response_per_token(
    silver: Mapping[str, DataFrame], editions: Sequence[Edition] = EDITIONS
) -> DataFrame:
    """Return the latest response for each token and edition, with the number of ``attempts``.

    A response with a missing or unparseable timestamp counts as earliest. Ties are broken by the answers
    in ascending order, so the result does not depend on row order.
    """

    def conform_responses(edition: Edition) -> DataFrame:
        table = silver[edition.name]
        column_map = {**edition.columns, "sent_at": edition.sent_at, EDITION: EDITION}
        sent_at_type = StringType() if edition.day_first_times else TimestampNTZType()
        schema = StructType(
            [GOLD_SCHEMA[name] for name in (*RESPONDENT_KEY, *_ANSWER_COLUMNS)]
        ).add("sent_at", sent_at_type)
        df = conform(
            table,
            {
                name: resolve_silver_column(table, source)
                for name, source in column_map.items()
            },
            schema,
        )
        if edition.day_first_times:
            df = df.withColumn("sent_at", parse_day_first_timestamp(F.col("sent_at")))
        return df.filter(is_not_blank("id"))

    responses = union_by_name(
        map(conform_responses, get_editions_by_name(silver, editions))
    )
    sent_at_desc = F.expr("TIMESTAMP_NTZ '1970-01-01'") - F.col("sent_at")
    latest = F.min_by(
        F.struct("sent_at", *_ANSWER_COLUMNS),
        nulls_last_key([sent_at_desc, *map(F.col, _ANSWER_COLUMNS)]),
    )
    deduplicated = responses.groupBy(*RESPONDENT_KEY).agg(
        latest.alias("kept"), F.count("*").alias("attempts")
    )
    return deduplicated.select(*RESPONDENT_KEY, "kept.*", "attempts")


def multiselect_flag_check(
    silver: Mapping[str, DataFrame], editions: Sequence[Edition] = EDITIONS
) -> DataFrame:
    """Count how often each language's 0/1 flag agrees with the language list in the same response."""

    def unpivot_flags(edition: Edition) -> DataFrame:
        table = silver[edition.name]
        answer = F.col(resolve_silver_column(table, edition.columns[LANGUAGES])).alias(
            "answer"
        )
        flag_cols = {
            language: resolve_silver_column(table, name)
            for language, name in edition.language_flags.items()
        }
        response_counts = count_by(
            table, EDITION, answer, *flag_cols.values()
        ).withColumn("pieces", split_list_answer("answer"))
        map_args = (
            arg
            for language, name in flag_cols.items()
            for arg in (F.lit(language), F.col(name).try_cast("double"))
        )
        return response_counts.select(
            EDITION,
            "pieces",
            "total",
            F.explode(F.create_map(*map_args)).alias("lang", "flag"),
        )

    def count_responses(is_listed: bool, flag: int) -> Column:
        return total_where(
            (F.array_contains("pieces", F.col("lang")) == is_listed)
            & (F.col("flag") == flag)
        )

    confusion_counts = {
        "in_both": count_responses(True, 1),
        "list_only": count_responses(True, 0),
        "flag_only": count_responses(False, 1),
        "in_neither": count_responses(False, 0),
    }
    counts = {
        **confusion_counts,
        "undecided": F.sum("total") - sum(confusion_counts.values()),
    }
    flags = union_by_name(map(unpivot_flags, get_editions_by_name(silver, editions)))
    return flags.groupBy(EDITION, "lang").agg(
        *(count.alias(name) for name, count in counts.items())
    )


def column_fill(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's ``data_type``, non-null count (``filled``) and table row count (``records``)."""

    def profile_columns(edition: str, table: DataFrame) -> DataFrame:
        non_null_counts = F.array(*(F.count(name) for name in table.columns))
        stats = table.agg(
            F.count("*").alias("records"), non_null_counts.alias("counts")
        )
        field = nested_literal(table.dtypes, "array<array<string>>")[F.col("place")]
        return stats.select(
            "records", F.posexplode("counts").alias("place", "filled")
        ).select(
            F.lit(edition).alias(EDITION),
            field[0].alias("column_name"),
            field[1].alias("data_type"),
            "records",
            "filled",
        )

    return union_by_name(
        profile_columns(edition, table) for edition, table in silver.items()
    )


def question_drift(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Report schema drift: each question's column name and non-null count per edition, and whether its type changed.

    Columns belong to the same question if their names match after removing the leading question number.
    """

    def get_column_stats(edition: str) -> Column:
        return F.min(
            F.when(
                F.col(EDITION) == edition,
                F.struct(F.col("column_name").alias("column"), "filled"),
            )
        )

    columns = column_fill(silver).filter(~F.col("column_name").isin(EDITION, LOAD_TIME))
    return columns.groupBy(
        F.regexp_replace("column_name", _QUESTION_NUMBER_PATTERN, "").alias("question")
    ).agg(
        *(
            get_column_stats(edition)[field].alias(f"{field}_{edition}")
            for field in ("column", "filled")
            for edition in silver
        ),
        (F.min("data_type") != F.max("data_type")).alias("type_changed"),
    )


def suggest_column_mapping(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Match each string column of the latest edition to the most similar column in each earlier edition.

    ``overlap`` is the intersection of two columns' value distributions, from 0 to 1. Each value matches at
    most one row per column, so frequent values cannot cause a join explosion.
    """

    def unpivot_strings(edition: str) -> DataFrame:
        string_cols = [
            name
            for name, data_type in silver[edition].dtypes
            if data_type == "string" and name != EDITION
        ]
        values = (
            silver[edition]
            .unpivot([], string_cols, "column", "value")
            .filter(is_not_blank("value"))
        )
        return values.withColumn("table", F.lit(f"silver_{edition}"))

    *earlier_editions, latest_edition = silver
    new_counts = count_by(
        unpivot_strings(latest_edition), F.col("column").alias("new_column"), "value"
    )
    old_column_key = (
        F.col("table").alias("old_table"),
        F.col("column").alias("old_column"),
    )
    old_counts = count_by(
        union_by_name(map(unpivot_strings, earlier_editions)), *old_column_key, "value"
    )

    shared = new_counts.withColumnRenamed("total", "new_cells").join(
        old_counts.withColumnRenamed("total", "old_cells"), "value"
    )
    shared = count_by(
        shared, "new_column", "old_table", "old_column", "new_cells", "old_cells"
    )
    shared = null_safe_join(
        shared, sum_counts_by(new_counts, "new_column", name="new_base"), ["new_column"]
    )
    shared = null_safe_join(
        shared,
        sum_counts_by(old_counts, "old_table", "old_column", name="old_base"),
        ["old_table", "old_column"],
    )

    # Sum the shares as integers over a common denominator so that equal overlaps tie exactly.
    numerator = F.least(
        exact_product("new_cells", "old_base"), exact_product("old_cells", "new_base")
    )
    denominator = F.max(exact_product("new_base", "old_base"))
    pairs = shared.groupBy("new_column", "old_table", "old_column").agg(
        (
            F.sum(numerator * F.col("total")).cast("double")
            / denominator.cast("double")
        ).alias("overlap"),
        F.sum("total").alias("shared_values"),
    )
    best_match = F.min_by(
        F.struct("old_column", "overlap", "shared_values"),
        F.struct(-F.col("overlap"), "old_column"),
    )
    return (
        pairs.groupBy("new_column", "old_table")
        .agg(best_match.alias("best"))
        .select("new_column", "old_table", "best.*")
    )
