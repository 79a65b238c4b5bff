"""Frequency tables, rankings, shares and pivots.

A *frequency table* has one row per key and its row count in ``total``. All operators here aggregate
before shuffling, so a hot key costs one row per task. Group totals are added with a join rather than
a window, because a free-text column can have too many distinct values for one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.stats import percent
from tallylake.functions.text import (
    empty_to_null,
    parse_distinct_options,
    split_list_answer,
)
from tallylake.operators.joins import null_safe_join


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*keys).agg(F.count("*").alias("total"))


def sum_counts_by(
    counts: DataFrame, *keys: Column | str, name: str = "total"
) -> DataFrame:
    """Re-aggregate a frequency table by the given keys."""
    return counts.groupBy(*keys).agg(F.sum("total").alias(name))


def total_where(condition: Column) -> Column:
    """Return an aggregate that sums ``total`` over the rows matching the condition, or 0 if none match."""
    return F.sum(F.when(condition, F.col("total")).otherwise(0))


def value_counts(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], name: str, value_col: str
) -> DataFrame:
    """Count the values of multiple columns in one scan.

    Returns ``by``, the column name in ``name``, its value as a string in ``value_col``, and ``total``.
    Columns are grouped by index and named afterwards, which keeps the grouping keys short.
    """
    values = F.array(*(F.col(column).cast("string") for column in columns))
    counts = count_by(
        df.select(*by, F.posexplode(values).alias(name, value_col)),
        *by,
        name,
        value_col,
    )
    return counts.withColumn(name, F.lit(list(columns))[F.col(name)])


def with_parsed(counts: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add an expensive expression to a frequency table and keep the rows where it is not null.

    A plain filter would be pushed down below the aggregation and parse every input row; using
    ``explode`` instead parses each distinct string once.
    """
    return counts.withColumn(name, F.explode(F.array_compact(F.array(parse_expr))))


def with_group_total(counts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add to each row of a frequency table the total of all rows that share its keys."""
    return null_safe_join(counts, sum_counts_by(counts, *keys, name=name), keys)


def count_mentions(
    df: DataFrame, answer_col: str, name: str, drop_empty: bool = False
) -> DataFrame:
    """Count the occurrences of each option in a list answer, including duplicates within an answer."""
    answer_counts = count_by(df.filter(F.isnotnull(answer_col)), answer_col)
    mentions = answer_counts.select(
        F.explode(split_list_answer(answer_col)).alias(name), "total"
    )
    return sum_counts_by(
        mentions.filter(F.col(name) != "") if drop_empty else mentions, name
    )


def count_option_sets(df: DataFrame, answer_col: str, *keys: str) -> DataFrame:
    """Count the non-empty option sets in a list answer, returning each set as a sorted ``items`` array."""
    parsed = with_parsed(
        count_by(df, *keys, answer_col),
        "items",
        empty_to_null(parse_distinct_options(answer_col)),
    )
    return sum_counts_by(parsed, *keys, "items")


def top_k(df: DataFrame, key: str, by: str = "total", k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the greatest value of ``by``, breaking ties by ascending key."""
    return df.orderBy(F.desc(by), key).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], key: str, by: str = "total", k: int = 10
) -> DataFrame:
    """Return the ``top_k`` rows of each group, with their row number in ``place``.

    Spark applies the limit on both sides of the shuffle, so each task emits ``k`` rows per group.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(by), key)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def with_rank(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each row's competition ``rank`` by total within its group, and the group's total as ``base``.

    Only the distinct totals are sorted, and n input rows give fewer than sqrt(2n) of those.
    """
    tie_counts = counts.groupBy(*group_cols, "total").agg(F.count("*").alias("tied"))
    group_window = Window.partitionBy(*group_cols)
    ranks = tie_counts.select(
        *group_cols,
        "total",
        (F.sum("tied").over(group_window.orderBy(F.desc("total"))) - F.col("tied") + 1)
        .cast("int")
        .alias("rank"),
        F.sum(F.col("tied") * F.col("total")).over(group_window).alias("base"),
    )
    return null_safe_join(counts, ranks, [*group_cols, "total"])


def hit_rates(
    df: DataFrame, keys: Sequence[str], condition: Column, min_total: int = 1
) -> DataFrame:
    """Return ``total``, matching ``hits`` and their ``pct`` for each key with at least ``min_total`` rows."""
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("total"), F.count_if(condition).alias("hits")
    )
    return counts.filter(F.col("total") >= min_total).withColumn(
        "pct", percent("hits", "total")
    )


def share_table(
    df: DataFrame, group_col: str, category_col: str, closed: str
) -> DataFrame:
    """Return each category's ``total`` and ``pct`` within each group, zero-filling missing combinations.

    ``closed`` names whichever of the two non-null columns has a small, fixed set of values, such as
    the edition or a binary label. Only that set is sent to the tasks; the other may be free text.
    """
    return share_table_from_counts(
        count_by(df, group_col, category_col), group_col, category_col, closed
    )


def share_table_from_counts(
    counts: DataFrame, group_col: str, category_col: str, closed: str
) -> DataFrame:
    """Compute ``share_table`` from counts that are already aggregated by group and category."""
    high_cardinality_col = category_col if closed == group_col else group_col
    totals_map = F.map_from_entries(F.collect_list(F.struct(closed, "total")))
    margins = sum_counts_by(counts, closed).agg(totals_map).scalar()
    cells = (
        counts.groupBy(high_cardinality_col)
        .agg(totals_map.alias("cells"), F.sum("total").alias("open_total"))
        .select("*", F.explode(margins).alias(closed, "closed_total"))
        .withColumn("total", F.coalesce(F.try_element_at("cells", closed), F.lit(0)))
    )
    denominator_col = "closed_total" if closed == group_col else "open_total"
    return cells.select(
        group_col, category_col, "total", percent("total", denominator_col).alias("pct")
    )


def share_matrix(
    df: DataFrame,
    group_cols: Sequence[str],
    category_col: str,
    levels: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per group with its ``total`` and a percentage column per level, 0 where it is absent.

    ``levels`` maps categories to output column names. Unmapped categories still count towards the total.
    """
    total = F.count("*")
    shares = (
        percent(F.count_if(F.col(category_col) == level), total).alias(name)
        for level, name in levels.items()
    )
    return df.groupBy(*group_cols).agg(total.alias("total"), *shares)
