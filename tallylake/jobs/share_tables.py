"""Pivot the seven share reports to wide format for stacked bar charts: one row per group, one column per answer."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.conform import union_by_name
from tallylake.plans.reports import SHARE_TABLES
from tallylake.session import run_concurrently
from tallylake.sources.lake import read_gold
from tallylake.sources.storage import (
    materialize,
    release_materialized,
    validate_no_path_overlap,
)

MAX_LEVELS = 2_000
SHARE_REPORTS = {report.__name__: report for report in SHARE_TABLES}

log = logging.getLogger(__name__)


def pivot_shares(shares: DataFrame, levels: Sequence[str] | None = None) -> DataFrame:
    """Pivot a share report to its first column followed by ``pct_1``, ``pct_2``, etc., filling missing pairs with 0.

    Answers may differ only in case or whitespace, which column names cannot, so each ``answer`` is stored in column
    metadata. If ``levels`` is omitted, all answers are included, sorted by ``level_order`` if present and otherwise
    by code point; finding more than ``MAX_LEVELS`` raises ``ValueError``.
    """
    (group_col, pivot_col), pct = shares.columns[:2], F.col("pct")
    if levels is None:
        sort_col = "level_order" if "level_order" in shares.columns else pivot_col
        levels_df = (
            shares.groupBy(pivot_col)
            .agg(F.min(sort_col).alias("order"))
            .orderBy("order")
            .limit(MAX_LEVELS + 1)
        )
        if len(levels := [row[pivot_col] for row in levels_df.collect()]) > MAX_LEVELS:
            raise ValueError(
                f"{pivot_col} has more than {MAX_LEVELS} answers; name the levels to show, or repair gold"
            )
    agg_exprs = (
        F.sum(F.when(F.col(pivot_col) == level, pct).otherwise(0.0)).alias(
            f"pct_{index}", metadata={"answer": level}
        )
        for index, level in enumerate(levels, 1)
    )
    return (
        shares.groupBy(group_col).agg(*agg_exprs)
        if levels
        else shares.select(group_col).distinct()
    )


def publish_share_tables(
    spark: SparkSession,
    gold_dir: str,
    output_dir: str,
    levels: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Write or overwrite each share report at ``<output_dir>/<report name>``, with optional per-report ``levels``."""
    validate_no_path_overlap(
        spark, gold_dir, *(f"{output_dir}/{name}" for name in SHARE_REPORTS)
    )
    gold = read_gold(spark, gold_dir)

    def publish_report(name: str) -> None:
        shares = materialize(SHARE_REPORTS[name](gold), name)
        pivot_shares(shares, (levels or {}).get(name)).write.parquet(
            f"{output_dir}/{name}", mode="overwrite"
        )
        release_materialized(shares)
        log.info("published %s in wide form", name)

    run_concurrently(spark, publish_report, SHARE_REPORTS)


def read_share_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published tables in long format: ``report``, ``row_label``, ``series``, ``column_no`` and ``pct``."""

    def unpivot_report(name: str) -> DataFrame:
        wide_df = spark.read.parquet(f"{output_dir}/{name}")
        label_field, *pct_fields = wide_df.schema
        answers = F.lit([field.metadata["answer"] for field in pct_fields]).cast(
            "array<string>"
        )
        values = F.posexplode(
            F.array(*(field.name for field in pct_fields)).cast("array<double>")
        ).alias("at", "pct")
        return wide_df.select(label_field.name, values).select(
            F.lit(name).alias("report"),
            F.col(label_field.name).alias("row_label"),
            F.get(answers, "at").alias("series"),
            (F.col("at") + 1).alias("column_no"),
            "pct",
        )

    return union_by_name(run_concurrently(spark, unpivot_report, SHARE_REPORTS))
