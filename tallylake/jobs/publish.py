"""Gold to reports: write each of the twelve standard reports as a small Parquet table for charts and dashboards."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.conform import union_by_name
from tallylake.plans.reports import RANKINGS, REPORTS
from tallylake.session import run_concurrently
from tallylake.sources.catalog import register_view
from tallylake.sources.storage import Folder

log = logging.getLogger(__name__)


def publish_reports(spark: SparkSession, gold_dir: str, reports_dir: str) -> None:
    """Write or overwrite ``<reports_dir>/<report name>`` for each report, and register gold as a SQL view.

    Each report reads only one to three columns, so the reports run concurrently against the stored
    table instead of sharing a cached copy.
    """
    if Folder(spark, gold_dir).holds(Folder(spark, reports_dir)):
        raise ValueError(
            "reports inside the gold folder would break reading it and vanish with its next rebuild"
        )
    gold = register_view(spark, gold_dir)

    def publish_report(name: str) -> None:
        REPORTS[name](gold).write.parquet(f"{reports_dir}/{name}", mode="overwrite")
        log.info("published %s", name)

    run_concurrently(spark, publish_report, REPORTS)


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read all published reports into one long-format table of ``report``, ``row_label``, ``series`` and ``value``.

    A ranking has a single series, named after its measure; a share table has one series per category.
    """

    def read_report(name: str) -> DataFrame:
        report_df = spark.read.parquet(f"{reports_dir}/{name}")
        label_col = report_df.columns[0]
        category_col = report_df.columns[1]
        measure_col = report_df.columns[-1]
        return report_df.select(
            F.lit(name).alias("report"),
            F.col(label_col).alias("row_label"),
            (
                F.lit(measure_col) if REPORTS[name] in RANKINGS else F.col(category_col)
            ).alias("series"),
            F.col(measure_col).cast("double").alias("value"),
        )

    return union_by_name(run_concurrently(spark, read_report, REPORTS))
