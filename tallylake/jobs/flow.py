"""Entry point for the end-to-end pipeline, from CSV files to reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.gold import build_gold, check_row_counts
from tallylake.jobs.publish import publish_reports
from tallylake.jobs.silver import load_silver
from tallylake.questionnaire import EDITIONS, Edition

STAGES = ("silver", "gold", "reports")


@dataclass(frozen=True)
class Lake:
    """Output directories of the pipeline stages."""

    silver: str
    gold: str
    reports: str

    @classmethod
    def under(cls, root: str) -> Lake:
        return cls(*(f"{root}/{stage}" for stage in STAGES))


def run_pipeline(
    spark: SparkSession,
    files: DataFrame | None,
    lake: Lake,
    stages: Sequence[str] = STAGES,
    editions: Sequence[Edition] = EDITIONS,
    **load_options: Any,
) -> None:
    """Run the given stages in pipeline order. Each reads the previous stage's output and overwrites its own.

    ``files`` and ``load_options`` are passed to ``load_silver`` and apply only to the silver stage.
    Rerun to recover from an interruption: ``resume`` skips fully loaded silver editions and
    reprocesses the rest. Editions not listed in ``editions`` are left unchanged in silver and gold.
    Reports are published only if silver and gold row counts match, including for unlisted editions.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    if "silver" in stages:
        if files is None:
            raise ValueError("the silver stage needs the delivered files")
        load_silver(files, lake.silver, editions, **load_options)
    if "gold" in stages:
        build_gold(spark, lake.silver, lake.gold, editions)
    if "reports" in stages:
        check_row_counts(spark, lake.silver, lake.gold, editions)
        publish_reports(spark, lake.gold, lake.reports)
