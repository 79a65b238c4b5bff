"""Write a copy of gold normalized against the codebook, so that spelling variants do not split groups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallylake.operators.recode import recode
from tallylake.plans.codebook import answer_repairs
from tallylake.questionnaire import EDITION, SINGLE_CHOICE_QUESTIONS
from tallylake.sources.lake import write_by_edition

log = logging.getLogger(__name__)


def repair_gold(gold: DataFrame, codebook: DataFrame, output_dir: str) -> None:
    """Write or overwrite a copy of gold with single-choice answers normalized to the codebook's spelling.

    Answers with no close match in the codebook are left unchanged. The output has the gold schema, so every
    report and analysis can also run on it.
    """
    write_by_edition(
        recode(gold, answer_repairs(gold, codebook), EDITION, SINGLE_CHOICE_QUESTIONS),
        output_dir,
    )
    log.info("wrote repaired answers to %s", output_dir)
