"""Merge late-arriving answers, corrections and withdrawals into the gold table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.submissions import SUBMISSION_ORDER, is_withdrawal
from tallylake.operators.joins import salted_join
from tallylake.operators.latest import latest_per_key
from tallylake.questionnaire import EDITION, GOLD_COLUMNS, RESPONDENT_KEY
from tallylake.sources import lake
from tallylake.sources.storage import Folder, materialize

log = logging.getLogger(__name__)


def merge_submissions(
    submissions: DataFrame, gold_dir: str, anonymous_dir: str
) -> None:
    """Upsert each respondent's latest submission into gold, or delete their rows if it is a withdrawal.

    An upsert replaces all of the respondent's rows. Only editions with submissions are rewritten.
    Submissions with a null id cannot be matched to a respondent, so they are deduplicated and appended
    to the table in ``anonymous_dir``. The merge is idempotent, even if interrupted at any point.
    Gold does not store submission timestamps, so pass each respondent's full submission history,
    not just the submissions received since the last merge.
    """
    spark = submissions.sparkSession
    lake.prepare_gold_for_update(spark, gold_dir)
    _append_new_submissions(submissions.filter(F.isnull("id")), anonymous_dir)

    identified_df = submissions.filter(F.isnotnull("id")).select(
        *SUBMISSION_ORDER, "change_kind", *GOLD_COLUMNS
    )
    latest_df = materialize(
        latest_per_key(identified_df, RESPONDENT_KEY, SUBMISSION_ORDER),
        "latest-submissions",
    )
    editions = [row[EDITION] for row in latest_df.select(EDITION).distinct().collect()]
    if not editions:
        return

    gold_df = lake.read_gold(
        spark, gold_dir, lake.has_trace_columns(spark, gold_dir)
    ).filter(F.col(EDITION).isin(editions))
    unchanged_df = salted_join(
        gold_df, latest_df.select(*RESPONDENT_KEY), RESPONDENT_KEY, "anti"
    )
    upserts_df = latest_df.filter(~is_withdrawal()).select(*GOLD_COLUMNS)
    merged_df = unchanged_df.unionByName(upserts_df, allowMissingColumns=True).select(
        gold_df.columns
    )
    lake.rewrite_editions(merged_df, gold_dir, editions)
    log.info(
        "merged submissions into editions %s of %s",
        ", ".join(sorted(editions)),
        gold_dir,
    )


def _append_new_submissions(submissions: DataFrame, path: str) -> None:
    spark = submissions.sparkSession
    Folder(spark, path).create()
    existing_df = spark.read.schema(submissions.schema).parquet(path)
    submissions.distinct().join(existing_df, "submission_id", "anti").write.parquet(
        path, mode="append"
    )
