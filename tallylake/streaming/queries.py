"""Entry points that run each stream given a session and a data folder.

Each processes all available data into a new scratch folder and returns the output table.
To keep a stream running or to resume it, start it directly or use the command line.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallylake.questionnaire import EDITION
from tallylake.sources.lake import read_gold
from tallylake.sources.storage import create_scratch_folder
from tallylake.sources.tables import SCHEMAS, table_path
from tallylake.streaming import landing, monitors, respondents
from tallylake.streaming.feed import get_rate_limit_options, read_parquet_stream


class StreamSpec(NamedTuple):
    """A stream's source table, start function and output reader."""

    source: str
    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]

    def feed(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the source table at ``path`` as a rate-limited stream."""
        return read_parquet_stream(
            spark, path, SCHEMAS[self.source], **get_rate_limit_options(spark)
        )


STREAMS = {
    "csv-to-gold": StreamSpec("export_files", landing.load_arriving_files, read_gold),
    "submission-log": StreamSpec(
        "submissions", landing.log_submissions, landing.read_submission_log
    ),
    "current-responses": StreamSpec(
        "submissions",
        respondents.track_current_responses,
        respondents.read_current_responses,
    ),
    "ai-shares": StreamSpec(
        "submissions", respondents.track_ai_shares, respondents.read_ai_shares
    ),
    "daily-languages": StreamSpec(
        "submissions", monitors.track_daily_languages, monitors.read_daily_languages
    ),
    "hourly-intake": StreamSpec(
        "submissions", monitors.track_hourly_intake, monitors.read_hourly_intake
    ),
    "token-bursts": StreamSpec(
        "submissions", monitors.track_token_bursts, monitors.read_token_bursts
    ),
}


def stream_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming CSV files into a gold table, skipping duplicate files."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["csv-to-gold"])


def stream_dedupe_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions and log each with its timeliness."""
    log_df = _run_stream_to_completion(spark, data_dir, STREAMS["submission-log"])
    return log_df.select(
        "submission_id", "change_kind", EDITION, "id", "submitted_at", "timeliness"
    )


def stream_current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's current answers."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["current-responses"])


def stream_live_ai_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of AI users per seniority level."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["ai-shares"])


def stream_top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most mentioned languages."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["daily-languages"])


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission metrics per hour and region."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["hourly-intake"])


def stream_token_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission bursts for each token."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["token-bursts"])


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream: StreamSpec
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "stream")
    source_df = stream.feed(spark, table_path(data_dir, stream.source))
    stream.start(
        source_df, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return stream.read(spark, f"{scratch_dir}/output")
