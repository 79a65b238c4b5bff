"""Append-only streams. Spark's file sink logs each batch's output, so restarts do not create duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tallylake.functions.submissions import classify_timeliness
from tallylake.operators.conform import conform
from tallylake.questionnaire import (
    EDITION,
    EDITIONS,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    Edition,
)
from tallylake.sources.deliveries import (
    split_into_blocks,
    extract_columns,
    source_column_indices,
)
from tallylake.sources.tables import SCHEMAS
from tallylake.streaming.feed import deduplicate_stream, start

LOG_SCHEMA = StructType(
    [*SCHEMAS["submissions"], StructField("timeliness", StringType())]
)

_ANSWER_COLUMNS = [name for name in GOLD_COLUMNS if name != EDITION]


def gold_source_indices(editions: Sequence[Edition]) -> Column:
    """Return the index of each gold column's source column in a file's header."""
    return source_column_indices(
        {
            edition.name: list(map(edition.columns.get, _ANSWER_COLUMNS))
            for edition in editions
        },
        editions,
    )


def to_gold_rows(blocks_df: DataFrame) -> DataFrame:
    """Extract the blocks' records in the gold schema. Their ``places`` column must hold ``gold_source_indices``."""
    return conform(
        extract_columns(blocks_df, _ANSWER_COLUMNS, EDITION),
        {name: name for name in GOLD_COLUMNS},
        GOLD_SCHEMA,
    )


def load_arriving_files(
    files: DataFrame,
    gold_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    editions: Sequence[Edition] = EDITIONS,
) -> StreamingQuery:
    """Append the records of each incoming CSV file to a gold table, skipping duplicate files.

    Deduplication is per block, so its single shuffle also distributes an oversized file across tasks.
    """
    blocks_df = split_into_blocks(files, "digest", places=gold_source_indices(editions))
    gold_df = to_gold_rows(
        deduplicate_stream(
            blocks_df.withColumn("key", F.concat_ws("/", "digest", "block_no")), "key"
        )
    )
    writer = (
        gold_df.writeStream.format("parquet")
        .partitionBy(EDITION)
        .option("path", gold_dir)
    )
    return start(files.sparkSession, writer, checkpoint_dir, every)


def log_submissions(
    feed: DataFrame, log_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated submissions, with all their columns plus ``timeliness``, to a log table."""
    log_df = deduplicate_stream(feed, "submission_id").withColumn(
        "timeliness", classify_timeliness()
    )
    return start(
        feed.sparkSession,
        log_df.writeStream.format("parquet").option("path", log_dir),
        checkpoint_dir,
        every,
    )


def read_submission_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the table that ``log_submissions`` writes."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_dir)
