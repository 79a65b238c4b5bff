"""Streaming ingestion of CSV files of any size from a landing folder into the gold table.

The stream carries only the paths of new files. Each micro-batch reads them as the batch load does, so a large
export is split across many tasks. The table records the digest of every loaded file, which makes ingestion
idempotent: neither a redelivered file nor a replayed batch adds rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.questionnaire import EDITION, EDITIONS, Edition
from tallylake.sources.csv_folder import read_csv_folder
from tallylake.sources.deliveries import (
    ORDINARY_FILE_BYTES,
    get_first_parts,
    read_blocks,
)
from tallylake.sources.lake import INBOX_LOG, SINK_LOG, write_by_edition
from tallylake.sources.storage import (
    Folder,
    OwnedFolder,
    materialize,
    released_afterwards,
    validate_no_path_overlap,
)
from tallylake.streaming.feed import stream_csv_paths, get_rate_limit_options, start
from tallylake.streaming.landing import gold_source_indices, to_gold_rows

_ROWS = "rows"
_DIGESTS = "digests"
_WRITTEN = "_WRITTEN"


def start_csv_ingestion(
    spark: SparkSession,
    input_dir: str,
    gold_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    editions: Sequence[Edition] = EDITIONS,
    whole_file_bytes: int = ORDINARY_FILE_BYTES,
) -> StreamingQuery:
    """Append the records of each new file under ``input_dir`` to a plain Parquet table, skipping duplicate files.

    Files must follow the naming convention of ``read_csv_folder``; a path with no edition fails the query.
    """
    validate_no_path_overlap(spark, gold_dir, input_dir)
    gold_folder = Folder(spark, gold_dir)
    if gold_folder.is_marked(SINK_LOG):
        raise ValueError(
            f"{gold_dir} belongs to another stream, whose log would hide the new rows"
        )
    digests_folder = gold_folder / INBOX_LOG / _DIGESTS
    digests_folder.create()

    def ingest_batch(paths_df: DataFrame, _: int) -> None:
        for name in (gold_folder / INBOX_LOG).names():
            _publish_batch(gold_folder / INBOX_LOG / name, gold_folder)
        if not (paths := [row.path for row in paths_df.collect()]):
            return
        with released_afterwards():
            files_df = read_csv_folder(
                spark, input_dir, editions, whole_file_bytes, only=paths
            )
            unique_files_df = (
                get_first_parts(files_df)
                .groupBy("digest")
                .agg(F.min("file_id").alias("file_id"))
            )
            loaded_digests_df = spark.read.schema("digest string").parquet(
                digests_folder.path
            )
            new_files_df = materialize(
                unique_files_df.join(loaded_digests_df, "digest", "anti"), "new-files"
            )
            blocks_df = read_blocks(
                files_df.join(new_files_df, "file_id", "semi"),
                places=gold_source_indices(editions),
            )
            staging = OwnedFolder(gold_folder / INBOX_LOG, "staged")
            write_by_edition(to_gold_rows(blocks_df), (staging / _ROWS).path)
            new_files_df.select("digest").write.parquet((staging / _DIGESTS).path)
        staging.mark(_WRITTEN)
        _publish_batch(staging, gold_folder)
        staging.remove()

    writer = stream_csv_paths(
        spark, input_dir, **get_rate_limit_options(spark)
    ).writeStream.foreachBatch(ingest_batch)
    return start(spark, writer, checkpoint_dir, every)


def _publish_batch(staging: Folder, gold_folder: Folder) -> None:
    """Move a fully staged batch into the table. After an interruption, resume with the remaining files."""
    if not staging.is_marked(_WRITTEN):
        return
    for name in (staging / _ROWS).names():
        if name.startswith(f"{EDITION}="):
            (staging / _ROWS / name).move_to(gold_folder / name)
    (staging / _DIGESTS).move_to(gold_folder / INBOX_LOG / _DIGESTS)
