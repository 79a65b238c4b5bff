"""Audit delivered CSV files before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frequencies import count_by, total_where
from tallylake.operators.joins import null_safe_join
from tallylake.questionnaire import EDITION
from tallylake.sources.deliveries import get_first_parts, header_width, read_records
from tallylake.sources.storage import materialize


def audit_files(files: DataFrame, ragged_dir: str) -> DataFrame:
    """Return each file's column count and its total, short, long and multiline record counts.

    For a duplicate file, ``copy_of`` holds the id of the original. Short and long records are written
    to ``ragged_dir`` with their file id and record number, overwriting that table. The files are
    parsed only once for both outputs.
    """
    records = read_records(files, header_cells=header_width()).withColumn(
        "cells", F.array_size("cells")
    )
    is_ragged = F.col("cells") != F.col("header_cells")
    record_stats = count_by(
        records,
        "file_id",
        "header_cells",
        "cells",
        (F.col("record_no") > 0).alias("is_data"),
        F.col("record").contains("\n").alias("is_multiline"),
        *(
            F.when(is_ragged, F.col(name)).alias(name)
            for name in ("record_no", "record")
        ),
    )
    record_stats = materialize(record_stats, "record-shapes")
    ragged_records = record_stats.filter(is_ragged).select(
        "file_id", "record_no", "header_cells", "cells", "record"
    )
    ragged_records.write.parquet(ragged_dir, mode="overwrite")

    def count_data_records(condition: Column) -> Column:
        return total_where(F.col("is_data") & condition)

    file_stats = record_stats.groupBy("file_id").agg(
        F.max("header_cells").alias("header_cells"),
        count_data_records(F.lit(True)).alias("records"),
        count_data_records(F.col("cells") < F.col("header_cells")).alias(
            "short_records"
        ),
        count_data_records(F.col("cells") > F.col("header_cells")).alias(
            "long_records"
        ),
        count_data_records(F.col("is_multiline")).alias("multiline_records"),
    )
    metric_cols = file_stats.columns[1:]
    audit = (
        _find_duplicate_files(files)
        .join(file_stats, "file_id", "left")
        .fillna(0, metric_cols)
    )
    return audit.select("file_id", EDITION, *metric_cols, "copy_of")


def _find_duplicate_files(files: DataFrame) -> DataFrame:
    """Set each file's ``copy_of`` to the earliest-arriving file with the same content, or null for the original."""
    digests = materialize(
        get_first_parts(files).select("file_id", EDITION, "arrived_at", "digest"),
        "file-digests",
    )
    originals = digests.groupBy("digest").agg(
        F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("first")
    )
    return null_safe_join(digests, originals, ["digest"]).withColumn(
        "copy_of", F.nullif("first", "file_id")
    )
