"""The input tables of a data folder. Table ``name`` is the Parquet file or folder ``name.parquet``.

Explicit schemas avoid a schema inference job and keep the edition a string even when all its
partition values look numeric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallylake.questionnaire import EDITION, GOLD_SCHEMA

SCHEMAS = {
    "responses": GOLD_SCHEMA,
    "export_files": StructType(
        [
            StructField("file_id", LongType()),
            StructField(EDITION, StringType()),
            StructField("file_name", StringType()),
            StructField("arrived_at", TimestampNTZType()),
            StructField("csv_text", StringType()),
        ]
    ),
    "submissions": StructType(
        [
            StructField("submission_id", LongType()),
            StructField("change_kind", StringType()),
            StructField("submitted_at", TimestampNTZType()),
            StructField("received_at", TimestampNTZType()),
            StructField("device_id", LongType()),
            StructField("duration_s", IntegerType()),
            *GOLD_SCHEMA,
        ]
    ),
    "answer_options": StructType(
        [
            StructField("option_id", LongType()),
            StructField(EDITION, StringType()),
            StructField("question", StringType()),
            StructField("option_text", StringType()),
            StructField("sort_order", IntegerType()),
        ]
    ),
    "population_targets": StructType(
        [
            StructField("target_id", LongType()),
            StructField(EDITION, StringType()),
            StructField("question", StringType()),
            StructField("option_text", StringType()),
            StructField("population", LongType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
