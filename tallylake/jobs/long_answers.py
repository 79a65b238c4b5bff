"""Unpivot all silver answers into one long-format table, including those with no column in gold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallylake.functions.casts import safe_cast
from tallylake.operators.conform import union_by_name
from tallylake.questionnaire import EDITION, LOAD_TIME
from tallylake.sources.lake import write_by_edition

VALUE_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "time_value": "timestamp_ntz",
}
LONG_COLUMNS = {
    EDITION: "string",
    "id": "string",
    "column_name": "string",
    **VALUE_TYPES,
}


def answers_long(table: DataFrame) -> DataFrame:
    """Unpivot a silver table to one row per non-null answer. The first column must be the id.

    Each value is placed in the text, number or time column according to its source data type.
    """
    id_field, *fields = table.schema
    answer_fields = [
        field for field in fields if field.name not in (EDITION, LOAD_TIME)
    ]
    stack_args = [
        arg
        for field in answer_fields
        for arg in (F.lit(field.name), *_typed_value_columns(field))
    ]
    wide_df = table.withColumn(
        "_id", safe_cast(F.col(id_field.name), id_field.dataType, StringType())
    )
    long_df = wide_df.select(
        EDITION, "_id", F.stack(F.lit(len(answer_fields)), *stack_args)
    ).toDF(*LONG_COLUMNS)
    return long_df.filter(
        F.isnotnull("text_value")
        | F.isnotnull("number_value")
        | F.isnotnull("time_value")
    )


def write_answers_long(silver_tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Create or overwrite the long-format table for all editions, partitioned by edition."""
    write_by_edition(
        union_by_name(map(answers_long, silver_tables.values())), output_dir
    )


def read_answers_long(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by ``write_answers_long``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in LONG_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(output_dir).select(*LONG_COLUMNS)


def _typed_value_columns(field: StructField) -> list[Column]:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        target_col = "number_value"
    elif isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        target_col = "time_value"
    else:
        target_col = "text_value"
    return [
        (F.col(field.name) if name == target_col else F.lit(None)).cast(data_type)
        for name, data_type in VALUE_TYPES.items()
    ]
