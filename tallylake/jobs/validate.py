"""Run data quality checks on gold before analysis and quarantine the rows that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallylake.functions.text import blank_to_null, is_blank, concat_matching_names
from tallylake.operators.conform import require_schema
from tallylake.operators.frequencies import count_by
from tallylake.operators.joins import salted_join
from tallylake.questionnaire import (
    EDITION,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    PLAUSIBLE_AGES,
    QUESTIONS,
    RESPONDENT_KEY,
)
from tallylake.session import tasks_sized_for
from tallylake.sources.lake import TRACE_COLUMNS, read_gold, write_by_edition
from tallylake.sources.storage import Folder, materialize, validate_no_path_overlap

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
VALIDATED_SCHEMA = StructType([*GOLD_SCHEMA, StructField("reasons", StringType())])


def with_failure_reasons(gold: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the checks each row fails, or an empty string if it passes them all.

    A row fails if its id is blank or duplicated within the edition, if its age is non-null and
    outside the range 14 to 100, or if all of its answers are blank.
    """
    # Count null and blank ids too, since they can skew the join and need salting like any other hot key.
    duplicate_keys = materialize(
        count_by(gold, *RESPONDENT_KEY).filter(F.col("total") > 1), "repeated-ids"
    )
    checks = {
        "missing_id": is_blank("id"),
        "repeated_id": F.isnotnull("total") & ~is_blank("id"),
        "bad_age": ~F.col("idade").between(*PLAUSIBLE_AGES),
        "no_answers": F.coalesce(*map(blank_to_null, QUESTIONS)).isNull(),
    }
    flagged_df = salted_join(
        gold, duplicate_keys, RESPONDENT_KEY, "left", key_sizes=duplicate_keys
    )
    return flagged_df.select(
        *GOLD_COLUMNS, concat_matching_names(checks).alias("reasons")
    )


def validate_gold(spark: SparkSession, gold_dir: str, output_dir: str) -> None:
    """Write or overwrite the accepted and quarantine tables, both partitioned by edition.

    Both directories (see ``destination_path``) come from a single write, so every row ends up in
    exactly one of them. Raises ``ValueError`` if the input does not match the gold schema.
    """
    validate_no_path_overlap(spark, output_dir, gold_dir)
    input_df = spark.read.parquet(gold_dir).drop(*TRACE_COLUMNS)
    # Ignore the edition column's type, which Spark only infers from the partition directory names.
    require_schema(
        (
            input_df.withColumn(EDITION, F.lit(""))
            if EDITION in input_df.columns
            else input_df
        ),
        GOLD_SCHEMA,
    )

    destination = F.when(F.col("reasons") == "", ACCEPTED).otherwise(QUARANTINE)
    with tasks_sized_for(gold := read_gold(spark, gold_dir)):
        routed_df = with_failure_reasons(gold).withColumn("destination", destination)
        write_by_edition(routed_df, output_dir, split_by=["destination"])
    for table_name in (ACCEPTED, QUARANTINE):
        Folder(spark, destination_path(output_dir, table_name)).create()


def destination_path(output_dir: str, destination: str) -> str:
    """Return the partition directory of the accepted or quarantine table."""
    return f"{output_dir}/destination={destination}"


def read_validated(spark: SparkSession, output_dir: str, destination: str) -> DataFrame:
    """Read the gold columns and ``reasons`` from the accepted or quarantine table."""
    return spark.read.schema(VALIDATED_SCHEMA).parquet(
        destination_path(output_dir, destination)
    )
