"""Expose the gold table to Spark SQL as a temporary view or an external catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.questionnaire import EDITION, GOLD_SCHEMA
from tallylake.sources.lake import read_gold
from tallylake.sources.storage import Folder

GOLD_VIEW = "gold"


def register_view(
    spark: SparkSession, gold_dir: str, name: str = GOLD_VIEW
) -> DataFrame:
    """Register the gold folder as the temporary view ``name`` and return its DataFrame."""
    gold = read_gold(spark, gold_dir)
    gold.createOrReplaceTempView(name)
    return gold


def register_table(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """Register the gold folder as an external table, recover its edition partitions and return the table.

    Call again to pick up a new edition; no data is read or rewritten. Raises ``ValueError`` if ``name``
    already exists and does not point to ``gold_dir``.
    """
    gold_folder = Folder(spark, gold_dir)
    if spark.catalog.tableExists(name):
        details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
        location = details.filter(F.col("col_name") == "Location").first()
        if (
            location is None
            or Folder(spark, location["data_type"]).uri != gold_folder.uri
        ):
            raise ValueError(f"{name} already exists and does not stand for {gold_dir}")
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({GOLD_SCHEMA.toDDL()}) "
            f"USING parquet PARTITIONED BY ({EDITION}) LOCATION {{location}}",
            {"name": name},
            location=gold_folder.uri,
        )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists, keeping its data files. Raises ``ValueError`` for other table types."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
