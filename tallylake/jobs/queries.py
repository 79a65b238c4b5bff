"""Wrappers that expose each batch job as a function of a Spark session and a data directory.

Each wrapper runs its job in a new scratch directory and returns the output, so the data directory is never
modified. To keep the output, call the job directly or use the CLI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.jobs import (
    audit,
    flow,
    gold,
    long_answers,
    merge,
    publish,
    release,
    repair,
    share_tables,
    silver,
    star,
    validate,
)
from tallylake.operators.conform import union_by_name
from tallylake.plans.editions import column_fill
from tallylake.questionnaire import EDITION, EDITION_NAMES, EDITIONS, LOAD_TIME
from tallylake.session import tasks_sized_for
from tallylake.sources import catalog, lake
from tallylake.sources.storage import materialize, create_scratch_folder
from tallylake.sources.tables import read_table, table_path

SCRATCH_TABLE = "tallylake_trial_gold"


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into silver and return the completeness of each written column."""
    silver_dir = create_scratch_folder(spark, "silver")
    silver.load_silver(read_table(spark, data_dir, "export_files"), silver_dir)
    return (
        column_fill(lake.read_silver(spark, silver_dir))
        .filter(F.col("records") > 0)
        .drop("data_type")
    )


def typed_silver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into silver with type inference and return each column's type and completeness."""
    silver_dir = create_scratch_folder(spark, "silver")
    silver.load_silver(
        read_table(spark, data_dir, "export_files"), silver_dir, infer_types=True
    )
    return column_fill(lake.read_silver(spark, silver_dir)).filter(
        ~F.col("column_name").isin(EDITION, LOAD_TIME)
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the silver tables."""
    gold_dir = create_scratch_folder(spark, "gold")
    gold.build_gold(spark, data_dir, gold_dir)
    return lake.read_gold(spark, gold_dir)


def gold_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve standard reports."""
    reports_dir = create_scratch_folder(spark, "reports")
    publish.publish_reports(spark, table_path(data_dir, "responses"), reports_dir)
    return publish.read_reports(spark, reports_dir)


def gold_to_share_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven share reports as wide tables and return their values in long format."""
    output_dir = create_scratch_folder(spark, "share-tables")
    share_tables.publish_share_tables(
        spark, table_path(data_dir, "responses"), output_dir
    )
    return share_tables.read_share_tables(spark, output_dir)


def gold_public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a k-anonymous (k = 10) copy of the responses with the ids removed."""
    release_dir = create_scratch_folder(spark, "release")
    release.write_release(spark, table_path(data_dir, "responses"), release_dir)
    return release.read_release(spark, release_dir)


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact, dimension and bridge tables from the responses and return them denormalized."""
    star_dir = create_scratch_folder(spark, "star")
    star.build_star(spark, table_path(data_dir, "responses"), star_dir)
    return star.denormalize_star(spark, star_dir)


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the source CSV files to the twelve reports."""
    paths = flow.Lake.under(create_scratch_folder(spark, "lake"))
    flow.run_pipeline(spark, read_table(spark, data_dir, "export_files"), paths)
    return publish.read_reports(spark, paths.reports)


def gold_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register gold in the catalog, discover the latest edition's partition, and summarize the table with SQL.

    The table stays registered as ``SCRATCH_TABLE`` for further queries until the next run replaces it.
    """
    gold_dir = create_scratch_folder(spark, "gold")
    table_name = SCRATCH_TABLE
    catalog.drop_external_table(spark, table_name)
    responses = read_table(spark, data_dir, "responses")
    is_prior_edition = F.col(EDITION).isin(*EDITION_NAMES[:-1])
    lake.write_by_edition(responses.filter(is_prior_edition), gold_dir)
    catalog.register_table(spark, gold_dir, table_name)
    lake.replace_editions(
        responses.filter(~is_prior_edition), gold_dir, EDITION_NAMES[-1:]
    )
    with tasks_sized_for(catalog.register_table(spark, gold_dir, table_name)):
        return materialize(gold.summarize_table(spark, table_name), "table-summary")


def reload_one_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the latest edition of the stored responses from its silver table."""
    gold_dir = _write_temp_gold(spark, data_dir)
    gold.reload_edition(spark, data_dir, gold_dir, EDITIONS[-1])
    return lake.read_gold(spark, gold_dir)


def gold_merge_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving answers, corrections and withdrawals into the stored responses."""
    gold_dir = _write_temp_gold(spark, data_dir)
    merge.merge_submissions(
        read_table(spark, data_dir, "submissions"),
        gold_dir,
        create_scratch_folder(spark, "anonymous"),
    )
    return lake.read_gold(spark, gold_dir)


def gold_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the responses into accepted and quarantined rows and return each row's destination and failure reasons."""
    output_dir = create_scratch_folder(spark, "validated")
    validate.validate_gold(spark, table_path(data_dir, "responses"), output_dir)
    return union_by_name(
        validate.read_validated(spark, output_dir, destination).select(
            "id", EDITION, "idade", F.lit(destination).alias("destination"), "reasons"
        )
        for destination in (validate.ACCEPTED, validate.QUARANTINE)
    )


def gold_repair_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses with single-choice answers normalized to the codebook's spelling."""
    output_dir = create_scratch_folder(spark, "repaired")
    codebook = read_table(spark, data_dir, "answer_options")
    repair.repair_gold(read_table(spark, data_dir, "responses"), codebook, output_dir)
    return lake.read_gold(spark, output_dir)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source file for size, ragged records and whether it duplicates an earlier file."""
    return audit.audit_files(
        read_table(spark, data_dir, "export_files"),
        create_scratch_folder(spark, "ragged-records"),
    )


def silver_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the silver tables into a single long-format table."""
    output_dir = create_scratch_folder(spark, "answers-long")
    long_answers.write_answers_long(lake.read_silver(spark, data_dir), output_dir)
    return long_answers.read_answers_long(spark, output_dir)


def _write_temp_gold(spark: SparkSession, data_dir: str) -> str:
    gold_dir = create_scratch_folder(spark, "gold")
    lake.write_by_edition(read_table(spark, data_dir, "responses"), gold_dir)
    return gold_dir
