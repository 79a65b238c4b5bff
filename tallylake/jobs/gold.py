"""Silver to gold: conform the per-edition tables to one schema and union them, partitioned by edition."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.conform import conform, union_by_name
from tallylake.operators.frequencies import count_by
from tallylake.questionnaire import (
    EDITION,
    EDITION_NAMES,
    EDITIONS,
    GOLD_SCHEMA,
    Edition,
    get_editions_by_name,
)
from tallylake.sources import lake
from tallylake.sources.storage import validate_no_path_overlap

log = logging.getLogger(__name__)

EDITION_SUMMARY_SQL = """
SELECT ano_pesquisa,
       count(*)                 AS total,
       count_if(id IS NULL)     AS null_ids,
       count(DISTINCT id)       AS distinct_ids,
       min(idade)               AS min_idade,
       max(idade)               AS max_idade,
       count(modelo_trabalho)   AS with_work_model,
       count(uso_ia_generativa) AS with_ai_answer
FROM IDENTIFIER(:table)
GROUP BY ano_pesquisa
"""


def union_editions(
    silver_tables: Mapping[str, DataFrame], editions: Sequence[Edition] = EDITIONS
) -> DataFrame:
    """Conform the silver tables to the gold schema and union them, without dropping rows or shuffling.

    The result includes the lineage (trace) columns if any input table has them.
    """
    trace_mapping = {name: lake.TRACE_PREFIX + name for name in lake.TRACE_COLUMNS}
    has_trace_columns = any(
        set(trace_mapping.values()) <= set(df.columns) for df in silver_tables.values()
    )
    schema = lake.TRACED_GOLD_SCHEMA if has_trace_columns else GOLD_SCHEMA

    def conform_edition(edition: Edition) -> DataFrame:
        df = silver_tables[edition.name]
        column_mapping = {
            name: lake.resolve_silver_column(df, source)
            for name, source in edition.columns.items()
        }
        return conform(
            df, {**column_mapping, **trace_mapping, EDITION: EDITION}, schema
        )

    return union_by_name(
        map(conform_edition, get_editions_by_name(silver_tables, editions))
    )


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    editions: Sequence[Edition] = EDITIONS,
) -> None:
    """Create or overwrite the given editions of the gold table from their silver tables.

    Passing all editions overwrites the whole table; passing a subset leaves the other partitions unchanged.
    """
    validate_no_path_overlap(
        spark,
        gold_dir,
        *(lake.silver_path(silver_dir, edition.name) for edition in editions),
    )
    lake.prepare_gold_for_update(spark, gold_dir)
    gold_df = union_editions(lake.read_silver(spark, silver_dir, editions), editions)
    names = {edition.name for edition in editions}
    if names >= set(EDITION_NAMES):
        lake.write_by_edition(gold_df, gold_dir)
    else:
        lake.replace_editions(gold_df, gold_dir, names)
    log.info("wrote gold to %s", gold_dir)


def reload_edition(
    spark: SparkSession, silver_dir: str, gold_dir: str, edition: Edition
) -> None:
    """Create or overwrite one edition's gold partition from its silver table, leaving the others unchanged."""
    lake.prepare_gold_for_update(spark, gold_dir)
    edition_df = union_editions(
        lake.read_silver(spark, silver_dir, [edition]), [edition]
    )
    lake.replace_editions(
        edition_df.withColumn(EDITION, F.lit(edition.name)), gold_dir, [edition.name]
    )
    log.info("replaced edition %s in %s", edition.name, gold_dir)


def check_row_counts(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    editions: Sequence[Edition] = EDITIONS,
) -> None:
    """Raise ``ValueError`` if silver and gold row counts differ for the given editions or any other in silver."""
    other_editions = [
        edition
        for edition in lake.list_silver_editions(spark, silver_dir)
        if edition not in editions
    ]
    silver_tables = lake.read_silver(spark, silver_dir, [*editions, *other_editions])
    silver_dfs = [
        silver_tables[name].select(
            F.lit(name).alias(EDITION), F.lit("silver").alias("layer")
        )
        for name in silver_tables
    ]
    gold_df = lake.read_gold(spark, gold_dir).filter(
        F.col(EDITION).isin(list(silver_tables))
    )
    combined_df = union_by_name(
        [*silver_dfs, gold_df.select(EDITION, F.lit("gold").alias("layer"))]
    )
    counts = {
        (name, layer): total
        for name, layer, total in count_by(combined_df, EDITION, "layer").collect()
    }
    for name in silver_tables:
        silver_count = counts.get((name, "silver"), 0)
        gold_count = counts.get((name, "gold"), 0)
        if silver_count != gold_count:
            raise ValueError(
                f"edition {name} has {silver_count} silver rows but {gold_count} gold rows"
            )


def summarize_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Query a registered gold table or view with Spark SQL for per-edition summary statistics."""
    return spark.sql(EDITION_SUMMARY_SQL, {"table": table_name})
