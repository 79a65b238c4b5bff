"""Model gold as fact, dimension and bridge tables, so that SQL can filter on any answer without splitting lists.

Each question has a dimension ``dim_<question>`` with ``answer_key`` and ``answer``. ``fact_response`` has one row per
gold row, with a foreign key ``<question>_key`` for each single-choice question. ``bridge_option`` has one row per
response, multi-select question and selected option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.text import parse_distinct_options
from tallylake.operators.conform import union_by_name
from tallylake.operators.frequencies import value_counts
from tallylake.questionnaire import (
    EDITION,
    LIST_QUESTIONS,
    QUESTIONS,
    SINGLE_CHOICE_QUESTIONS,
)
from tallylake.session import run_concurrently
from tallylake.sources.lake import read_gold, write_by_edition
from tallylake.sources.storage import (
    Folder,
    materialize,
    release_materialized,
    validate_no_path_overlap,
)

FACTS, BRIDGE = "fact_response", "bridge_option"

_DIMENSIONS = "dimensions"
_ANSWER_KEYS = [f"{name}_key" for name in SINGLE_CHOICE_QUESTIONS]
_SCHEMAS = {
    FACTS: f"response_key long, id string, idade int, {' long, '.join(_ANSWER_KEYS)} long, {EDITION} string",
    BRIDGE: f"response_key long, answer_key long, question string, {EDITION} string",
}


def build_star(spark: SparkSession, gold_dir: str, star_dir: str) -> None:
    """Write or overwrite the star schema tables under ``star_dir`` and register them as temporary views.

    Surrogate keys are materialized before they are referenced, so task retries cannot reassign them. Each
    dimension is read back from its own directory, which lets the planner broadcast only the small ones.
    """
    validate_no_path_overlap(spark, star_dir, gold_dir)
    responses = materialize(
        read_gold(spark, gold_dir).withColumn(
            "response_key", F.monotonically_increasing_id()
        ),
        "keyed",
    )
    raw_answers = value_counts(responses, [], QUESTIONS, "question", "cell").filter(
        F.isnotnull("cell")
    )
    answers = F.when(
        F.col("question").isin(*LIST_QUESTIONS), parse_distinct_options("cell")
    ).otherwise(F.array("cell"))
    answers = raw_answers.select(
        "question", F.explode(answers).alias("answer")
    ).distinct()
    writer = answers.withColumn("answer_key", F.monotonically_increasing_id()).write
    writer.option("partitionOverwriteMode", "static").parquet(
        f"{star_dir}/{_DIMENSIONS}", "overwrite", "question"
    )
    for name in QUESTIONS:
        Folder(spark, _dimension_path(star_dir, name)).create()

    facts = responses
    for name in SINGLE_CHOICE_QUESTIONS:
        facts = facts.join(
            _read_dimension(spark, star_dir, name).toDF(f"{name}_key", name),
            name,
            "left",
        )
    bridge = union_by_name(
        responses.withColumn("answer", F.explode(parse_distinct_options(name)))
        .join(_read_dimension(spark, star_dir, name), "answer")
        .select("response_key", "answer_key", F.lit(name).alias("question"), EDITION)
        for name in LIST_QUESTIONS
    )
    write_args = [
        (
            facts.select("response_key", "id", "idade", *_ANSWER_KEYS, EDITION),
            f"{star_dir}/{FACTS}",
        ),
        (bridge, f"{star_dir}/{BRIDGE}", ["question"]),
    ]
    run_concurrently(spark, lambda args: write_by_edition(*args), write_args)
    release_materialized(responses)
    register_star(spark, star_dir)


def register_star(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """Register the star schema tables as temporary views and return them keyed by name."""
    tables = {
        name: spark.read.schema(schema).parquet(f"{star_dir}/{name}")
        for name, schema in _SCHEMAS.items()
    }
    tables |= {
        f"dim_{name}": _read_dimension(spark, star_dir, name) for name in QUESTIONS
    }
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables


def denormalize_star(spark: SparkSession, star_dir: str) -> DataFrame:
    """Join each fact row to its answer text. Multi-select questions become sorted, possibly empty, option arrays."""
    tables = register_star(spark, star_dir)
    responses = tables[FACTS]
    for name in SINGLE_CHOICE_QUESTIONS:
        responses = responses.join(
            tables[f"dim_{name}"].toDF(f"{name}_key", name), f"{name}_key", "left"
        )
    selections = tables[BRIDGE].join(
        union_by_name(tables[f"dim_{name}"] for name in LIST_QUESTIONS), "answer_key"
    )
    options_by_response = selections.groupBy("response_key").agg(
        *(
            F.collect_list(F.when(F.col("question") == name, F.col("answer"))).alias(
                name
            )
            for name in LIST_QUESTIONS
        )
    )
    option_cols = (
        F.sort_array(F.coalesce(name, F.array())).alias(name) for name in LIST_QUESTIONS
    )
    responses = responses.join(options_by_response, "response_key", "left")
    return responses.select(
        "response_key", "id", "idade", *SINGLE_CHOICE_QUESTIONS, *option_cols, EDITION
    )


def _read_dimension(spark: SparkSession, star_dir: str, question: str) -> DataFrame:
    return spark.read.schema("answer_key long, answer string").parquet(
        _dimension_path(star_dir, question)
    )


def _dimension_path(star_dir: str, question: str) -> str:
    return f"{star_dir}/{_DIMENSIONS}/question={question}"
