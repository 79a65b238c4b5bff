"""Build a k-anonymous copy of gold for public release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallylake.operators.frequencies import sum_counts_by, count_by
from tallylake.operators.joins import null_safe_join
from tallylake.questionnaire import EDITION, GOLD_SCHEMA, PLAUSIBLE_AGES, QUESTIONS
from tallylake.sources.lake import read_gold, write_by_edition
from tallylake.sources.storage import materialize, validate_no_path_overlap

MIN_GROUP_SIZE = 10
# At a few hundred bytes per group, this is close to Spark's default 10 MB broadcast threshold.
BROADCAST_GROUPS = 20_000
# Listed in suppression order.
QUASI_IDENTIFIERS = (
    "estado",
    "cor_raca_etnia",
    "cargo",
    "age_decade",
    "nivel_ensino",
    "regiao",
    "genero",
)
RELEASE_SCHEMA = StructType(
    [
        StructField("age_decade", IntegerType()),
        *(GOLD_SCHEMA[name] for name in (*QUESTIONS, EDITION)),
        StructField("group_size", LongType()),
    ]
)

_GROUP_KEYS = [EDITION, *QUASI_IDENTIFIERS]


def anonymize(gold: DataFrame, min_rows: int = MIN_GROUP_SIZE) -> DataFrame:
    """Drop the id, generalize age to its decade, and enforce k-anonymity per edition with k = ``min_rows``.

    Each of the ``QUASI_IDENTIFIERS`` in turn is suppressed (set to null) in undersized groups, which may merge them
    into larger ones. Groups still undersized after full suppression are dropped. ``group_size`` is the final size.

    The final groups are computed from successive rollups of the group counts. The ``BROADCAST_GROUPS`` largest groups
    that need no suppression are broadcast, so only the remaining rows are shuffled to look up their suppression level.
    """
    decade = F.when(
        F.col("idade").between(*PLAUSIBLE_AGES), F.col("idade") - F.col("idade") % 10
    )
    df = gold.withColumn("age_decade", decade)
    group_counts = materialize(count_by(df, *_GROUP_KEYS), "trait-cells")
    unsuppressed, _ = _split_finalized_groups(group_counts, 0, min_rows)
    # Materialize so that both joins see the same groups regardless of how ties are broken.
    top_groups = F.broadcast(
        materialize(
            unsuppressed.orderBy(F.desc("group_size")).limit(BROADCAST_GROUPS),
            "largest-groups",
        )
    )
    remaining_df = null_safe_join(
        null_safe_join(df, top_groups, _GROUP_KEYS, "anti"),
        _compute_suppression_levels(group_counts, 0, min_rows),
        _GROUP_KEYS,
    )
    masked_cols = {
        name: F.when(F.col("lost") <= index, F.col(name))
        for index, name in enumerate(QUASI_IDENTIFIERS)
    }
    return (
        null_safe_join(df, top_groups, _GROUP_KEYS)
        .unionByName(remaining_df)
        .withColumns(masked_cols)
        .select(RELEASE_SCHEMA.names)
    )


def write_release(
    spark: SparkSession, gold_dir: str, release_dir: str, min_rows: int = MIN_GROUP_SIZE
) -> None:
    """Write or overwrite the anonymized table, partitioned by edition. Nothing else is written to its directory."""
    validate_no_path_overlap(spark, release_dir, gold_dir)
    write_by_edition(anonymize(read_gold(spark, gold_dir), min_rows), release_dir)


def read_release(spark: SparkSession, release_dir: str) -> DataFrame:
    """Read the table written by ``write_release``."""
    return (
        spark.read.schema(RELEASE_SCHEMA)
        .parquet(release_dir)
        .select(RELEASE_SCHEMA.names)
    )


def _compute_suppression_levels(
    group_counts: DataFrame, level: int, min_rows: int
) -> DataFrame:
    """Return each group's final suppression level (``lost``) and ``group_size``, omitting groups that stay undersized.

    ``group_counts`` holds materialized counts by edition and all but the first ``level`` quasi-identifiers. Groups
    that are not final are rolled up without the next quasi-identifier and inherit the merged group's result.
    """
    finalized, pending = _split_finalized_groups(group_counts, level, min_rows)
    if level == len(QUASI_IDENTIFIERS):
        return finalized
    rollup_keys = [EDITION, *QUASI_IDENTIFIERS[level + 1 :]]
    rollup_counts = materialize(sum_counts_by(pending, *rollup_keys), "release-groups")
    return finalized.unionByName(
        null_safe_join(
            pending.drop("total"),
            _compute_suppression_levels(rollup_counts, level + 1, min_rows),
            rollup_keys,
        )
    )


def _split_finalized_groups(
    group_counts: DataFrame, level: int, min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the results for groups finalized at this suppression level and the counts for those still pending.

    A large enough group is not final if its next quasi-identifier is null, because suppression may add rows to it.
    """
    is_final = F.col("total") >= min_rows
    if level < len(QUASI_IDENTIFIERS):
        is_final &= F.isnotnull(QUASI_IDENTIFIERS[level])
    finalized = (
        group_counts.filter(is_final)
        .withColumnRenamed("total", "group_size")
        .withColumn("lost", F.lit(level))
    )
    return finalized, group_counts.filter(~is_final)
