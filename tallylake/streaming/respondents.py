"""Streams that track each respondent's latest submission, applying corrections and withdrawals.

The state keeps the latest submission for every id, including withdrawals, so a late-arriving older one
cannot overwrite it. No deduplication is needed: a duplicate never supersedes the original.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.answers import ai_status, in_latest_edition
from tallylake.functions.stats import percent
from tallylake.functions.submissions import SUBMISSION_ORDER, is_withdrawal
from tallylake.operators.conform import union_by_name
from tallylake.operators.frequencies import sum_counts_by
from tallylake.operators.latest import latest_per_key
from tallylake.questionnaire import GOLD_COLUMNS, GOLD_SCHEMA, RESPONDENT_KEY
from tallylake.sources.rewrites import StagedRewrite
from tallylake.streaming.feed import start
from tallylake.streaming.tables import OutputTable, make_idempotent_batch_writer

ID_BUCKETS = 256

_GOLD_FIELDS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in GOLD_SCHEMA
)
_RESPONSES_TABLE = OutputTable(
    "responses", f"submission_id bigint, {_GOLD_FIELDS}", "bucket"
)
_VOTES_TABLE = OutputTable(
    "votes", "id string, senioridade string, status string", "bucket"
)
_SHARES_TABLE = OutputTable(
    "shares", "senioridade string, status string, total bigint, pct double"
)


def read_current_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``track_current_responses``: each latest submission's id and gold columns."""
    return _RESPONSES_TABLE.read(spark, output_dir)


def track_current_responses(
    feed: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    buckets: int = ID_BUCKETS,
) -> StreamingQuery:
    """Upsert or delete each respondent's row in the ``responses`` table as their submissions arrive.

    The table is hash-partitioned by id into ``buckets`` partitions, and a batch rewrites only the affected
    ones. The bucket count must stay the same for the lifetime of the table.
    """

    def upsert_responses(
        latest_df: DataFrame, rewrite: StagedRewrite, batch_id: int
    ) -> None:
        _upsert(_RESPONSES_TABLE, rewrite, latest_df, RESPONDENT_KEY, buckets)

    changes_df = feed.filter(F.isnotnull("id")).select(
        *SUBMISSION_ORDER, is_withdrawal().alias("removed"), *GOLD_COLUMNS
    )
    writer = latest_per_key(
        changes_df, RESPONDENT_KEY, SUBMISSION_ORDER
    ).writeStream.outputMode("update")
    return start(
        feed.sparkSession,
        writer.foreachBatch(make_idempotent_batch_writer(output_dir, upsert_responses)),
        checkpoint_dir,
        every,
    )


def read_ai_shares(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``track_ai_shares``."""
    return _SHARES_TABLE.read(spark, output_dir)


def track_ai_shares(
    feed: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    buckets: int = ID_BUCKETS,
) -> StreamingQuery:
    """Maintain the latest edition's share of AI users per seniority level in the ``shares`` table.

    Totals are updated incrementally: each batch retracts the affected respondents' previous votes and
    adds their new ones. Votes are hash-partitioned into ``buckets`` as in ``track_current_responses``.
    """
    group_cols = ["senioridade", "status"]

    def update_shares(
        latest_df: DataFrame, rewrite: StagedRewrite, batch_id: int
    ) -> None:
        replaced_df = _upsert(_VOTES_TABLE, rewrite, latest_df, ["id"], buckets)
        count_dfs = [
            _SHARES_TABLE.read(latest_df.sparkSession, output_dir).select(
                *group_cols, "total"
            ),
            replaced_df.select(*group_cols, F.lit(-1).alias("total")),
            latest_df.filter(~F.col("removed")).select(
                *group_cols, F.lit(1).alias("total")
            ),
        ]
        totals_df = sum_counts_by(union_by_name(count_dfs), *group_cols).filter(
            F.col("total") > 0
        )
        seniority_total = F.sum("total").over(Window.partitionBy("senioridade"))
        _SHARES_TABLE.replace(
            rewrite, totals_df.withColumn("pct", percent("total", seniority_total))
        )

    submissions_df = feed.filter(in_latest_edition() & F.isnotnull("id")).withColumn(
        "status", ai_status()
    )
    is_excluded = is_withdrawal() | F.isnull("senioridade") | F.isnull("status")
    changes_df = submissions_df.select(
        "id", *SUBMISSION_ORDER, *group_cols, is_excluded.alias("removed")
    )
    writer = latest_per_key(
        changes_df, ["id"], SUBMISSION_ORDER
    ).writeStream.outputMode("update")
    return start(
        feed.sparkSession,
        writer.foreachBatch(make_idempotent_batch_writer(output_dir, update_shares)),
        checkpoint_dir,
        every,
    )


def _upsert(
    table: OutputTable,
    rewrite: StagedRewrite,
    changes_df: DataFrame,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Upsert changes by key, deleting those flagged ``removed``, and return the replaced or deleted rows."""
    spark = changes_df.sparkSession
    bucket_col = F.concat_ws(
        "of", F.pmod(F.xxhash64("id"), F.lit(buckets)), F.lit(buckets)
    )
    if any(
        not name.endswith(f"of{buckets}")
        for name in table.partitions(spark, rewrite.root.path)
    ):
        raise ValueError(
            f"the table {table.name} was not created with {buckets} buckets"
        )
    affected_buckets = [
        row[0] for row in changes_df.select(bucket_col).distinct().collect()
    ]
    existing_df = table.read(spark, rewrite.root.path, affected_buckets)
    merged_df = existing_df.join(changes_df, list(keys), "anti").unionByName(
        changes_df.filter(~F.col("removed")).select(existing_df.columns)
    )
    table.replace(rewrite, merged_df.withColumn("bucket", bucket_col), affected_buckets)
    return existing_df.join(changes_df, list(keys), "semi")
