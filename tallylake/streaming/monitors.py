"""Fieldwork monitors. Each submission is counted once, by event time, however late it arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.answers import in_latest_edition
from tallylake.functions.submissions import is_answer, is_late, is_withdrawal
from tallylake.functions.text import split_list_answer
from tallylake.operators.frequencies import top_k_per_group
from tallylake.operators.joins import null_safe_join
from tallylake.operators.sessions import sessionize
from tallylake.questionnaire import EDITION, LANGUAGES, RESPONDENT_KEY
from tallylake.sources.rewrites import StagedRewrite
from tallylake.streaming.feed import deduplicate_stream, start
from tallylake.streaming.tables import OutputTable, make_idempotent_batch_writer

BURST_GAP_MINUTES = 30
BURST_GAP = f"{BURST_GAP_MINUTES} minutes"
MIN_BURST_SUBMISSIONS = 3

_TOKEN_FIELDS = f"{EDITION} string, id string"
_METRIC_FIELDS = (
    "answers bigint, withdrawals bigint, late bigint, mean_duration_s double"
)
_HOURS_TABLE = OutputTable(
    "hours", f"hour_start timestamp_ntz, regiao string, {_METRIC_FIELDS}"
)
_RANKING_TABLE = OutputTable(
    "ranking", "sent_on date, place int, lang string, mentions bigint"
)
_SUBMISSIONS_TABLE = OutputTable(
    "sendings",
    f"{_TOKEN_FIELDS}, submission_id bigint, submitted_at timestamp_ntz, device_id bigint",
    "day",
)
_BURSTS_TABLE = OutputTable(
    "bursts",
    f"{_TOKEN_FIELDS}, first_at timestamp_ntz, last_at timestamp_ntz, total bigint, devices bigint",
    "last_day",
)


def read_hourly_intake(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``track_hourly_intake``."""
    return _HOURS_TABLE.read(spark, output_dir)


def track_hourly_intake(
    feed: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count answers, withdrawals and late rows, and average the duration, per hour and region."""

    def upsert_metrics(
        batch_df: DataFrame, rewrite: StagedRewrite, batch_id: int
    ) -> None:
        unchanged_df = null_safe_join(
            _HOURS_TABLE.read(batch_df.sparkSession, output_dir),
            batch_df,
            ["hour_start", "regiao"],
            "anti",
        )
        _HOURS_TABLE.replace(
            rewrite,
            unchanged_df.union(batch_df.select(unchanged_df.columns)).hint("rebalance"),
        )

    submissions_df = feed.filter(F.isnotnull("submitted_at")).select(
        "submission_id",
        "submitted_at",
        "received_at",
        "change_kind",
        "regiao",
        "duration_s",
    )
    hourly_df = (
        deduplicate_stream(submissions_df, "submission_id")
        .groupBy(F.window("submitted_at", "1 hour"), "regiao")
        .agg(
            F.count_if(~is_withdrawal()).alias("answers"),
            F.count_if(is_withdrawal()).alias("withdrawals"),
            F.count_if(is_late()).alias("late"),
            F.avg("duration_s").alias("mean_duration_s"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    writer = hourly_df.writeStream.outputMode("update").foreachBatch(
        make_idempotent_batch_writer(output_dir, upsert_metrics)
    )
    return start(feed.sparkSession, writer, checkpoint_dir, every)


def read_daily_languages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``track_daily_languages``."""
    return _RANKING_TABLE.read(spark, output_dir)


def track_daily_languages(
    feed: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each day's ten most mentioned languages in the latest edition's responses.

    Counts only increase, so a day's new top ten can be computed from its previous top ten and the updated counts.
    """

    def update_ranking(
        batch_df: DataFrame, rewrite: StagedRewrite, batch_id: int
    ) -> None:
        candidates_df = (
            _RANKING_TABLE.read(batch_df.sparkSession, output_dir)
            .drop("place")
            .unionByName(batch_df)
        )
        counts_df = candidates_df.groupBy("sent_on", "lang").agg(
            F.max("mentions").alias("mentions")
        )
        _RANKING_TABLE.replace(
            rewrite, top_k_per_group(counts_df, ["sent_on"], "lang", by="mentions")
        )

    responses_df = feed.filter(
        is_answer()
        & in_latest_edition()
        & F.isnotnull("submitted_at")
        & F.isnotnull(LANGUAGES)
    )
    languages_df = responses_df.select(
        "submission_id", F.to_date("submitted_at").alias("sent_on"), LANGUAGES
    )
    exploded_df = deduplicate_stream(languages_df, "submission_id").withColumn(
        "lang", F.explode(split_list_answer(LANGUAGES))
    )
    mentions_df = exploded_df.groupBy("sent_on", "lang").agg(
        F.count("*").alias("mentions")
    )
    writer = mentions_df.writeStream.outputMode("update").foreachBatch(
        make_idempotent_batch_writer(output_dir, update_ranking)
    )
    return start(feed.sparkSession, writer, checkpoint_dir, every)


def read_token_bursts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``track_token_bursts``."""
    return _BURSTS_TABLE.read(spark, output_dir)


def find_bursts(submissions_df: DataFrame) -> DataFrame:
    """Return sessions of at least three submissions from one token, with gaps of at most 30 minutes."""
    bursts_df = sessionize(
        submissions_df,
        RESPONDENT_KEY,
        "submitted_at",
        BURST_GAP,
        "device_id",
        MIN_BURST_SUBMISSIONS,
    )
    return bursts_df.withColumnRenamed("distinct", "devices")


def track_token_bursts(
    feed: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of submission bursts, which indicate a leaked invitation token.

    A session window would hold all devices of a leaked token in one state row. Instead, submission times are
    appended to a narrow table partitioned by day, and a batch recomputes only the bursts adjacent to its rows.
    It reads only the partitions for those rows and bursts, so only a long-running burst causes a long lookback.
    """
    gap = F.expr(f"INTERVAL {BURST_GAP}")
    # How far from a new row a session can extend while still too small to be stored as a burst.
    search_margin = gap * (MIN_BURST_SUBMISSIONS - 1)

    def update_bursts(
        batch_df: DataFrame, rewrite: StagedRewrite, batch_id: int
    ) -> None:
        spark = batch_df.sparkSession
        submitted_at = F.col("submitted_at")
        if not (
            days := _collect_days_in_range(
                batch_df, submitted_at - search_margin, submitted_at + search_margin
            )
        ):
            return
        _SUBMISSIONS_TABLE.append(
            rewrite,
            batch_df.distinct().withColumn("day", F.to_date(submitted_at)),
            days,
            batch_id,
        )

        first_day = min(days)
        slots_df = batch_df.select(
            *RESPONDENT_KEY, _time_slot(submitted_at).alias("slot")
        ).distinct()
        if candidate_days := [
            day
            for day in _BURSTS_TABLE.partitions(spark, output_dir)
            if day >= first_day
        ]:
            days |= _collect_days_in_range(
                _find_adjacent_bursts(
                    _BURSTS_TABLE.read(spark, output_dir, candidate_days), slots_df
                ),
                F.col("first_at"),
                F.col("last_at"),
            )
        existing_df = _BURSTS_TABLE.read(spark, output_dir, days)
        history_df = _SUBMISSIONS_TABLE.read(spark, output_dir, days).join(
            slots_df.drop("slot").distinct(), list(RESPONDENT_KEY), "semi"
        )
        unchanged_df = existing_df.join(
            _find_adjacent_bursts(existing_df, slots_df),
            [*RESPONDENT_KEY, "first_at"],
            "anti",
        )
        bursts_df = unchanged_df.unionByName(
            _find_adjacent_bursts(
                find_bursts(history_df.unionByName(batch_df).distinct()), slots_df
            )
        )
        _BURSTS_TABLE.replace(
            rewrite, bursts_df.withColumn("last_day", F.to_date("last_at")), days
        )

    valid_df = feed.dropna(subset=["id", "submitted_at"])
    writer = valid_df.select(
        *RESPONDENT_KEY, "submission_id", "submitted_at", "device_id"
    ).writeStream
    return start(
        feed.sparkSession,
        writer.foreachBatch(make_idempotent_batch_writer(output_dir, update_bursts)),
        checkpoint_dir,
        every,
    )


def _time_slot(timestamp: Column) -> Column:
    """Return the index of the timestamp's time slot. Each slot is ``BURST_GAP_MINUTES`` long."""
    minutes = (
        F.unix_date(F.to_date(timestamp)).cast("bigint") * 24 * 60
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )
    return F.floor(minutes / BURST_GAP_MINUTES)


def _find_adjacent_bursts(bursts_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Return the bursts that overlap or are adjacent to a time slot of the same token."""
    slot_col = F.explode(
        F.sequence(_time_slot(F.col("first_at")) - 1, _time_slot(F.col("last_at")) + 1)
    )
    return (
        bursts_df.withColumn("slot", slot_col)
        .join(slots_df, [*RESPONDENT_KEY, "slot"], "semi")
        .drop("slot")
        .distinct()
    )


def _collect_days_in_range(
    df: DataFrame, start_time: Column, end_time: Column
) -> set[str]:
    """Collect the dates covered by any row's time range. Only distinct dates reach the driver, so the set is small."""
    days_df = df.select(
        F.explode(F.sequence(F.to_date(start_time), F.to_date(end_time))).alias("day")
    ).distinct()
    return {row[0] for row in days_df.select(F.col("day").cast("string")).collect()}
