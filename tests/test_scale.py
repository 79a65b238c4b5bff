"""Tests for scan volume and shuffle skew, using task metrics from Spark's event log."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallylake import session
from tallylake.cli import QUERIES
from tallylake.jobs import merge, silver, validate
from tallylake.plans.reports import REPORTS
from tallylake.sources import deliveries, lake
from tallylake.sources.tables import read_table, table_path
from tallylake.streaming.queries import STREAMS
from tests.support import load_rows, rows_of, sample_dir, settings, write_rows

# Simulate cluster-scale behavior on small data: disable broadcast joins and lower partition size thresholds to a few KB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

SINGLE_SCAN_QUERIES = [
    *REPORTS,
    "topline_frequencies",
    "banner_crosstabs",
    "question_association",
    "top_roles_by_state",
    "share_change_between_editions",
    "high_pay_change_decomposition",
    "seniority_transitions",
    "bootstrap_mean_pay",
    "pay_drivers",
    "language_reach_by_role",
    "language_cloud_affinity",
    "language_cover_sequence",
    "language_stack_segments",
    "frequent_tool_sets",
    "codebook_multiselect_counts",
    "poststratified_shares",
]
KEYED_BY_RESPONDENT = [
    "duplicate_respondents",
    "seniority_transitions",
    "stratified_sample",
    "gold_validate_quarantine",
    "gold_merge_submissions",
    "approx_duration_quantiles",
    "linked_token_groups",
    "stream_dedupe_submissions",
    "stream_current_responses",
    "stream_token_bursts",
]


@pytest.fixture(scope="module")
def event_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def spark_settings(event_dir):
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.shuffle.compress": "false",
    }


@pytest.fixture(scope="module")
def stages_of(spark, event_dir):
    """Return a function that runs a named query or an action and returns its task metrics grouped by stage."""

    def collect_stage_metrics(name=None, data_dir=None, action=None):
        listener_bus = spark.sparkContext._jsc.sc().listenerBus()
        listener_bus.waitUntilEmpty()
        with next(event_dir.glob("local-*")).open() as log:
            log.seek(0, 2)
            (
                action()
                if action
                else QUERIES[name](spark, data_dir)
                .write.format("noop")
                .mode("overwrite")
                .save()
            )
            listener_bus.waitUntilEmpty()
            stages = defaultdict(list)
            for event in (
                json.loads(line)
                for line in log
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            ):
                stages[event["Stage ID"]].append(event["Task Metrics"])
        return list(stages.values())

    return collect_stage_metrics


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write skewed tables: a third of the rows duplicate one record, and another third share a synthetic hot key."""
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    for name, hot_keys in {
        "responses": {"id": "leaked"},
        "submissions": {"id": "leaked", "device_id": 7},
    }.items():
        df = read_table(spark, sample_dir("sf0.1"), name)
        copy_index = F.explode(F.sequence(F.lit(1), F.lit(df.count() // 2))).alias(
            "copy"
        )
        duplicates_df = df.dropna().limit(1).select("*", copy_index).drop("copy")
        for column, value in hot_keys.items():
            df = df.withColumn(
                column,
                F.when(F.xxhash64(*df.columns) > 0, value).otherwise(F.col(column)),
            )
        df.union(duplicates_df).repartition(16).write.parquet(
            table_path(output_dir, name)
        )
    return output_dir


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_scans_responses_once(spark, stages_of, data_dir, name):
    row_count = read_table(spark, data_dir, "responses").count()
    records_read = [
        sum(task["Input Metrics"]["Records Read"] for task in stage)
        for stage in stages_of(name, data_dir)
    ]
    assert records_read.count(row_count) == 1


@pytest.mark.parametrize("name", KEYED_BY_RESPONDENT)
def test_hot_keys_do_not_cause_shuffle_skew(spark, stages_of, skewed_dir, name):
    with settings(spark, CLUSTER_CONF):
        stages = stages_of(name, skewed_dir)
    shuffle_reads = [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in stage]
        for stage in stages
    ]
    max_task_shares = [
        max(counts) / sum(counts) for counts in shuffle_reads if sum(counts) > 10_000
    ]
    assert max(max_task_shares) < 0.2


def sum_task_metric(stages, group, metric):
    return sum(task[group][metric] for stage in stages for task in stage)


def test_null_ids_do_not_skew_validation(spark, stages_of, tmp_path):
    gold_df = read_table(spark, sample_dir("sf0.1"), "responses").withColumn(
        "id", F.expr("if(idade > 30, id, NULL)")
    )
    gold_df.withColumn("ano_pesquisa", F.lit("2024")).repartition(16).write.parquet(
        str(tmp_path / "gold")
    )
    with settings(
        spark, CLUSTER_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        stages = stages_of(
            action=lambda: validate.validate_gold(
                spark, str(tmp_path / "gold"), str(tmp_path / "out")
            )
        )
    records_per_task = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in stages[-1]
    ]
    assert max(records_per_task) / sum(records_per_task) < 0.2


def test_csv_load_scans_twice_and_shuffles_only_oversized_files(
    spark, stages_of, tmp_path, monkeypatch
):
    files_df = read_table(spark, sample_dir("sf0.1"), "export_files")
    sizes = [row[0] for row in files_df.select(F.octet_length("csv_text")).collect()]

    def run_load(name):
        stages = stages_of(
            action=lambda: silver.load_silver(files_df, str(tmp_path / name))
        )
        scans = [
            stage
            for stage in stages
            if sum_task_metric([stage], "Input Metrics", "Records Read") == len(sizes)
        ]
        tables = lake.read_silver(spark, str(tmp_path / name)).values()
        tables = [table.drop("data_ingestao_silver") for table in tables]
        return (
            scans,
            sum_task_metric(stages, "Shuffle Write Metrics", "Shuffle Bytes Written"),
            list(map(rows_of, tables)),
        )

    _, shuffle_bytes, baseline_rows = run_load("ordinary")
    assert shuffle_bytes < 0.01 * sum(sizes)
    monkeypatch.setattr(deliveries, "ORDINARY_FILE_BYTES", 200_000)
    scans, shuffle_bytes, repartitioned_rows = run_load("spread")
    assert len(scans) == 2 and repartitioned_rows == baseline_rows
    assert shuffle_bytes == pytest.approx(
        sum(size for size in sizes if size > 200_000), rel=0.1
    )


def test_merge_writes_gold_once(spark, stages_of, tmp_path):
    gold_df, submissions_df = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("responses", "submissions")
    )
    gold_dir = str(tmp_path / "gold")
    lake.write_by_edition(gold_df, gold_dir)
    stages = stages_of(
        action=lambda: merge.merge_submissions(
            submissions_df, gold_dir, str(tmp_path / "anonymous")
        )
    )
    records_written = sum_task_metric(stages, "Output Metrics", "Records Written")
    assert (
        records_written
        <= lake.read_gold(spark, gold_dir).count() + submissions_df.count()
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("token-bursts", "bursts"),
        ("ai-shares", "shares"),
        ("current-responses", "responses"),
    ],
)
def test_small_micro_batch_reads_and_writes_incrementally(
    spark, stages_of, tmp_path, name, table
):
    rows = sorted(
        load_rows(sample_dir("sf0.1"), "submissions"),
        key=lambda row: str(row["submitted_at"] or ""),
    )
    stream = STREAMS[name]
    output_dir = str(tmp_path / "output")

    def ingest_batch(batch_index, batch):
        write_rows(tmp_path / "source" / f"{batch_index}.parquet", "submissions", batch)
        stream_df = stream.feed(spark, str(tmp_path / "source"))
        stream.start(
            stream_df, output_dir, str(tmp_path / "checkpoint")
        ).awaitTermination()

    ingest_batch(0, rows[:-20])
    stages = stages_of(action=lambda: ingest_batch(1, rows[-20:]))
    assert sum_task_metric(stages, "Input Metrics", "Records Read") < 0.1 * len(rows)
    assert sum_task_metric(stages, "Output Metrics", "Records Written") < 0.05 * len(
        rows
    )
    result_df = stream.read(spark, output_dir)
    assert rows_of(
        spark.read.parquet(f"{output_dir}/{table}").select(result_df.columns)
    ) == rows_of(result_df)


def max_task_shuffle_records(stages):
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for stage in stages
        for task in stage
    )


def peak_writer_memory(stages):
    tasks = (
        task
        for stage in stages
        for task in stage
        if task["Output Metrics"]["Records Written"] > 100
    )
    return max(task["Peak Execution Memory"] for task in tasks)


@pytest.fixture
def plain_session(spark, monkeypatch):
    """Use Spark's default writer configuration and lower the target task size to a few thousand rows."""
    monkeypatch.setattr(session, "TASK_ROWS", 2_000)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    conf |= {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        session.MAX_CONCURRENT_WRITERS_KEY: "0",
    }
    with settings(spark, conf):
        spark.conf.unset(session.MAX_CONCURRENT_WRITERS_KEY)
        yield


def test_catalog_table_is_written_without_sorting_and_aggregated_in_bounded_tasks(
    stages_of, plain_session
):
    stages = stages_of("gold_catalog_table", sample_dir("sf0.01"))
    assert peak_writer_memory(stages) == 0
    assert max_task_shuffle_records(stages) < 2 * session.TASK_ROWS


def test_edition_reload_does_not_buffer_rows_in_memory(stages_of, plain_session):
    assert (
        peak_writer_memory(stages_of("reload_one_edition", sample_dir("sf0.01"))) == 0
    )


def test_validation_join_task_size_is_bounded(stages_of, plain_session):
    assert (
        max_task_shuffle_records(
            stages_of("gold_validate_quarantine", sample_dir("sf0.01"))
        )
        < 2 * session.TASK_ROWS
    )


def test_public_release_shuffles_do_not_exceed_gold_row_count(spark, stages_of):
    with settings(spark, CLUSTER_CONF):
        stages = stages_of("gold_public_release", sample_dir("sf0.01"))
    row_count = read_table(spark, sample_dir("sf0.01"), "responses").count()
    assert (
        max(
            sum_task_metric([stage], "Shuffle Write Metrics", "Shuffle Records Written")
            for stage in stages
        )
        <= row_count
    )


def test_public_release_does_not_shuffle_largest_groups(spark, stages_of, skewed_dir):
    with settings(spark, CLUSTER_CONF):
        stages = stages_of("gold_public_release", skewed_dir)
    row_count = read_table(spark, skewed_dir, "responses").count()
    assert (
        max(
            sum_task_metric([stage], "Shuffle Write Metrics", "Shuffle Records Written")
            for stage in stages
        )
        < 0.7 * row_count
    )
