"""Tests for streaming queries with out-of-order data, multiple micro-batches, restarts and batch replay."""

import random
from datetime import datetime, timedelta

import pytest

from tallylake.sources.storage import Folder
from tallylake.sources.tables import SCHEMAS
from tallylake.sql_files import load_sql
from tallylake.streaming import monitors
from tallylake.streaming.feed import STATE_STORE_CONF, read_parquet_stream
from tallylake.streaming.queries import STREAMS
from tallylake.streaming.tables import OutputTable, make_idempotent_batch_writer
from tests.support import (
    assert_matches_sql,
    make_df,
    load_rows,
    rows_of,
    run_sql,
    write_rows,
)

SQL_NAME_BY_STREAM = {
    "csv-to-gold": "stream_csv_to_gold",
    "submission-log": "stream_dedupe_submissions",
    "current-responses": "stream_current_responses",
    "ai-shares": "stream_live_ai_shares",
    "daily-languages": "stream_top_languages",
    "hourly-intake": "stream_hourly_intake",
    "token-bursts": "stream_token_bursts",
}


@pytest.mark.parametrize("name", STREAMS)
def test_batches_and_restarts_do_not_change_the_result(spark, data_dir, tmp_path, name):
    table, start_stream, read_output = STREAMS[name]
    source_dir, output_dir, checkpoint_dir = (
        tmp_path / subdir for subdir in ("source", "output", "checkpoint")
    )
    rows = load_rows(data_dir, table)
    random.Random(name).shuffle(rows)

    def process_available_files():
        stream_df = read_parquet_stream(
            spark, str(source_dir), SCHEMAS[table], maxFilesPerTrigger=1
        )
        start_stream(stream_df, str(output_dir), str(checkpoint_dir)).awaitTermination()

    write_rows(source_dir / "0.parquet", table, rows[::2])
    write_rows(source_dir / "1.parquet", table, rows[1::4])
    process_available_files()
    # Simulate a crash after the second batch's output is written but before it is committed to the checkpoint.
    for commit_file in (checkpoint_dir / "commits").glob("*1*"):
        commit_file.unlink()
    write_rows(source_dir / "2.parquet", table, rows[3::4] + rows[::5])
    process_available_files()

    result_df = read_output(spark, str(output_dir))
    reference_sql = load_sql(SQL_NAME_BY_STREAM[name])
    assert_matches_sql(
        result_df.select(*run_sql(reference_sql, data_dir).column_names),
        reference_sql,
        data_dir,
    )
    assert (checkpoint_dir / "commits" / "2").exists()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_late_rows_merge_bursts_across_days(spark, tmp_path):
    rng = random.Random(4)
    start = datetime(2025, 11, 1, 22)
    minute_offsets = [
        *range(0, 4_500, 25),
        *(rng.randrange(5_000, 9_000) for _ in range(100)),
    ]
    token_key = {"ano_pesquisa": "2024", "id": "made-up"}
    rows = [
        token_key
        | {
            "submission_id": i,
            "submitted_at": start + timedelta(minutes=offset),
            "device_id": i % 70,
        }
        for i, offset in enumerate(minute_offsets)
    ]
    late_batches = [[rows[i]] for i in (170, 5, 100)] + [
        rows[200:203],
        rows[203:206] + rows[:1],
    ]
    for index, batch in enumerate(
        [
            [row for row in rows if not any(row in b for b in late_batches)],
            *late_batches,
        ]
    ):
        write_rows(tmp_path / "source" / f"{index}.parquet", "submissions", batch)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "source"), SCHEMAS["submissions"], maxFilesPerTrigger=1
    )
    monitors.track_token_bursts(
        stream_df, str(tmp_path / "output"), str(tmp_path / "checkpoint")
    ).awaitTermination()
    bursts_df = spark.read.parquet(str(tmp_path / "output" / "bursts")).drop("last_day")
    assert rows_of(bursts_df) == rows_of(
        monitors.find_bursts(make_df(spark, SCHEMAS["submissions"], rows))
    )


def test_batch_writer_is_idempotent_and_cleans_up_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    table = OutputTable("sum", "id bigint")
    batch_df = spark.range(1, 2)

    def update_sum(df, update, batch_id):
        table.replace(
            update,
            table.read(spark, str(tmp_path)).union(df).selectExpr("sum(id) AS id"),
        )

    def raise_os_error(*_):
        raise OSError

    make_idempotent_batch_writer(str(tmp_path), update_sum)(batch_df, 0)
    previous_run_files = {path.name for path in tmp_path.rglob("part-*")}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", raise_os_error)
        make_idempotent_batch_writer(str(tmp_path), update_sum)(batch_df, 1)
    write_batch = make_idempotent_batch_writer(str(tmp_path), update_sum)
    for batch_id in (1, 1, 2, 3, 4, 4):
        write_batch(batch_df, batch_id)
    assert rows_of(spark.read.parquet(str(tmp_path / "sum"))) == [(5,)]
    current_files = {path.name for path in tmp_path.rglob("part-*")}
    assert previous_run_files < current_files and len(current_files) == 3
    with pytest.raises(ValueError, match="ahead of the stream"):
        write_batch(batch_df, 0)
