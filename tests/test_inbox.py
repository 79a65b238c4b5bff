"""Test streaming ingestion from a CSV folder into the gold table, using synthetic records."""

import pytest
from pyspark.errors import StreamingQueryException

from tallylake.sources.lake import SINK_LOG, read_gold
from tallylake.sources.storage import Folder, get_shared_folder
from tallylake.streaming.inbox import start_csv_ingestion
from tests.support import to_csv_text, rows_of, settings

HEADER = ["0.a) Token", "1.a) Idade"]


def drop(tmp_path, name, records):
    (tmp_path / "inbox").mkdir(exist_ok=True)
    (tmp_path / "inbox" / name).write_bytes(to_csv_text(records).encode())


def ingest_and_collect(spark, tmp_path):
    inbox, gold, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "gold", "progress")
    )
    start_csv_ingestion(
        spark, inbox, gold, checkpoint, whole_file_bytes=1_000
    ).awaitTermination()
    return sorted(rows_of(read_gold(spark, gold).select("ano_pesquisa", "id", "idade")))


def test_large_file_is_read_in_splits_and_ingested_exactly_once(spark, tmp_path):
    records = [[f"token\n{number}", str(number % 50)] for number in range(2_000)]
    expected = sorted(("2024", token, int(age)) for token, age in records)
    initial_scratch_entries = get_shared_folder(spark).names()
    for name, split_bytes in {
        "2024 [a]+{b}%.csv": "7000",
        "again_2024.csv": "11000",
    }.items():
        drop(tmp_path, name, [HEADER, *records])
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            assert ingest_and_collect(spark, tmp_path) == expected
    assert get_shared_folder(spark).names() == initial_scratch_entries


@pytest.mark.parametrize(
    ("step", "target"),
    [("mark", "_WRITTEN"), ("move_to", "=2024"), ("move_to", "/digests")],
)
def test_recovers_from_failure_at_any_step_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, step, target
):
    drop(tmp_path, "2023.csv", [["id"], ["7"]])
    drop(tmp_path, "2024.csv", [HEADER, ["x", "31"]])
    original_method = getattr(Folder, step)

    def fail_on_target(folder, argument):
        if getattr(argument, "path", argument).endswith(target):
            raise OSError("stopped")
        original_method(folder, argument)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, step, fail_on_target)
        ingest_and_collect(spark, tmp_path)
    assert ingest_and_collect(spark, tmp_path) == [
        ("2023", "7", None),
        ("2024", "x", 31),
    ]


def test_table_written_by_another_stream_is_rejected(spark, tmp_path):
    (tmp_path / "gold" / SINK_LOG).mkdir(parents=True)
    with pytest.raises(ValueError, match="another stream"):
        ingest_and_collect(spark, tmp_path)
