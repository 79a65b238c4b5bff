"""End-to-end CLI tests, from CSV files on disk to SQL queries."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallylake.cli import main
from tallylake.jobs.publish import read_reports
from tallylake.sql_files import load_sql
from tests.support import assert_matches_sql, load_rows, rows_of


def test_pipeline_builds_reports_without_modifying_source_csv_files(
    spark, data_dir, tmp_path, capsys
):
    bronze = tmp_path / "bronze"
    lake = tmp_path / "lake"
    bronze.mkdir()
    files = load_rows(data_dir, "export_files")
    contents = {
        bronze / f"{row['ano_pesquisa']}-{row['file_id']}.csv": row["csv_text"].encode()
        for row in files
    }
    for path, content in contents.items():
        path.write_bytes(content)

    main(f"silver --bronze {bronze} --silver {lake}/silver".split(), spark)
    main(
        f"gold --silver {lake}/silver --gold {lake}/gold --editions 2023 2024".split(),
        spark,
    )
    main(
        f"reload --silver {lake}/silver --gold {lake}/gold --edition 2025_2026".split(),
        spark,
    )
    main(f"flow --lake {lake} --stages reports".split(), spark)
    assert_matches_sql(
        read_reports(spark, f"{lake}/reports"), load_sql("csv_to_reports"), data_dir
    )
    assert {path: path.read_bytes() for path in bronze.iterdir()} == contents

    main(["sql", "--gold", f"{lake}/gold", "SELECT max(ano_pesquisa) FROM gold"], spark)
    assert "2025_2026" in capsys.readouterr().out
    main(f"matrix region_mix_by_edition --reports {lake}/reports".split(), spark)
    header = {
        cell.strip() for cell in capsys.readouterr().out.splitlines()[1].split("|")
    }
    regions = spark.read.parquet(f"{lake}/reports/region_mix_by_edition").collect()
    assert regions and {row.regiao.strip() for row in regions} < header


def test_inbox_files_are_streamed_into_gold_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    gold = tmp_path / "gold"
    stream_args = f"stream csv-to-gold --source {inbox} --output {gold} --checkpoint {tmp_path}/progress".split()
    (inbox / "2024").mkdir(parents=True)
    (inbox / "2024" / "first.csv").write_text('0.a) Token,1.a) Idade\n"x\ny",31\n')
    main(stream_args, spark)
    (inbox / "2024" / "again.csv").write_text('0.a) Token,1.a) Idade\n"x\ny",31\n')
    (inbox / "late_2023.csv").write_text("id\n7\n")
    old_timestamp = datetime(2023, 1, 1).timestamp()
    os.utime(inbox / "late_2023.csv", (old_timestamp, old_timestamp))
    main(stream_args, spark)

    main(f"snapshot csv-to-gold --kept {gold} --output {tmp_path}/copy".split(), spark)
    snapshot_df = spark.read.parquet(f"{tmp_path}/copy").select(
        "ano_pesquisa", "id", "idade"
    )
    assert rows_of(snapshot_df) == [("2023", "7", None), ("2024", "x\ny", 31)]
    with pytest.raises(ValueError, match="written by a stream"):
        main(f"reload --silver {tmp_path} --gold {gold} --edition 2024".split(), spark)

    (inbox / "stray.csv").write_text("id\n8\n")
    with pytest.raises(
        StreamingQueryException, match="cannot tell the edition of stray.csv"
    ):
        main(stream_args, spark)


def test_maintenance_commands_can_be_chained(spark, data_dir, tmp_path):
    def run_command(command):
        main(command.format(data=data_dir, out=tmp_path).split(), spark)

    def count_rows(folder):
        return spark.read.parquet(str(tmp_path / folder)).count()

    run_command(
        "audit --bronze {data}/export_files.parquet --ragged {out}/ragged --output {out}/audit"
    )
    audited_files = {
        row.file_name for row in spark.read.parquet(f"{tmp_path}/audit").collect()
    }
    assert audited_files == {
        row["file_name"] for row in load_rows(data_dir, "export_files")
    }

    run_command("long --silver {data} --output {out}/long --editions 2023")
    assert [path.name for path in (tmp_path / "long").glob("ano_pesquisa=*")] == [
        "ano_pesquisa=2023"
    ]

    run_command("gold --silver {data} --gold {out}/gold")
    run_command(
        "merge --submissions {data}/submissions.parquet --gold {out}/gold --anonymous {out}/anonymous"
    )
    run_command(
        "repair --gold {out}/gold --codebook {data}/answer_options.parquet --output {out}/repaired"
    )
    run_command("validate --gold {out}/repaired --output {out}/checked")
    assert count_rows("gold") == count_rows("repaired") == count_rows("checked")

    run_command(
        "register --gold {out}/checked/destination=accepted --table accepted --output {out}/summary"
    )
    summary = spark.read.parquet(f"{tmp_path}/summary").collect()
    assert (
        sum(row.distinct_ids for row in summary)
        == count_rows("checked/destination=accepted")
        < count_rows("checked")
    )


def test_named_query_is_written_as_parquet(spark, data_dir, tmp_path):
    main(
        f"query top_clouds --data {data_dir} --output {tmp_path}/clouds".split(), spark
    )
    assert len(rows_of(spark.read.parquet(f"{tmp_path}/clouds"))) == 10


def test_unknown_edition_is_rejected(spark):
    with pytest.raises(SystemExit):
        main("gold --silver a --gold b --editions 1999".split(), spark)
