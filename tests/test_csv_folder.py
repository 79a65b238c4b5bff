"""Test reading CSV files from a folder, both as whole files and as input splits."""

import random

import pytest
from pyspark.errors import PySparkException

from tallylake.jobs.audit import audit_files
from tallylake.jobs.flow import Lake, run_pipeline
from tallylake.plans.intake import clean_header_names, csv_records, mapping_coverage
from tallylake.sources.csv_folder import read_csv_folder
from tallylake.sources.lake import read_gold
from tallylake.sources.tables import SCHEMAS
from tests.support import to_csv_text, rows_of, settings


def test_edition_is_inferred_from_file_path(spark, tmp_path):
    folder = tmp_path / "drop 2023+%"
    texts = {
        "2024/lote_2023.csv": "a\n1",
        "pesquisa ção_2025_2026.CSV": "a\r\n2\r\n",
        "12024/x+y_2023.csv": "a\n3\n",
    }
    for name, text in {**texts, "notes_2024.txt": "no csv"}.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())

    files = read_csv_folder(spark, str(folder))
    assert files.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SCHEMAS["export_files"]
    ]
    expected = zip(["2024", "2025_2026", "2023"], texts, texts.values())
    assert rows_of(files.select("ano_pesquisa", "file_name", "csv_text")) == sorted(
        expected
    )


def test_file_without_edition_is_rejected(spark, tmp_path):
    (tmp_path / "answers.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="answers.csv"):
        read_csv_folder(spark, str(tmp_path))


@pytest.mark.parametrize(("prefix", "line_end"), [("﻿", "\r\n"), ("\n" * 30, "\n")])
def test_large_file_is_split_only_at_record_boundaries(
    spark, tmp_path, prefix, line_end
):
    # Some cells look like whole records, and one spans several input splits.
    cell_values = ["plain", 'a\n1,"b"\n\n2,c', '"', "\n", "x,\r\ny"]
    records = [[str(number), cell_values[number % 5]] for number in range(3_000)]
    records += [["long", "line\n" * 5_000], ["end", "é"]]
    (tmp_path / "2024.csv").write_bytes(
        (prefix + to_csv_text([["n", "two\nlines"], *records], line_end)).encode()
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        chunks = read_csv_folder(
            spark, str(tmp_path), whole_file_bytes=1_000, chunk_lines=7
        )
    assert chunks.count() > 100
    assert sorted(row[1:] for row in rows_of(csv_records(chunks))) == list(
        enumerate(records, 1)
    )


def test_whole_file_and_split_reads_give_same_results(spark, tmp_path):
    # Synthetic records with unescaped quotes, inconsistent field counts and quoted line breaks.
    templates = [
        '{},monitor 27",a',
        '{},"two\nlines ""x""\n",b',
        "{}",
        '{},a"b""c,"\n\n,"',
        '{},"q"z"w,c,d',
        "",
    ]
    rng = random.Random(0)
    text = "0.a) Token,b,c\r\n" + "\n".join(
        rng.choice(templates).format(number) for number in range(2_000)
    )
    (tmp_path / "in" / "2024").mkdir(parents=True)
    versions = {
        "a": text,
        "copy": text,
        "crlf": text.replace("a\n", "a\r\n"),
        "edit": text.replace("999", "#99"),
    }
    for name, content in versions.items():
        (tmp_path / "in" / "2024" / f"{name}.csv").write_bytes(
            (content + "\n1,2,3").encode()
        )

    def run_and_collect(name, **options):
        files = read_csv_folder(spark, str(tmp_path / "in"), **options)
        paths = Lake.under(str(tmp_path / name))
        run_pipeline(spark, files, paths, ["silver", "gold"], traced=True)
        audit = audit_files(files, paths.reports)
        tables = [
            audit,
            spark.read.parquet(paths.reports),
            read_gold(spark, paths.gold, traced=True),
        ]
        return list(
            map(
                rows_of,
                [
                    *tables,
                    csv_records(files),
                    mapping_coverage(files),
                    clean_header_names(files),
                ],
            )
        )

    whole_file_results = run_and_collect("whole")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        assert (
            run_and_collect("split", whole_file_bytes=1_000, chunk_lines=5)
            == whole_file_results
        )
    assert sum(row[-1] is not None for row in whole_file_results[0]) == 1


@pytest.mark.parametrize("whole_file_bytes", [1_000, 1_000_000])
def test_file_with_unterminated_quote_is_rejected(spark, tmp_path, whole_file_bytes):
    # Intentionally malformed CSV.
    (tmp_path / "2024.csv").write_text('n,text\n1,"never closed\n' + "2,plain\n" * 500)
    with pytest.raises(
        PySparkException, match="2024.csv has a quote that is never closed"
    ):
        csv_records(
            read_csv_folder(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
        ).collect()


def test_parsed_cells_match_spark_csv_reader(spark, tmp_path):
    records = [
        ["id", "text"],
        ["1", 'say "hi",\nthen go'],
        ["2", ""],
        ["3", "  "],
        ["4"],
        ["5", "a\\b", "surplus"],
    ]
    (tmp_path / "2024.csv").write_text(
        to_csv_text(records) + '6,monitor 27"\n7 "x,y" z\n8,"a"b\n9,a""b\n'
    )
    native_df = spark.read.options(header=True, multiLine=True, escape='"').csv(
        str(tmp_path)
    )
    parsed_df = csv_records(read_csv_folder(spark, str(tmp_path)))
    assert sorted(tuple(row.cells) for row in parsed_df.collect()) == rows_of(native_df)
