"""Tests for the on-disk output of the batch jobs, including reruns and failure recovery."""

from collections import Counter
from datetime import datetime
from itertools import count, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylake.jobs import (
    audit,
    gold,
    merge,
    publish,
    queries,
    release,
    share_tables,
    silver,
    validate,
)
from tallylake.jobs.flow import Lake, run_pipeline
from tallylake.jobs.queries import silver_answers_long
from tallylake.plans.queries import latest_response_per_token
from tallylake.plans.reports import REPORTS
from tallylake.questionnaire import (
    EDITION_NAMES,
    EDITIONS,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    LIST_QUESTIONS,
    Edition,
)
from tallylake.sources import catalog, lake
from tallylake.sources.storage import Folder
from tallylake.sources.tables import SCHEMAS
from tests.support import (
    FILES_SCHEMA,
    to_csv_text,
    get_executed_plan,
    make_df,
    load_rows,
    options,
    rows_of,
    sample_dir,
)

EXPORT_FILES = [
    (1, "2023", "\"('a', 'id')\",\"('b', 'Idade')\"\n1,31.5\n2,\n"),
    (2, "2024", "0.a) Token,2.f) Cargo atual\nx,Analista\n"),
    (3, "2024", "extra,0.a) Token\n!,y\n"),
    (4, "2025_2026", "[0.a] TOKEN,[2.f] Cargo atual\nz,Cientista\n"),
]
EXPECTED_IDS = [
    ("2023", "1"),
    ("2023", "2"),
    ("2024", "x"),
    ("2024", "y"),
    ("2025_2026", "z"),
]


class InjectedFailure(Exception):
    pass


def stop(*_):
    raise InjectedFailure


def read_gold_ids(spark, gold_dir):
    return rows_of(lake.read_gold(spark, gold_dir).select("ano_pesquisa", "id"))


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@pytest.fixture
def folders(tmp_path):
    return Lake.under(str(tmp_path))


@pytest.fixture
def gold_dir(spark, folders):
    rows = [
        {"ano_pesquisa": edition, "id": token}
        for edition, token in [*EXPECTED_IDS, ("2024", "x"), ("2024", None)]
    ]
    lake.write_by_edition(make_df(spark, GOLD_SCHEMA, rows), folders.gold)
    return folders.gold


def test_pipeline_rerun_overwrites_every_layer(spark, folders):
    run_pipeline(
        spark,
        make_df(
            spark, FILES_SCHEMA, [(9, "2025_2026", "2.f) Cargo atual,old\nAntigo,1\n")]
        ),
        folders,
    )
    run_pipeline(spark, make_df(spark, FILES_SCHEMA, EXPORT_FILES), folders)

    tables = lake.read_silver(spark, folders.silver)
    assert tables["2024"].columns == [
        "0_a_token",
        "extra",
        "2_f_cargo_atual",
        "ano_pesquisa",
        "data_ingestao_silver",
    ]
    assert "old" not in tables["2025_2026"].columns
    assert read_gold_ids(spark, folders.gold) == EXPECTED_IDS
    assert sorted(path.name for path in Path(folders.reports).iterdir()) == sorted(
        REPORTS
    )
    assert rows_of(publish.read_reports(spark, folders.reports)) == [
        ("top_roles", "Cientista", "total", 1.0)
    ]
    assert spark.sql("SELECT max(idade) FROM gold").first()[0] == 31


def test_single_edition_rerun_preserves_other_editions_and_reports(spark, folders):
    files_df = spark.read.parquet(f"{sample_dir('sf0.01')}/export_files.parquet")
    run_pipeline(spark, files_df, folders)
    ids = read_gold_ids(spark, folders.gold)
    reports = rows_of(publish.read_reports(spark, folders.reports))
    other_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(folders.gold).items()
        if "=2024" not in str(path)
    }
    run_pipeline(spark, files_df, folders, editions=EDITIONS[1:2])
    assert (
        read_gold_ids(spark, folders.gold) == ids
        and other_mtimes.items() <= get_data_file_mtimes(folders.gold).items()
    )
    assert rows_of(publish.read_reports(spark, folders.reports)) == reports
    assert {row[0] for row in reports} == set(REPORTS)


def test_reports_fail_when_unselected_edition_is_missing_from_gold(spark, folders):
    run_pipeline(spark, make_df(spark, FILES_SCHEMA, EXPORT_FILES), folders, ["silver"])
    with pytest.raises(ValueError, match="2023 has 2 silver rows but 0 gold rows"):
        run_pipeline(spark, None, folders, ["gold", "reports"], EDITIONS[1:2])


def test_reports_fail_on_silver_gold_row_count_mismatch(spark, folders):
    run_pipeline(
        spark,
        make_df(spark, FILES_SCHEMA, EXPORT_FILES[:2]),
        folders,
        ["silver", "gold"],
    )
    run_pipeline(spark, make_df(spark, FILES_SCHEMA, EXPORT_FILES), folders, ["silver"])
    with pytest.raises(ValueError, match="2024 has 2 silver rows but 1 gold rows"):
        run_pipeline(spark, None, folders, ["reports"])
    assert not Path(folders.reports).exists()


def test_share_tables_are_pivoted_zero_filled_and_preserve_exact_answers(
    spark, folders
):
    answers = [
        ("2023", "Masculino", "Sul"),
        *[("2024", "Masculino", "sul")] * 3,
        ("2024", "Feminino", "Sul "),
    ]
    rows = [
        dict(zip(("ano_pesquisa", "genero", "regiao"), answer)) for answer in answers
    ]
    lake.write_by_edition(make_df(spark, GOLD_SCHEMA, rows), folders.gold)

    def read_share_table(name):
        df = spark.read.parquet(f"{folders.reports}/{name}")
        return [field.metadata["answer"] for field in df.schema[1:]], rows_of(df)

    share_tables.publish_share_tables(spark, folders.gold, folders.reports)
    assert read_share_table("gender_mix_by_edition") == (
        ["Feminino", "Masculino"],
        [("2023", 0, 100), ("2024", 25, 75)],
    )
    assert read_share_table("region_mix_by_edition") == (
        ["Sul", "Sul ", "sul"],
        [("2023", 100, 0, 0), ("2024", 0, 25, 75)],
    )
    assert read_share_table("ai_use_by_edition") == ([], [])
    share_tables.publish_share_tables(
        spark,
        folders.gold,
        folders.reports,
        {"region_mix_by_edition": ["sul", "Norte"]},
    )
    assert read_share_table("region_mix_by_edition") == (
        ["sul", "Norte"],
        [("2023", 0, 0), ("2024", 75, 0)],
    )


def test_public_release_matches_reference_quasi_identifier_suppression(spark, data_dir):
    rows = load_rows(data_dir, "responses")
    for row in rows:
        row["age_decade"] = (
            row["idade"] // 10 * 10 if 14 <= (row["idade"] or 0) <= 100 else None
        )

    def get_group_sizes():
        group_keys = [
            tuple(row[name] for name in ("ano_pesquisa", *release.QUASI_IDENTIFIERS))
            for row in rows
        ]
        return list(map(Counter(group_keys).get, group_keys))

    for column in release.QUASI_IDENTIFIERS:
        rows = [
            row | {column: None} if size < 10 else row
            for row, size in zip(rows, get_group_sizes())
        ]
    retained_rows = [
        row | {"group_size": size}
        for row, size in zip(rows, get_group_sizes())
        if size >= 10
    ]
    expected = Counter(
        tuple(row[name] for name in release.RELEASE_SCHEMA.names)
        for row in retained_rows
    )
    assert Counter(rows_of(queries.gold_public_release(spark, data_dir))) == expected


@pytest.mark.parametrize("broadcast_groups", [1, 100])
def test_anonymize_groups_suppressed_values_with_existing_nulls(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(release, "BROADCAST_GROUPS", broadcast_groups)

    def make_responses(num_rows, edition="2024", **fields):
        return [{"id": "repeated", "ano_pesquisa": edition, **fields}] * num_rows

    rows = [
        *make_responses(3, estado="A", genero="F"),
        *make_responses(3, genero="F"),
        *make_responses(1, estado="a", genero="F"),
        *make_responses(2, estado="", cargo="typed in", genero="F"),
        *make_responses(2, genero="M"),
        *make_responses(1, genero="m"),
        *make_responses(2, "2023", estado="A", genero="F"),
        *make_responses(3, None, estado="A", id=None),
    ]
    anonymized_df = release.anonymize(make_df(spark, GOLD_SCHEMA, rows), 3)
    assert Counter(
        rows_of(
            anonymized_df.select(
                "ano_pesquisa", "estado", "cargo", "genero", "group_size"
            )
        )
    ) == {
        ("2024", "A", None, "F", 3): 3,
        ("2024", None, None, "F", 6): 6,
        ("2024", None, None, None, 3): 3,
        (None, "A", None, None, 3): 3,
    }
    assert not rows_of(release.anonymize(make_df(spark, GOLD_SCHEMA, [])))


def test_star_schema_preserves_rows_and_deduplicates_dimensions(spark, data_dir):
    keys, *columns = zip(*rows_of(queries.gold_star_schema(spark, data_dir)))
    assert len(set(keys) - {None}) == len(keys)
    rows = load_rows(data_dir, "responses")
    expected = [
        row | {name: sorted(options(row[name])) for name in LIST_QUESTIONS}
        for row in rows
    ]
    assert Counter(map(repr, zip(*columns))) == Counter(
        repr(tuple(row.values())) for row in expected
    )
    assert spark.table("dim_cargo").count() == len(
        {row["cargo"] for row in rows} - {None}
    )
    languages_df = spark.sql(
        "SELECT * FROM bridge_option JOIN dim_linguagens_utilizadas USING (answer_key)"
    )
    sql_users_df = languages_df.filter("answer = 'SQL'")
    assert (
        sql_users_df.count()
        == sum("SQL" in row["linguagens_utilizadas"] for row in expected)
        > 0
    )


def test_catalog_query_reruns_register_a_single_table(spark, data_dir):
    first_df, second_df = (
        queries.gold_catalog_table(spark, data_dir) for _ in range(2)
    )
    assert rows_of(first_df) == rows_of(second_df)
    assert [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ] == [queries.SCRATCH_TABLE]


def test_merge_preserves_lineage_of_unchanged_rows(spark, folders):
    files_df = make_df(spark, FILES_SCHEMA, EXPORT_FILES).withColumn(
        "file_name", F.col("file_id").cast("string")
    )
    run_pipeline(spark, files_df, folders, ["silver", "gold"], traced=True)
    change = {
        "submission_id": 1,
        "change_kind": "answer",
        "ano_pesquisa": "2024",
        "id": "x",
    }
    merge.merge_submissions(
        make_df(spark, SCHEMAS["submissions"], [change]), folders.gold, folders.reports
    )
    merged_df = lake.read_gold(spark, folders.gold, traced=True).filter(
        "ano_pesquisa = '2024'"
    )
    assert rows_of(merged_df.select("id", "file_name", "record_no")) == [
        ("x", None, None),
        ("y", "3", 1),
    ]


def test_rejects_reports_path_inside_gold(spark, gold_dir):
    with pytest.raises(ValueError, match="inside the gold folder"):
        publish.publish_reports(spark, gold_dir, f"{gold_dir}/charts")


def test_rejects_output_path_containing_input(spark, folders, gold_dir, tmp_path):
    mtimes_before = get_data_file_mtimes(gold_dir)
    with pytest.raises(ValueError, match="overlaps the input"):
        validate.validate_gold(spark, gold_dir, str(tmp_path))
    with pytest.raises(ValueError, match="overlaps the input"):
        gold.build_gold(spark, folders.silver, str(tmp_path))
    assert get_data_file_mtimes(gold_dir) == mtimes_before


def test_resume_reprocesses_only_uncommitted_or_changed_editions(spark, folders):
    files_df = make_df(spark, FILES_SCHEMA, EXPORT_FILES)
    with pytest.raises(InjectedFailure):
        silver.load_silver(
            files_df,
            folders.silver,
            resume=True,
            before_commit=lambda edition: edition == "2023" or stop(),
        )
    for path in get_data_file_mtimes(lake.silver_path(folders.silver, "2024")):
        path.write_bytes(b"cut off in mid-write")
    committed_mtimes = get_data_file_mtimes(lake.silver_path(folders.silver, "2023"))
    with pytest.raises(ValueError, match="silver_2024.parquet did not finish"):
        run_pipeline(spark, None, folders, ["gold"])

    run_pipeline(spark, files_df, folders, ["silver", "gold"], resume=True)
    assert read_gold_ids(spark, folders.gold) == EXPECTED_IDS
    assert (
        get_data_file_mtimes(lake.silver_path(folders.silver, "2023"))
        == committed_mtimes
    )
    assert silver.load_silver(files_df, folders.silver, resume=True) == []

    redelivered_df = make_df(
        spark, FILES_SCHEMA, [*EXPORT_FILES, (5, *EXPORT_FILES[1][1:])]
    )
    assert silver.load_silver(redelivered_df, folders.silver, resume=True) == ["2024"]


def test_type_inference_is_lossless_and_leaves_gold_unchanged(spark, folders):
    columns = {
        "0.a) Token": ("007", "8"),
        "1.a) Idade": ("31.5", "40"),
        "leads": ("True", ""),
        "sent": ("2025-03-30 02:30:00", ""),
        "serial": ("12345678901234567890123", "1"),
        "mixed": ("1", "one"),
        "postal code": ("01310", "1310"),
        "phone": ("+5511", "11"),
    }
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(1, "2024", to_csv_text([columns, *zip(*columns.values())]))],
    )
    run_pipeline(spark, files_df, folders, ["silver", "gold"], resume=True)
    baseline_gold_rows = rows_of(lake.read_gold(spark, folders.gold))

    run_pipeline(
        spark, files_df, folders, ["silver", "gold"], resume=True, infer_types=True
    )
    typed_df = lake.read_silver(spark, folders.silver)["2024"]
    assert rows_of(typed_df.drop("ano_pesquisa", "data_ingestao_silver")) == [
        (
            "007",
            31.5,
            True,
            datetime(2025, 3, 30, 2, 30),
            "12345678901234567890123",
            "1",
            "01310",
            "+5511",
        ),
        ("8", 40.0, None, None, "1", "one", "1310", "11"),
    ]
    assert rows_of(lake.read_gold(spark, folders.gold)) == baseline_gold_rows


@pytest.mark.parametrize("infer_types", [False, True])
def test_silver_output_is_readable_by_downstream_jobs(spark, folders, infer_types):
    export_files = [
        (1, "2023", "cargo atual,id\nAnalista,7\n"),
        (
            2,
            "2024",
            "0.b) Enviado em,0.a) Token\n02/01/2024 10:00:00,x\n01/02/2024 10:00:00,x\n",
        ),
        (
            3,
            "2025_2026",
            "0.a) Token,0.b) Enviado em\ny,2025-10-07 08:00:00\ny,2025-10-06 11:51:42\n",
        ),
    ]
    silver.load_silver(
        make_df(spark, FILES_SCHEMA, export_files),
        folders.silver,
        infer_types=infer_types,
    )

    latest_df = latest_response_per_token(spark, folders.silver).select("id", "sent_at")
    assert rows_of(latest_df) == [
        ("x", datetime(2024, 2, 1, 10)),
        ("y", datetime(2025, 10, 7, 8)),
    ]
    assert {row.id for row in silver_answers_long(spark, folders.silver).collect()} == {
        "7",
        "x",
        "y",
    }


def test_silver_load_fails_when_max_columns_is_exceeded(spark, folders):
    silver.load_silver(
        make_df(spark, FILES_SCHEMA, EXPORT_FILES), folders.silver, max_columns=3
    )
    with pytest.raises(ValueError, match="2024 has more than 2"):
        silver.load_silver(
            make_df(spark, FILES_SCHEMA, EXPORT_FILES), folders.silver, max_columns=2
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_union_editions_casts_mismatched_types_regardless_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    editions = [
        Edition(name, {"id": "key", "idade": "age", "cargo": "absent"})
        for name in "abc"
    ]
    tables = {
        "a": make_df(
            session,
            "key bigint, age double, ano_pesquisa string",
            [(7, 31.9, "a"), (8, 3e9, "a")],
        ),
        "b": make_df(
            session,
            "key string, age string, ano_pesquisa string",
            [("a9f", " 031.5", "b"), ("", "3e1", "b")],
        ),
        "c": make_df(
            session,
            "key double, age bigint, ano_pesquisa string",
            [(3e11, 2**31, "c"), (0.5, 40, "c")],
        ),
    }
    union_df = gold.union_editions(tables, editions)
    assert union_df.columns == list(GOLD_COLUMNS)
    expected = {
        "7": 31,
        "8": None,
        "a9f": 31,
        "": None,
        "300000000000": None,
        "0.5": 40,
    }
    assert {
        row.id: row.idade for row in union_df.filter(F.isnull("cargo")).collect()
    } == expected


@pytest.mark.parametrize("tokens", [["new", "new"], []])
def test_reload_edition_overwrites_only_its_partition(spark, folders, gold_dir, tokens):
    other_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(gold_dir).items()
        if "2025_2026" not in str(path)
    }
    silver_df = make_df(
        spark,
        "q_0_a_token string, ano_pesquisa string",
        [(token, "2025_2026") for token in tokens],
    )
    silver_df.write.parquet(lake.silver_path(folders.silver, "2025_2026"))
    for _ in range(2):
        gold.reload_edition(spark, folders.silver, gold_dir, EDITIONS[-1])
        assert [
            token
            for edition, token in read_gold_ids(spark, gold_dir)
            if edition == "2025_2026"
        ] == tokens
    assert other_mtimes.items() <= get_data_file_mtimes(gold_dir).items()


def test_catalog_table_supports_partition_discovery_and_pruning(
    spark, gold_dir, tmp_path
):
    table_dir = str(tmp_path / "it's a table")
    gold_df = lake.read_gold(spark, gold_dir)
    lake.write_by_edition(gold_df.filter("ano_pesquisa < '2025'"), table_dir)
    table_df = catalog.register_table(spark, table_dir, "answers")
    assert table_df.dtypes == gold_df.dtypes
    assert rows_of(table_df.select("ano_pesquisa").distinct()) == [("2023",), ("2024",)]

    mtimes_before = get_data_file_mtimes(table_dir)
    lake.replace_editions(
        gold_df.filter("ano_pesquisa > '2025'"), table_dir, ["2025_2026"]
    )
    catalog.register_table(spark, table_dir, "answers")
    assert [row[:2] for row in rows_of(gold.summarize_table(spark, "answers"))] == list(
        zip(EDITION_NAMES, [2, 4, 1])
    )
    assert mtimes_before.items() <= get_data_file_mtimes(table_dir).items()
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(
        spark.sql("SELECT id FROM answers WHERE ano_pesquisa = '2024'")
    )
    with pytest.raises(ValueError, match="already exists"):
        catalog.register_table(spark, gold_dir, "answers")


def test_validation_writes_and_overwrites_accepted_and_quarantine_tables(
    spark, gold_dir, tmp_path
):
    output_dir = str(tmp_path / "validated")
    validate.validate_gold(spark, gold_dir, output_dir)
    assert validate.read_validated(spark, output_dir, validate.ACCEPTED).count() == 0
    assert validate.read_validated(spark, output_dir, validate.QUARANTINE).count() == 7

    lake.write_by_edition(
        make_df(
            spark, GOLD_SCHEMA, [{"id": "a", "cargo": "\t", "ano_pesquisa": "2024"}]
        ),
        gold_dir,
    )
    validate.validate_gold(spark, gold_dir, output_dir)
    assert read_gold_ids(
        spark, validate.destination_path(output_dir, validate.ACCEPTED)
    ) == [("2024", "a")]
    assert validate.read_validated(spark, output_dir, validate.QUARANTINE).count() == 0


def test_validation_reports_all_schema_mismatches(spark, gold_dir, tmp_path):
    invalid_df = (
        lake.read_gold(spark, gold_dir)
        .withColumn("idade", F.lit("31"))
        .withColumnRenamed("cargo", "role")
    )
    lake.write_by_edition(invalid_df, str(tmp_path / "wrong"))
    with pytest.raises(
        ValueError, match="idade: expected int, found string; cargo: .*; role: "
    ):
        validate.validate_gold(
            spark, str(tmp_path / "wrong"), str(tmp_path / "validated")
        )


def test_audit_quarantines_records_with_wrong_field_count(spark, tmp_path):
    files_df = make_df(
        spark, FILES_SCHEMA, [(1, "2024", 'a,b\n1,2\n\nshort\n"x\ny",2,\n')]
    ).withColumn("arrived_at", F.lit(0))
    assert rows_of(audit.audit_files(files_df, str(tmp_path))) == [
        (1, "2024", 2, 3, 1, 1, 1, None)
    ]
    assert rows_of(spark.read.parquet(str(tmp_path))) == [
        (1, 2, 2, 1, "short"),
        (1, 3, 2, 3, '"x\ny",2,'),
    ]


def fail_on_nth_call(func, n):
    call_counter = count(1)
    return lambda *args: stop() if next(call_counter) == n else func(*args)


COMMIT_STEPS = [
    ("write_text", 1),
    *product(["mark"], range(1, 4)),
    *product(["move_to"], range(1, 5)),
]


@pytest.mark.parametrize(("step", "call"), COMMIT_STEPS)
def test_merge_retry_is_idempotent_after_commit_failure(
    spark, gold_dir, tmp_path, monkeypatch, step, call
):
    noon = datetime(2025, 11, 1, 12)
    columns = ("submission_id", "change_kind", "submitted_at", "ano_pesquisa", "id")
    changes = [
        (1, "answer", noon, "2024", "x"),
        (2, "withdraw", None, "2024", "x"),
        (3, "answer", noon, "2025_2026", "z"),
        (4, "withdraw", noon, "2025_2026", "z"),
        (5, "answer", None, "2024", "new"),
        *[(6, "answer", noon, "2023", None)] * 2,
    ]
    submissions_df = make_df(
        spark,
        SCHEMAS["submissions"],
        [dict(zip(columns, change)) for change in changes],
    )
    anonymous_dir = str(tmp_path / "anonymous")
    mtimes_before = get_data_file_mtimes(f"{gold_dir}/ano_pesquisa=2023")

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Folder, step, fail_on_nth_call(getattr(Folder, step), call))
        merge.merge_submissions(submissions_df, gold_dir, anonymous_dir)
    for _ in range(2):
        merge.merge_submissions(submissions_df, gold_dir, anonymous_dir)
        assert read_gold_ids(spark, gold_dir) == [
            *EXPECTED_IDS[:2],
            ("2024", "new"),
            ("2024", "x"),
            ("2024", "y"),
            ("2024", None),
        ]
    assert [
        row.submission_id for row in spark.read.parquet(anonymous_dir).collect()
    ] == [6]
    assert get_data_file_mtimes(f"{gold_dir}/ano_pesquisa=2023") == mtimes_before
