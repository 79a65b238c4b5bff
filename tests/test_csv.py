"""Test CSV parsing and header normalization against Python's CSV writer and literal syntax."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.plans.intake import clean_header_names, csv_records, infer_column_types
from tallylake.sources import deliveries
from tallylake.sources.deliveries import BLOCK_RECORDS, read_blocks
from tests.support import FILES_SCHEMA, to_csv_text, make_df, rows_of

cells = st.text(',"\n\r\\ \taé\U0001f600', max_size=6)
csv_tables = st.lists(st.lists(cells, min_size=1, max_size=4), max_size=6)


def collect_clean_headers(spark, edition, headers):
    files = make_df(spark, FILES_SCHEMA, [(1, edition, to_csv_text([headers]))])
    return [
        row.column_name
        for row in clean_header_names(files).orderBy("header_no").collect()
    ]


@given(
    st.lists(
        st.tuples(csv_tables, st.sampled_from(["\n", "\r\n", "\n\r\n"]), st.booleans()),
        min_size=40,
        max_size=40,
    )
)
def test_csv_cells_round_trip(spark, examples):
    files, expected = [], {}
    for file_id, (records, line_end, bom_without_final_eol) in enumerate(examples):
        text = to_csv_text(records, line_end)
        files.append(
            (
                file_id,
                "2024",
                "﻿" + text.removesuffix(line_end) if bom_without_final_eol else text,
            )
        )
        for number, record in enumerate(records[1:], 1):
            expected[file_id, number] = [
                cell or None for cell in (record + [""] * 4)[: len(records[0])]
            ]
    assert {
        row[:2]: row[2]
        for row in rows_of(csv_records(make_df(spark, FILES_SCHEMA, files)))
    } == expected


def test_splitting_large_file_into_blocks_preserves_record_numbers(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "ORDINARY_FILE_BYTES", 100_000)
    records = [
        [str(number), 'two\n\nlines, "quoted" ' * 8]
        for number in range(4 * BLOCK_RECORDS + 1)
    ]
    files = make_df(spark, FILES_SCHEMA, [(1, "2024", to_csv_text(records, "\r\n\n"))])
    assert read_blocks(files).count() == 5
    assert sorted(rows_of(csv_records(files))) == [
        (1, number, records[number]) for number in range(1, len(records))
    ]


def test_large_cell_is_parsed_intact(spark):
    cell = 'a "b",\n' * 200_000
    files = make_df(
        spark, FILES_SCHEMA, [(1, "2024", to_csv_text([["text", "n"], [cell, "1"]]))]
    )
    assert rows_of(csv_records(files)) == [(1, 1, [cell, "1"])]


@pytest.mark.parametrize(
    ("edition", "headers", "names"),
    [
        (
            "2024",
            ["Opções?", " Cor/raca/etnia ", "__A  b__"],
            ["op_es", "cor_raca_etnia", "a_b"],
        ),
        ("2024", ["0.a) Token"], ["0_a_token"]),
        ("2024", ["a", "a", "b", "A!"], ["a", "a_1", "b", "a_2"]),
        ("2024", ["a", "a", "a_1", "a_2", "a"], ["a", "a_1", "a_1_1", "a_2", "a_3"]),
        ("2024", ["col 2", "???", "", "K"], ["col_2", "col_2_1", "col_3", "col_4"]),
        ("2024", ["('P1', 'Genero')"], ["p1_genero"]),
        (
            "2023",
            ["('P1 ', 'Genero')", "('P1 ', 'Genero')", "('P', 'a', 'b',)"],
            ["genero", "genero_1", "a"],
        ),
        (
            "2023",
            ["('P',)", "('P', 'gota d'água')", "('P', \"d'água\")", "12"],
            ["p", "p_gota_d_gua", "d_gua", "12"],
        ),
        (
            "2023",
            ["(1, 'Idade')", "('P', 'Genero', 3)", "(-.5, 7)", "(01, 'a')"],
            ["idade", "genero", "7", "01_a"],
        ),
        ("2023", ["('P', '')", "('P', 'a') b"], ["col_1", "p_a_b"]),
    ],
)
def test_header_names_are_normalized(spark, edition, headers, names):
    assert collect_clean_headers(spark, edition, headers) == names


@given(st.lists(st.text("ant1'\"\\\n\t é,() ", max_size=8), min_size=40, max_size=40))
def test_tuple_headers_are_parsed_as_python_literals(spark, labels):
    labels = [f"{label} q{number}" for number, label in enumerate(labels)]
    expected = ["_".join(re.findall("[a-z0-9]+", label)) for label in labels]
    assert (
        collect_clean_headers(
            spark, "2023", [repr((label[::-1], label)) for label in labels]
        )
        == expected
    )


def test_one_incompatible_value_in_any_file_widens_inferred_type(spark):
    first = [list("abcdefg"), ["1", "1", "1", "1", "true", "2024-02-29", ""]]
    second = [
        list("abcdefg"),
        ["-2", "2147483648", "0.5", " 2", "FALSE", "2024-02-29 10:00:00", ""],
    ]
    files = make_df(
        spark,
        FILES_SCHEMA,
        [(1, "2024", to_csv_text(first)), (2, "2024", to_csv_text(second))],
    )
    assert [row[1:] for row in rows_of(infer_column_types(files))] == [
        ("a", "int", 2, -2.0, 1.0),
        ("b", "bigint", 2, 1.0, 2147483648.0),
        ("c", "double", 2, 0.5, 1.0),
        ("d", "string", 2, None, None),
        ("e", "boolean", 2, None, None),
        ("f", "string", 2, None, None),
        ("g", "string", 0, None, None),
    ]
