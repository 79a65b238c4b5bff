"""Tests for PII pseudonymization. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tallylake.llm import pseudonyms, queries
from tallylake.llm.feistel import Permutation
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import load_rows, rows_of, sample_dir, settings

KEY = b"made-up key"
PII_SAMPLES = [
    ("email", "Ann.Lee+news@mail3.example.org"),
    ("email", "jörg.ñu@bücher.example.de"),
    ("api_key", "AKIA" + "MADEUPFORTHETEST"),
    ("api_key", "ghp_" + "madeUp0forTheTest1madeUp2"),
    ("card", "4111111111111111"),
    ("card", "5555 5555 5555 4444"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("date", "1984-02-29"),
    ("date", "31.12.1999"),
    ("date", "03/04/2020"),
    ("date", "12/25/2020"),
    ("written_date", "29 February 1984"),
    ("written_date", "March 7, 1991"),
    ("written_date", "05-May-2003"),
    ("social_security", "123-45-6789"),
    ("cpf", "123.456.789-09"),
    ("cpf", "111.444.777-35"),
    ("dni", "12345678Z"),
    ("dni", "00000023-T"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("phone", "+1 (555) 555-0123"),
    ("phone", "555-555-0123"),
    ("phone", "+49 30 1234567"),
]


def pseudonymize_text(text: str, key: bytes = KEY, backward: bool = False) -> str:
    return pseudonyms.replace_values(text, Permutation(key, backward))[0]


def shape(text: str) -> str:
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1_000])
def test_numbers_are_permuted_without_fixed_points(size):
    outputs = [Permutation(KEY).number(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size)) and all(
        value != output for value, output in enumerate(outputs)
    )
    assert [
        Permutation(KEY, backward=True).number(output, size, "test")
        for output in outputs
    ] == list(range(size))


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonyms_are_valid_and_preserve_format(kind, value):
    text = f"é see {value}, or ({value})."
    result, spans = pseudonyms.replace_values(text, Permutation(KEY))
    assert [
        (detected_kind, text[start:end]) for detected_kind, start, end in spans
    ] == [(kind, value)] * 2
    assert len({result[start:end] for _, start, end in spans}) == 1
    assert (
        value not in result
        and shape(result) == shape(text)
        and result != pseudonymize_text(text, b"another key")
    )
    assert pseudonyms.replace_values(result, Permutation(KEY, backward=True)) == (
        text,
        spans,
    )


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert pseudonymize_text("ANN@Example.org").lower() == pseudonymize_text(
        "ann@example.org"
    )
    assert pseudonymize_text("+1 555-555-0123")[3:] == pseudonymize_text("555-555-0123")
    assert date.fromisoformat(pseudonymize_text("2001-09-30")).strftime(
        "%d.%m.%Y"
    ) == pseudonymize_text("30.09.2001")


def test_distinct_values_map_to_distinct_valid_pseudonyms():
    days = [date(1999, 1, 1) + timedelta(offset) for offset in range(800)]
    assert len(
        {date.fromisoformat(pseudonymize_text(day.isoformat())) for day in days}
    ) == len(days)
    written_dates = [pseudonymize_text(f"{day.day} {day:%B %Y}") for day in days]
    assert len({datetime.strptime(day, "%d %B %Y") for day in written_dates}) == len(
        days
    )
    assert (
        len(
            {
                ipaddress.ip_address(pseudonymize_text(f"10.0.7.{host}"))
                for host in range(256)
            }
        )
        == 256
    )


def test_invalid_values_are_unchanged():
    text = "4111111111111112, 2023-02-30, 999.1.1.1, 1.2.3.4.5, 000-12-3456, DE00370400440532013000, v4.0 at 12:30:45"
    text += ", 31 June 2001, in May 2004, 123.456.789-00, 12345678A"
    assert pseudonymize_text(text) == text


def test_secrets_in_assignments_are_replaced():
    result = pseudonymize_text(
        'token = "3fdf5a35c7b8d733c0b5" and password=b7db7aa4a5fcc78305'
    )
    assert re.fullmatch('token = "[0-9a-f]{20}" and password=[0-9a-f]{18}', result)
    assert "3fdf5a35" not in result and "b7db7aa4" not in result


@pytest.mark.parametrize("length", [513, 1_025, 50_000])
@pytest.mark.parametrize(
    ("lead", "unit"),
    [("token=", "madeUp07"), ("secret: ", "made/Up+"), ("ghp_", "madeUp07")],
)
def test_long_secrets_and_keys_are_fully_replaced(lead, unit, length):
    # These credentials are synthetic.
    value = ("1" + unit * length)[:length]
    result, spans = pseudonyms.replace_values(
        text := f"{lead}{value} end", Permutation(KEY)
    )
    assert [end for *_, end in spans] == [len(lead) + length]
    assert (
        result.startswith(lead)
        and unit * 2 not in result
        and value[-12:] + " end" not in result
    )
    blocks = [result[i : i + 512] for i in range(len(lead), len(lead) + length, 512)]
    assert len(set(blocks)) == len(blocks)
    assert (
        shape(result) == shape(text)
        and pseudonymize_text(result, backward=True) == text
    )


def test_replaces_only_pii_in_sample_documents(spark):
    data_dir = sample_dir("sf0.01")
    original_texts = {
        row["doc_id"]: row["text"] for row in load_rows(data_dir, "documents")
    }
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: KEY.decode()}):
        result_rows = collect_dicts(queries.pseudonymized_documents(spark, data_dir))
    assert (
        len(result_rows) == len(original_texts)
        and sum(row["n_replaced"] for row in result_rows) > 50
    )
    for row in result_rows:
        original = original_texts[row["doc_id"]]
        pii_values = re.findall(
            r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}",
            original,
        )
        assert not any(value in row["text"] for value in pii_values)
        assert (row["text"] == original) == (
            row["n_replaced"] == 0
        ) and pseudonymize_text(row["text"], backward=True) == original


def test_edge_case_rows_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "7" * 100_000,
        "a@" * 20_000,
        "1.1." * 20_000,
        "word " * 50_000 + "192.0.2.17",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts * 2])
    )
    pseudonymized_df = pseudonyms.pseudonymize(docs_df, KEY)
    assert sum(len(row["pii_spans"]) for row in collect_dicts(pseudonymized_df)) == 2
    assert rows_of(
        pseudonyms.depseudonymize(pseudonymized_df, KEY).drop("pii_spans")
    ) == rows_of(docs_df)
