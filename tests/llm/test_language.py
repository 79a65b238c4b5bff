"""Tests for language identification. The pages and URLs built here are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm import language, queries
from tests.llm.corpus import make_documents_df, collect_dicts, with_conflicting_columns
from tests.support import make_df, load_rows, rows_of, sample_dir

# Two symmetric languages in which the word ``zzz`` is equally likely.
SYMMETRIC_DOCUMENTS = [(1, "aaa aba zzz " * 20, "aa"), (2, "ooo opo zzz " * 20, "OO-x")]
PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def mirrored(spark):
    return language.fit_profiles(make_documents_df(spark, SYMMETRIC_DOCUMENTS))


def run_language_identification(spark, profiles, pages) -> list[dict]:
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(i, *page) for i, page in enumerate(pages)])
    )
    predictions_df = language.identify_languages(
        language.extract_page_evidence(pages_df, F.col("page_id")), profiles
    )
    return sorted(collect_dicts(predictions_df), key=lambda row: row["key"])


def test_identifies_held_out_documents_without_labels(spark):
    rows = load_rows(sample_dir("sf0.01"), "documents")
    profiles = language.fit_profiles(make_documents_df(spark, rows[:300]))
    evidence_df = language.extract_document_evidence(
        make_documents_df(spark, rows[300:]), F.col("lang")
    ).withColumn("declared", F.lit(""))
    predictions = collect_dicts(language.identify_languages(evidence_df, profiles))
    assert (
        np.mean([row["language"] == row["key"] and row["kept"] for row in predictions])
        > 0.99
    )


def test_identifies_languages_of_sample_pages_and_documents(spark):
    data_dir = sample_dir("sf0.01")
    expected = {
        (row["doc_id"], None): row["lang"] for row in load_rows(data_dir, "documents")
    }
    expected |= {
        (None, row["page_id"]): re.search(r"/(\w\w)/", row["url"])[1]
        for row in load_rows(data_dir, "pages")
    }
    predictions = collect_dicts(queries.identified_languages(spark, data_dir))
    assert len(predictions) == len(expected)
    assert (
        np.mean(
            [
                row["language"] == expected[row["doc_id"], row["page_id"]]
                for row in predictions
            ]
        )
        > 0.99
    )


def test_context_resolves_ambiguous_text_without_overriding_unambiguous_text(
    spark, mirrored
):
    cases = [
        ("http://unknown.test/", "zzz", "aa"),
        ("http://unknown.invalid/", "<HTML class=x LANG='oo-X'>zzz", "oo"),
        ("https://user@OO.big.test:8080/x", "zzz", "oo"),
        ("http://aa.big.test/", "zzz", "aa"),
        ("http://new.small.test/", "zzz", "oo"),
        ("http://new.example/", "zzz", "oo"),
        (
            "http://oo.big.test/",
            '<html lang="oo"><script>ooo opo ooo opo</script><p>aaa aba aaa',
            "aa",
        ),
    ]
    hosts = {"aa.big.test": "aa", "a1.test": "aa", "a2.test": "aa", "a3.test": "aa"}
    hosts |= {"oo.big.test": "oo", "www.small.test": "oo", "old.example": "oo"}
    unambiguous = [
        (f"http://{host}/", f'<html lang="{code}">{code[0] * 3} ' * 5)
        for host, code in hosts.items()
    ] * 20
    predictions = run_language_identification(
        spark, mirrored, [case[:2] for case in cases] + unambiguous
    )
    assert [row["language"] for row in predictions[: len(cases)]] == [
        case[2] for case in cases
    ]


def test_ignores_declared_languages_no_better_than_chance(spark, mirrored):
    pages = [
        (None, f'<html lang="oo">{text}')
        for text in ["zzz", *["aaa aba", "aaa aba", "ooo opo"] * 10]
    ]
    assert run_language_identification(spark, mirrored, pages)[0]["language"] == "aa"


def test_handles_edge_case_pages(spark, mirrored):
    pages = [
        (None, None),
        ("", ""),
        ("::", "<p>123</p>"),
        ("x", "<!--" * 50_000),
        ("x", "привет мир"),
    ]
    predictions = run_language_identification(
        spark, mirrored, [*pages, (None, "ooo " * 10**5)]
    )
    assert [(row["language"], row["kept"]) for row in predictions] == [
        (None, False)
    ] * 5 + [("oo", True)]
    assert not run_language_identification(spark, mirrored, [])


def test_drops_rejected_documents_and_corrects_wrong_labels(spark, mirrored):
    rows = [
        *[(1, "aaa aba", "aa")] * 2,
        (1, "404", "aa"),
        (2, "ooo opo " * 9, "aa"),
        (None, "opo"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = language.filter_identified_documents(docs_df, mirrored)
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df.select("doc_id", "lang")) == [
        (1, "aa"),
        (1, "aa"),
        (2, "oo"),
        (None, "oo"),
    ]


def test_keeps_unlabeled_corpus_as_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "")])
    assert rows_of(
        language.filter_identified_documents(
            docs_df, language.fit_profiles(docs_df)
        ).select("doc_id", "lang")
    ) == [(1, "und")]
