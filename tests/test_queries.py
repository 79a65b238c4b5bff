"""Tests that each query matches its reference SQL and documented columns, including on empty tables."""

import re
from pathlib import Path

import pytest

from tallylake.cli import QUERIES
from tallylake.questionnaire import GOLD_COLUMNS
from tallylake.sql_files import has_sql, load_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def documented_columns():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    rows = re.findall(
        r"^\| `(\w+)` \|.*\| (.*) \|$",
        text.replace("*gold columns*", ", ".join(GOLD_COLUMNS)),
        re.M,
    )
    return {name: columns.split(", ") for name, columns in rows}


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_documented_columns_on_empty_tables(
    spark, empty_dir, documented_columns, name
):
    result_df = QUERIES[name](spark, empty_dir)
    assert result_df.columns == documented_columns[name]
    if has_sql(name):
        assert_matches_sql(result_df, load_sql(name), empty_dir)
    else:
        assert result_df.collect() == []
