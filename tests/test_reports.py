"""Tests for the standard reports: business rules against hand-computed results, and physical plans."""

import re

from tallylake.functions.answers import parse_pay_band
from tallylake.operators.frequencies import count_mentions
from tallylake.plans import reports
from tallylake.questionnaire import GOLD_SCHEMA
from tallylake.sources.lake import read_gold, write_by_edition
from tallylake.sources.tables import read_table
from tests.support import get_executed_plan, make_df, rows_of


def make_gold_df(spark, columns, rows):
    return make_df(
        spark,
        GOLD_SCHEMA,
        [{"ano_pesquisa": "2025_2026", **dict(zip(columns, row))} for row in rows],
    )


def test_top_roles_breaks_ties_by_name_and_treats_spaces_but_not_tabs_as_blank(spark):
    gold_df = make_gold_df(
        spark,
        ["cargo"],
        [(role,) for role in [*"zzkjihgfedcba", "\t", " ", " ", "", None]],
    )
    assert reports.top_roles(gold_df).collect() == [
        ("z", 2),
        *((role, 1) for role in "\tabcdefgh"),
    ]


def test_seniority_mix_counts_unlisted_levels_in_denominator_and_zero_fills_missing_pairs(
    spark,
):
    rows = [
        ("2023", "Júnior"),
        ("2023", "Aprendiz"),
        ("2023", " "),
        ("2024", "Sênior"),
        ("2030", "Chefe"),
    ]
    assert rows_of(
        reports.seniority_mix_by_edition(
            make_gold_df(spark, ["ano_pesquisa", "senioridade"], rows)
        )
    ) == [
        ("2023", "Júnior", 1, 1, 50.0),
        ("2023", "Sênior", 3, 0, 0.0),
        ("2024", "Júnior", 1, 0, 0.0),
        ("2024", "Sênior", 3, 1, 100.0),
        ("2030", "Júnior", 1, 0, 0.0),
        ("2030", "Sênior", 3, 0, 0.0),
    ]


def test_high_pay_rate_defaults_to_text_match_and_accepts_custom_predicate(spark):
    bands = ["De 16.001 a 21.000", "De 21.001 a 27.000", "ACIMA DE 35.000", *[None] * 7]
    rows = (
        [("a", band) for band in bands]
        + [("tiny", band) for band in bands[:9]]
        + [("modest", "Até 900")] * 10
    )
    gold_df = make_gold_df(spark, ["cargo", "faixa_salarial"], rows)
    assert rows_of(reports.high_pay_rate_by_role(gold_df)) == [("a", 10, 2, 20.0)]
    assert rows_of(
        reports.high_pay_rate_by_role(gold_df, lambda: parse_pay_band()["low"] > 16_000)
    ) == [("a", 10, 3, 30.0)]


def test_no_ai_use_requires_case_sensitive_phrase_match(spark):
    gold_df = make_gold_df(
        spark,
        ["uso_ia_generativa"],
        [("Não utilizo IA",), ("não utilizo",), ("",), ("Sim",), (None,)],
    )
    assert [row[1:] for row in rows_of(reports.ai_use_by_edition(gold_df))] == [
        ("Não usa", 1, 25.0),
        ("Usa IA", 3, 75.0),
    ]


def test_count_mentions_counts_every_comma_separated_item(spark):
    answers_df = make_df(spark, "answer string", [("R, R ,\tGo,",), ("",), (None,)])
    assert rows_of(count_mentions(answers_df, "answer", "piece")) == [
        ("", 2),
        ("Go", 1),
        ("R", 2),
    ]
    assert rows_of(count_mentions(answers_df, "answer", "piece", drop_empty=True)) == [
        ("Go", 1),
        ("R", 2),
    ]


def test_top_roles_prunes_partitions_and_columns_and_avoids_global_sort(
    spark, data_dir, tmp_path
):
    write_by_edition(read_table(spark, data_dir, "responses"), str(tmp_path))
    plan = get_executed_plan(reports.top_roles(read_gold(spark, str(tmp_path))))
    assert re.search(
        r"PartitionFilters: \[[^\]]*StartsWith\(ano_pesquisa#\d+, 2025\)", plan
    )
    assert "ReadSchema: struct<cargo:string>" in plan
    assert "TakeOrderedAndProject" in plan
