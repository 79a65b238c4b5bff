"""Test the analyses on small synthetic datasets against hand-calculated results."""

from math import sqrt

import pytest
from pyspark.sql import functions as F

from tallylake.plans import (
    codebook,
    editions,
    intake,
    panel,
    pay,
    quality,
    reports,
    tabulations,
    tools,
    trends,
    weighting,
)
from tallylake.questionnaire import AI_USE, CLOUDS, GOLD_SCHEMA, LANGUAGES
from tallylake.sources.tables import SCHEMAS
from tests.support import FILES_SCHEMA, make_df, rows_of

FIRST, SECOND, LAST = "2023", "2024", "2025_2026"
MAN, WOMAN = "Masculino", "Feminino"
# Salary bands with estimated values of 1,000, 3,000, 18,500.5, 25,000.5 and 35,000.
LOW = "Até R$ 2.000"
MIDDLE = "De R$ 2.000 a R$ 4.000"
HIGH = "De R$ 16.001 a R$ 21.000"
HIGHER = "De R$ 21.001 a R$ 29.000"
TOP = "ACIMA DE R$ 35.000"


@pytest.fixture
def gold(spark):
    """Return a factory that builds a gold DataFrame from column names and (count, edition, *values) tuples."""

    def build_gold(columns, *rows):
        names = ["ano_pesquisa", *columns.split()]
        return make_df(
            spark,
            GOLD_SCHEMA,
            [dict(zip(names, row, strict=True)) for n, *row in rows for _ in range(n)],
        )

    return build_gold


def assert_rows_approx_equal(result, *expected):
    assert rows_of(result) == [pytest.approx(row) for row in expected]


def test_high_pay_volume_matches_band_labels_and_includes_blank_roles(gold):
    rows = (
        (2, LAST, " ", HIGH),
        (1, LAST, "a", TOP),
        (3, LAST, "a", HIGHER),
        (1, LAST, "b", None),
        (1, LAST, None, TOP),
    )
    result = reports.high_pay_volume_by_role(
        gold("cargo faixa_salarial", *rows, (5, SECOND, "a", TOP))
    )
    assert_rows_approx_equal(result, (" ", 2), ("a", 1))


def test_gender_mix_keeps_blank_seniority_and_zero_fills_missing_pairs(gold):
    rows = (
        (3, LAST, "a", MAN),
        (1, LAST, "a", WOMAN),
        (2, LAST, "", MAN),
        (9, LAST, "a", "Outro"),
        (9, LAST, None, MAN),
    )
    result = reports.gender_mix_by_seniority(
        gold("senioridade genero", *rows, (9, SECOND, "a", MAN))
    )
    assert_rows_approx_equal(
        result,
        ("", WOMAN, 0, 0),
        ("", MAN, 2, 100),
        ("a", WOMAN, 1, 25),
        ("a", MAN, 3, 75),
    )


def test_ai_non_users_are_identified_by_case_sensitive_phrase(gold):
    rows = (
        (1, LAST, "a", "x, Não utilizo IA"),
        (3, LAST, "a", "não utilizo"),
        (1, LAST, " ", ""),
        (9, LAST, "a", None),
    )
    result = reports.ai_use_by_seniority(gold(f"senioridade {AI_USE}", *rows))
    assert_rows_approx_equal(
        result,
        (" ", "Não usa", 0, 0),
        (" ", "Usa IA", 1, 100),
        ("a", "Não usa", 1, 25),
        ("a", "Usa IA", 3, 75),
    )


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (reports.region_mix_by_edition, "regiao"),
        (reports.work_model_mix_by_edition, "modelo_trabalho"),
    ],
)
def test_mixes_by_edition_skip_blanks_but_not_tabs(gold, report, column):
    rows = (
        (1, SECOND, "\t"),
        (3, SECOND, "a "),
        (2, LAST, "a "),
        (5, LAST, "  "),
        (5, FIRST, None),
    )
    expected = (
        (SECOND, "\t", 1, 25),
        (SECOND, "a ", 3, 75),
        (LAST, "\t", 0, 0),
        (LAST, "a ", 2, 100),
    )
    assert_rows_approx_equal(report(gold(column, *rows)), *expected)


def test_topline_counts_each_multiselect_option_once_per_row(gold):
    gold_df = gold(
        f"genero {CLOUDS}",
        (1, LAST, "x", "a, a,b ,"),
        (3, LAST, " ", "a"),
        (1, LAST, None, ","),
    )
    result = tabulations.topline_frequencies(gold_df)
    assert_rows_approx_equal(
        result,
        (LAST, CLOUDS, "a", 4, 4, 100),
        (LAST, CLOUDS, "b", 1, 4, 25),
        (LAST, "genero", "x", 1, 1, 100),
    )


def test_crosstabs_and_chi_square_with_empty_cell(gold):
    cells = (2, LAST, "f", "a", "s"), (1, LAST, "m", "a", "s"), (3, LAST, "m", "b", "s")
    gold_df = gold("genero cargo estado", *cells, (4, LAST, "m", " ", None))
    crosstab = (
        tabulations.banner_crosstabs(gold_df)
        .filter("question = 'cargo'")
        .drop("ano_pesquisa", "banner", "question")
    )
    assert_rows_approx_equal(
        crosstab,
        ("f", "a", 2, 2, 100, 2),
        ("m", "a", 1, 4, 25, 0.5),
        ("m", "b", 3, 4, 75, 1.5),
    )
    # Expected counts are 1, 1, 2 and 2, and each observed count differs by one.
    assert_rows_approx_equal(
        tabulations.question_association(gold_df).drop("ano_pesquisa"),
        ("estado", "cargo", 6, 1, 2, 0, None),
        ("genero", "cargo", 6, 2, 2, 3, sqrt(0.5)),
        ("genero", "estado", 6, 2, 1, 0, None),
    )


def test_cube_distinguishes_null_answers_from_totals(gold):
    rows = (
        (1, LAST, None, HIGH, None),
        (1, LAST, "f", LOW, "Não utilizo"),
        (3, LAST, "f", TOP, ""),
    )
    cube = tabulations.segment_cube(gold(f"genero faixa_salarial {AI_USE}", *rows))
    assert cube.count() == 8 * 2 + 8
    rollups = cube.filter("rolled_up >= 14").drop(
        "ano_pesquisa", "regiao", "senioridade"
    )
    assert_rows_approx_equal(
        rollups,
        (14, "f", 4, 3, 4, 75),
        (14, None, 1, 1, 0, None),
        (15, None, 5, 4, 4, 75),
    )


def test_matrix_denominators_include_unlisted_seniority_levels(gold):
    levels = (
        (1, LAST, "a", "Júnior"),
        (1, LAST, "a", "Aprendiz"),
        (2, LAST, "", "Sênior"),
        (7, LAST, "a", " "),
    )
    gold_df = gold("cargo senioridade", *levels)
    assert_rows_approx_equal(
        tabulations.role_seniority_matrix(gold_df), (LAST, "a", 2, 50, 0, 0, 0)
    )
    assert_rows_approx_equal(
        tabulations.edition_seniority_matrix(gold_df), (LAST, 4, 25, 0, 50, 0)
    )


def test_top_roles_break_ties_by_code_point_and_use_state_total_as_denominator(gold):
    gold_df = gold(
        "estado cargo",
        (9, LAST, "s", "z"),
        *((1, LAST, "s", role) for role in "abcdefghijK"),
    )
    result = tabulations.top_roles_by_state(gold_df).select("cargo", "place", "pct")
    assert_rows_approx_equal(
        result,
        *((role, rank, 5) for rank, role in enumerate("Kabcdefgh", 2)),
        ("z", 1, 45),
    )


def test_quartiles_are_interpolated_over_plausible_ages(gold):
    ages = (
        (3, LAST, "a", 20),
        (2, LAST, "a", 24),
        (2, LAST, "a", 30),
        (3, LAST, "a", 100),
    )
    ages += (5, LAST, "a", 13), (9, LAST, "b", 30)
    assert_rows_approx_equal(
        tabulations.age_quartiles_by_role(gold("cargo idade", *ages)),
        (LAST, "a", 10, 46.8, 21, 27, 82.5),
    )


def test_headline_figures_use_separate_denominators(gold):
    rows = (1, FIRST, WOMAN, "Júnior", TOP, "SQL, Python"), (
        3,
        FIRST,
        MAN,
        " ",
        LOW,
        "SQL",
    )
    rows += ((1, FIRST, "Outro", "x", LOW, ""),)
    result = trends.headline_figures(
        gold(f"genero senioridade faixa_salarial {LANGUAGES}", *rows)
    )
    assert_rows_approx_equal(result, (FIRST, 5, 25, 50, None, 20, 25, 100))


def test_share_changes_with_tied_and_missing_ranks(gold):
    rows = (2, FIRST, "a", "s"), (2, FIRST, "b", "s"), (1, FIRST, "c", "s")
    rows += (4, SECOND, "a", "s"), (1, SECOND, "d", "s")
    assert_rows_approx_equal(
        trends.share_change_between_editions(gold("cargo estado", *rows)),
        (SECOND, "cargo", "a", 40, 80, 1, 1, 40, 0.4 / sqrt(0.24 * 0.4)),
        (SECOND, "cargo", "b", 40, 0, 1, None, -40, -0.4 / sqrt(0.16 * 0.4)),
        (SECOND, "cargo", "c", 20, 0, 3, None, -20, -0.2 / sqrt(0.09 * 0.4)),
        (SECOND, "cargo", "d", 0, 20, None, 2, 20, 0.2 / sqrt(0.09 * 0.4)),
        (SECOND, "estado", "s", 100, 100, 1, 1, 0, None),
    )


def test_decomposition_effects_sum_to_change_from_10_to_75_percent(gold):
    rows = (1, FIRST, "a", TOP), (9, FIRST, "a", None)
    rows += (1, SECOND, "a", TOP), (1, SECOND, "a", LOW), (2, SECOND, "b", HIGH)
    result = trends.high_pay_change_decomposition(
        gold("senioridade faixa_salarial", *rows)
    )
    assert_rows_approx_equal(
        result, (SECOND, "a", 10, 50, -15, 30), (SECOND, "b", 100, 100, 50, 0)
    )


def test_panel_deduplicates_identical_rows_and_excludes_conflicting_rows(gold):
    gold_df = gold(
        f"id senioridade cargo {CLOUDS}",
        *[(2, SECOND, "1", "a", "x", "p, q"), (1, LAST, "1", "b", "y", "p,r")],
        *[(1, SECOND, "2", "a", "x", "p"), (1, LAST, "2", "a", " ", "r")],
        *[
            (1, SECOND, "3", "a", "x", "p"),
            (1, SECOND, "3", "a", "y", "p"),
            (1, LAST, "3", "b", "x", "p"),
        ],
        *[
            (1, SECOND, " ", "a", "x", "p"),
            (1, LAST, " ", "b", "x", "p"),
            (1, SECOND, "4", "rare", "x", "p"),
        ],
    )
    assert_rows_approx_equal(
        panel.seniority_transitions(gold_df), ("a", "a", 1, 50, 0), ("a", "b", 1, 50, 1)
    )
    assert_rows_approx_equal(
        panel.cloud_switching(gold_df),
        ("p", 1, 1, 0, 50),
        ("q", 0, 1, 0, 0),
        ("r", 0, 0, 2, None),
    )
    retention = panel.panel_retention(gold_df).drop("question")
    assert_rows_approx_equal(
        retention,
        ("a", 2, 2, 100, 200 / 5.8416, 100),
        ("rare", 1, 0, 0, 0, 384.16 / 4.8416),
    )


def test_salary_bands_are_parsed_and_missed_high_pay_bands_flagged(gold):
    gold_df = gold(
        "faixa_salarial",
        *(
            (1, LAST, text)
            for text in (TOP, LOW, HIGHER, "De 16.001 a 2.100", "Não", None)
        ),
    )
    assert_rows_approx_equal(
        pay.salary_band_bounds(gold_df).drop("ano_pesquisa", "total"),
        (TOP, 35_000, None, True, False),
        (LOW, 0, 2_000, False, False),
        ("De 16.001 a 2.100", None, None, True, False),
        (HIGHER, 21_001, 29_000, False, True),
        ("Não", None, None, False, False),
    )


def test_high_pay_rates_and_exact_interval_bounds(gold):
    bands = (10, LAST, "", TOP), (10, LAST, "a", HIGHER), (9, LAST, "c", TOP)
    bands += (5, LAST, "b", HIGH), (5, LAST, "b", None)
    gold_df = gold("cargo faixa_salarial", *bands)
    assert_rows_approx_equal(
        pay.high_pay_rate_by_amount(gold_df),
        ("", 10, 10, 100, 100),
        ("a", 10, 10, 100, 0),
        ("b", 10, 5, 50, 50),
    )
    all_high, none_high, half_high = (
        row[-2:] for row in rows_of(pay.high_pay_rate_intervals(gold_df))
    )
    assert all_high == (pytest.approx(1_000 / 13.8416), 100.0) and none_high == (
        0.0,
        pytest.approx(384.16 / 13.8416),
    )
    assert half_high == pytest.approx((23.659, 76.341), abs=1e-3)


def test_median_pay_interpolates_between_bands_for_even_count(gold):
    bands = (
        (5, LAST, "a", "s", LOW),
        (4, LAST, "a", "s", MIDDLE),
        (1, LAST, "a", "s", TOP),
        (6, LAST, "a", "s", "Não"),
    )
    result = pay.median_pay_by_role(
        gold("cargo senioridade faixa_salarial", *bands, (9, LAST, "b", "s", LOW))
    )
    assert_rows_approx_equal(result, (LAST, "a", "s", 10, 5_200, 2_000))


def test_pay_gap_with_matched_groups_and_missing_or_zero_denominators(gold):
    gold_df = gold(
        "genero cargo senioridade faixa_salarial",
        *[(1, FIRST, WOMAN, "a", "s", LOW), (1, FIRST, MAN, "a", "s", "Acima de 0")],
        *[(1, SECOND, WOMAN, "a", None, LOW), (1, SECOND, MAN, "a", None, LOW)],
        *[
            (2, LAST, WOMAN, "a", "s", LOW),
            (1, LAST, MAN, "a", "s", LOW),
            (1, LAST, MAN, "a", "s", MIDDLE),
        ],
        (1, LAST, MAN, "b", "s", TOP),
    )
    expected = (
        (FIRST, 1, 1, None, 1, None),
        (SECOND, 1, 1, 0, 0, None),
        (LAST, 2, 3, 1_200 / 13, 2, 50),
    )
    assert_rows_approx_equal(pay.gender_pay_gap(gold_df), *expected)


def test_reach_and_lift_count_each_respondent_once(gold):
    responses = (
        (10, LAST, "a", "R, R,C", "p"),
        (6, LAST, "a", "C", "q"),
        (9, LAST, "b", "R", ","),
    )
    gold_df = gold(f"cargo {LANGUAGES} {CLOUDS}", *responses)
    assert_rows_approx_equal(
        tools.language_reach_by_role(gold_df),
        ("a", "C", 16, 16, 100),
        ("a", "R", 10, 16, 62.5),
    )
    assert_rows_approx_equal(
        tools.language_cloud_affinity(gold_df),
        (LAST, "C", "p", 10, 16, 10, 1),
        (LAST, "R", "p", 10, 10, 10, 1.6),
    )


def test_codebook_multiselect_counts_and_region_state_conflicts(spark, gold):
    entries = [
        (CLOUDS, "a, b"),
        (CLOUDS, "c"),
        (LANGUAGES, "R"),
        ("estado", "s"),
        ("regiao", "n"),
        ("regiao", "w"),
    ]
    options = make_df(
        spark,
        SCHEMAS["answer_options"],
        [(i, LAST, *option, i) for i, option in enumerate(entries)],
    )
    responses = (
        (1, LAST, "x,a,b, a, b", "s", "n"),
        (3, LAST, "b, a, cc", "s", "w"),
        (9, LAST, " ", "s", "W"),
    )
    gold_df = gold(f"{CLOUDS} estado regiao", *responses)
    counts = codebook.codebook_multiselect_counts(gold_df, options).drop(
        "ano_pesquisa", "question"
    )
    assert_rows_approx_equal(
        counts, ("R", 0, 0, None), ("a, b", 1, 4, 25), ("c", 0, 4, 0)
    )
    assert_rows_approx_equal(
        codebook.region_state_conflicts(gold_df, options), (LAST, "s", "n", "w", 1, 25)
    )


def test_null_differs_from_empty_string_in_duplicates_and_profiles(gold):
    responses = (
        (2, LAST, "1", 30, "é😀"),
        (1, LAST, "2", 30, None),
        (2, LAST, "2", 31, ""),
        (2, LAST, " ", 30, None),
    )
    gold_df = gold("id idade cargo", *responses)
    assert_rows_approx_equal(
        quality.duplicate_respondents(gold_df),
        (LAST, "1", 2, 1, ""),
        (LAST, "2", 3, 2, "idade,cargo"),
    )
    profile = quality.gold_column_profile(gold_df).filter(
        "column_name IN ('cargo', 'genero', 'idade')"
    )
    assert_rows_approx_equal(
        profile.drop("ano_pesquisa"),
        ("cargo", 7, 3, 2, 2, 2, "", 2),
        ("genero", 7, 7, 0, 0, None, None, 0),
        ("idade", 7, 0, 0, 2, 2, "30", 5),
    )


def test_breakoff_counts_skipped_questions_as_reached(gold):
    responses = (
        (1, LAST, "f", " ", None),
        (2, LAST, None, "p", ""),
        (1, LAST, "", None, None),
    )
    gold_df = gold(f"genero {CLOUDS} {AI_USE}", *responses)
    result = (
        quality.questionnaire_breakoff(gold_df)
        .filter("question_no IN (1, 2, 11, 12)")
        .drop("ano_pesquisa")
    )
    expected = (
        (CLOUDS, 11, 2, 2, 2, 50),
        ("cor_raca_etnia", 2, 0, 2, 0, 50),
        ("genero", 1, 1, 3, 1, 75),
    )
    assert_rows_approx_equal(result, *expected, (AI_USE, 12, 0, 0, 0, 0))


def test_mapping_coverage_counts_files_with_headers_and_records_missing_source_column(
    spark,
):
    files = make_df(
        spark,
        FILES_SCHEMA,
        [(1, FIRST, "id,Idade\n1,2"), (2, FIRST, "id\n1\n\n2\n"), (3, FIRST, "")],
    )
    coverage = intake.mapping_coverage(files).filter(
        "gold_column IN ('genero', 'id', 'idade', 'modelo_trabalho')"
    )
    assert_rows_approx_equal(
        coverage.drop("ano_pesquisa", "gold_column"),
        ("genero", 2, 0, 3, "missing"),
        ("id", 2, 2, 0, "complete"),
        ("idade", 2, 1, 2, "partial"),
        (None, 2, 0, 3, "unmapped"),
    )


@pytest.fixture
def silver(spark):
    language_fields = "q_4_c_linguagem_preferida string, q_4_c_4_java int"
    tables = {
        FIRST: ("cor string, idade int", [("x", 1), (" ", None)]),
        SECOND: ("q_1_c_2_cor string, q_1_a_idade double", [("a", 1.0), ("b", 1.0)]),
        LAST: (
            f"q_1_d_cor string, {language_fields}",
            [
                ("a", "Java", 1),
                ("a", "R, Java", 0),
                ("a", "JavaScript", 1),
                ("b", "java", 0),
            ]
            + [("", None, 1), (None, "", 2)],
        ),
    }
    return {
        edition: make_df(
            spark, f"{schema}, ano_pesquisa string", [(*row, edition) for row in rows]
        )
        for edition, (schema, rows) in tables.items()
    }


def test_multiselect_flag_check_matches_options_exactly(silver):
    other_flags = dict.fromkeys(
        ["q_4_c_1_sql", "q_4_c_2_python", "q_4_c_3_r"], F.lit(0)
    )
    result = editions.multiselect_flag_check(
        {LAST: silver[LAST].withColumns(other_flags)}
    ).filter("lang = 'Java'")
    assert_rows_approx_equal(result, (LAST, "Java", 1, 1, 1, 1, 2))


def test_questions_are_matched_across_editions_by_name_and_by_answers(silver):
    drift = editions.question_drift(silver).filter("question IN ('cor', 'idade')")
    colour_row = ("cor", "cor", "q_1_c_2_cor", "q_1_d_cor", 2, 2, 5, False)
    assert_rows_approx_equal(
        drift, colour_row, ("idade", "idade", "q_1_a_idade", None, 1, 2, None, True)
    )
    assert_rows_approx_equal(
        editions.suggest_column_mapping(silver),
        ("q_1_d_cor", "silver_2024", "q_1_c_2_cor", 0.75, 2),
    )


def test_poststratification_weights_regions_to_population_targets(spark, gold):
    sizes = {"n": 100, "s": 900, "unused": 5_000}
    targets = make_df(
        spark,
        SCHEMAS["population_targets"],
        [(n, LAST, "regiao", name, n) for name, n in sizes.items()],
    )
    responses = (
        (3, LAST, "n", "a"),
        (1, LAST, "n", "b"),
        (1, LAST, "s", "b"),
        (4, LAST, "S", "a"),
    )
    gold_df = gold("regiao modelo_trabalho", *responses)
    assert_rows_approx_equal(
        weighting.poststratified_shares(gold_df, targets),
        (LAST, "a", 3, 75, 60, 7.5),
        (LAST, "b", 2, 925, 40, 92.5),
    )
