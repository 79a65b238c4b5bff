"""Test queries with no SQL equivalent against row-by-row reference implementations or their accuracy guarantees."""

import bisect
import math
import shutil
from collections import Counter, defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from tallylake.operators.banded import fit_lognormal
from tallylake.plans import queries
from tallylake.plans.pay import PAY_FACTORS, bootstrap_mean_pay, pay_drivers
from tallylake.plans.weighting import RAKING_MARGINS, raking_weights, stratified_sample
from tallylake.questionnaire import SINGLE_CHOICE_QUESTIONS
from tallylake.sources.tables import SCHEMAS
from tests.support import (
    parse_salary_band,
    make_df,
    compute_greedy_cover,
    is_blank,
    load_rows,
    options,
    estimate_salary,
    rows_of,
    sample_dir,
)


@pytest.fixture(scope="module")
def responses(data_dir):
    return load_rows(data_dir, "responses")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_language_cover_sequence_matches_greedy_set_cover(spark, data_dir, responses):
    expected = []
    for (edition,), rows in sorted(group_rows(responses, "ano_pesquisa").items()):
        language_set_counts = Counter(
            filter(
                None,
                (
                    options(row["linguagens_utilizadas"]) - {"Nenhuma delas"}
                    for row in rows
                ),
            )
        )
        expected += [
            (edition, *step) for step in compute_greedy_cover(language_set_counts, 10)
        ]
    assert sorted(rows_of(queries.language_cover_sequence(spark, data_dir))) == expected


@pytest.fixture(scope="module")
def raked(data_dir, responses):
    """Return the responses that have population targets, with weights computed by row-level raking."""
    targets = group_rows(
        load_rows(data_dir, "population_targets"),
        "ano_pesquisa",
        "question",
        "option_text",
    )
    weighted_rows = [
        {**row, "weight": 1.0}
        for row in responses
        if all(
            (row["ano_pesquisa"], margin, row[margin]) in targets
            for margin in RAKING_MARGINS
        )
    ]
    for margin in RAKING_MARGINS * 25:
        for (edition, answer), rows in group_rows(
            weighted_rows, "ano_pesquisa", margin
        ).items():
            factor = targets[edition, margin, answer][0]["population"] / sum(
                row["weight"] for row in rows
            )
            for row in rows:
                row["weight"] *= factor
    return weighted_rows


def test_raking_weights_match_row_level_reference(spark, data_dir, raked):
    cells = group_rows(raked, "ano_pesquisa", *RAKING_MARGINS)
    expected = {
        key: pytest.approx((len(rows), rows[0]["weight"]), rel=1e-9)
        for key, rows in cells.items()
    }
    assert {
        row[:4]: row[4:] for row in rows_of(queries.raking_weights(spark, data_dir))
    } == expected


def test_weighted_shares_and_margins_of_error_match_row_level_reference(
    spark, data_dir, raked
):
    expected = {}
    for question in SINGLE_CHOICE_QUESTIONS:
        for (edition,), rows in group_rows(
            (row for row in raked if not is_blank(row[question])), "ano_pesquisa"
        ).items():
            weights = np.array([row["weight"] for row in rows])
            for answer in {row[question] for row in rows}:
                answer_mask = np.array([row[question] == answer for row in rows])
                share = np.average(answer_mask, weights=weights)
                std_error = (
                    np.linalg.norm(weights * (answer_mask - share)) / weights.sum()
                )
                effective_n = weights.sum() ** 2 / (weights @ weights)
                metrics = (
                    answer_mask.sum(),
                    100 * answer_mask.mean(),
                    100 * share,
                    196 * std_error,
                    effective_n,
                )
                expected[edition, question, answer] = pytest.approx(
                    metrics, rel=1e-9, abs=1e-9
                )
    assert {
        row[:3]: row[3:] for row in rows_of(queries.weighted_topline(spark, data_dir))
    } == expected


def test_pay_multipliers_match_row_level_ridge_regression(spark, data_dir, responses):
    expected = {}
    for (edition,), rows in group_rows(
        [row for row in responses if estimate_salary(row["faixa_salarial"])],
        "ano_pesquisa",
    ).items():
        counts = Counter(
            (name, row[name])
            for row in rows
            for name in PAY_FACTORS
            if row[name] is not None
        )
        terms = [term for term, total in counts.items() if total * 100 >= len(rows)]
        design = np.array(
            [[1, *(row[name] == answer for name, answer in terms)] for row in rows],
            float,
        )
        outcome = [math.log(estimate_salary(row["faixa_salarial"])) for row in rows] + [
            0
        ] * len(terms)
        coefficients = np.linalg.lstsq(
            np.vstack([design, np.eye(len(terms) + 1)[1:]]), outcome
        )[0]
        for term, total, coefficient in zip(
            [("intercept", ""), *terms], design.sum(0), coefficients
        ):
            expected[(edition, *term)] = pytest.approx(
                (total, math.exp(coefficient)), rel=1e-8
            )
    assert {
        row[:3]: row[3:] for row in rows_of(queries.pay_drivers(spark, data_dir))
    } == expected


def log_likelihood(bands, mu, sigma):
    def cdf(amount):
        return NormalDist(mu, sigma).cdf(math.log(amount)) if amount else 0.0

    return sum(
        total * math.log(cdf(high) - cdf(low)) for (low, high), total in bands.items()
    )


def test_pay_distribution_fit_is_local_likelihood_maximum(spark, data_dir, responses):
    histograms = {
        key: Counter(
            filter(None, (parse_salary_band(row["faixa_salarial"]) for row in rows))
        )
        for key, rows in group_rows(responses, "ano_pesquisa", "senioridade").items()
        if key[1] is not None
    }
    eligible_keys = {
        key
        for key, bands in histograms.items()
        if bands.total() >= 100 and len(bands) >= 4
    }
    fits = rows_of(queries.pay_distribution_fit(spark, data_dir))
    assert eligible_keys and {fit[:2] for fit in fits} == eligible_keys
    for edition, level, total, median, sigma, mean in fits:
        bands, mu = histograms[edition, level], math.log(median)
        assert (total, mean) == (
            bands.total(),
            pytest.approx(median * math.exp(sigma**2 / 2)),
        )
        grid_scores = [
            log_likelihood(bands, mu + a, sigma + b)
            for a in (-1e-5, 0, 1e-5)
            for b in (-1e-5, 0, 1e-5)
        ]
        assert log_likelihood(bands, mu, sigma) == max(grid_scores)


def test_lognormal_fit_recovers_known_parameters_despite_extreme_outlier(spark):
    true_dist = NormalDist(8.5, 0.1)
    edges = [0.0, 4_000.0, 5_000.0, 6_000.0, None]
    shares = np.diff([0, *(true_dist.cdf(math.log(edge)) for edge in edges[1:-1]), 1])
    rows = [
        ("known", low, high, int(share * 1e13))
        for low, high, share in zip(edges, edges[1:], shares)
    ]
    rows += [("known", 1e9, 2e9, 1), ("known", 0.0, None, 5)]
    rows += [("overlapping", 0.0, high, 50) for high in (1.0, 2.0, 3.0, 4.0)]
    bands = make_df(spark, "key string, low double, high double, total bigint", rows)
    fits = {
        row.key: (row.mu, row.sigma)
        for row in fit_lognormal(bands, ["key"], 100, 4).collect()
    }
    assert fits == {
        "known": pytest.approx((8.5, 0.1), rel=1e-6),
        "overlapping": (None, None),
    }


def test_bootstrap_intervals_are_deterministic_and_match_normal_approximation(spark):
    data_dir = sample_dir("sf0.01")
    valid_rows = [
        row
        for row in load_rows(data_dir, "responses")
        if row["cargo"] is not None and parse_salary_band(row["faixa_salarial"])
    ]
    eligible_groups = {
        key: rows
        for key, rows in group_rows(valid_rows, "ano_pesquisa", "cargo").items()
        if len(rows) >= 100
    }
    intervals = rows_of(queries.bootstrap_mean_pay(spark, data_dir))
    assert intervals == rows_of(queries.bootstrap_mean_pay(spark, data_dir))
    assert sorted(row[:2] for row in intervals) == sorted(eligible_groups)
    for edition, role, total, mean, low, high in intervals:
        amounts = np.array(
            [
                estimate_salary(row["faixa_salarial"])
                for row in eligible_groups[edition, role]
            ]
        )
        std_error = amounts.std() / math.sqrt(total)
        assert (total, mean) == (len(amounts), pytest.approx(amounts.mean()))
        assert (low, high) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.6 * std_error
        )


def test_bootstrap_counts_only_parseable_bands_and_keeps_blank_roles(spark):
    answer_counts = {
        (" ", "Acima de R$ 35.000"): 100,
        ("split", "Até 2.000"): 200,
        ("split", "De 2.000 a 4.000"): 200,
        ("one short", "Até 2.000"): 99,
        ("one short", "De 9 a 3"): 50,
        ("one short", None): 50,
        (None, "Até 2.000"): 150,
    }
    rows = [
        ("2024", *answer)
        for answer, count in answer_counts.items()
        for _ in range(count)
    ]
    gold_df = make_df(
        spark, "ano_pesquisa string, cargo string, faixa_salarial string", rows
    )
    assert rows_of(bootstrap_mean_pay(gold_df)) == [
        ("2024", " ", 100, 35_000, 35_000, 35_000),
        (
            "2024",
            "split",
            400,
            2_000,
            pytest.approx(1_902, abs=25),
            pytest.approx(2_098, abs=25),
        ),
    ]


def test_raking_ignores_unused_options_unknown_spellings_and_duplicate_targets(spark):
    rows = [("2024", "F", "Sul", "a")] * 3 + [
        ("2024", gender, "Sul", "a") for gender in ("M", "m", None)
    ]
    gold_df = make_df(
        spark,
        "ano_pesquisa string, genero string, regiao string, nivel_ensino string",
        rows,
    )
    sizes = [
        ("genero", "F", 30),
        ("genero", "M", 20),
        ("genero", "M", 999),
        ("genero", "nobody", 50),
    ]
    sizes += [("regiao", "Sul", 100), ("nivel_ensino", "a", 100)]
    targets = make_df(
        spark,
        SCHEMAS["population_targets"],
        [(n, "2024", *size) for n, size in enumerate(sizes)],
    )
    weights = {
        row.genero: (row.total, row.weight)
        for row in raking_weights(gold_df, targets).collect()
    }
    assert weights == {"F": pytest.approx((3, 20)), "M": pytest.approx((1, 40))}


def test_small_distinct_counts_are_exact(spark, data_dir, responses):
    ids = defaultdict(list)
    for row in (row for row in responses if row["id"] is not None):
        for mask in range(4):
            ids[
                mask,
                None if mask & 2 else row["ano_pesquisa"],
                None if mask & 1 else row["regiao"],
            ].append(row["id"])
    actual = {
        row[:3]: row[3:]
        for row in rows_of(queries.approx_distinct_respondents(spark, data_dir))
    }
    assert actual == {
        key: (len(values), len(set(values))) for key, values in ids.items()
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_duration_quantiles_are_within_rank_error_bound(spark, data_dir, scale):
    folder = data_dir if scale == "odd" else sample_dir(scale)
    deduplicated = {
        row["submission_id"]: row for row in load_rows(folder, "submissions")
    }.values()
    answers = (
        row
        for row in deduplicated
        if row["change_kind"] == "answer" and row["duration_s"] is not None
    )
    answers_by_edition = group_rows(answers, "ano_pesquisa")
    quantiles = rows_of(queries.approx_duration_quantiles(spark, folder))
    assert len(quantiles) == 7 * len(answers_by_edition)
    for edition, percentile, total, duration in quantiles:
        durations = sorted(row["duration_s"] for row in answers_by_edition[(edition,)])
        min_rank = bisect.bisect_left(durations, duration) + 1
        max_rank = bisect.bisect_right(durations, duration)
        tolerance = 0.001 * total + 1
        assert total == len(durations) and min_rank <= max_rank
        assert min_rank - tolerance <= total * percentile / 100 <= max_rank + tolerance


def test_stratified_sample_is_deterministic_and_takes_10_percent_per_stratum(
    spark, data_dir, responses
):
    result = queries.stratified_sample(spark, data_dir).toArrow()
    assert rows_of(result) == rows_of(queries.stratified_sample(spark, data_dir))
    assert Counter(row[:-1] for row in rows_of(result)) <= Counter(
        tuple(row.values()) for row in responses
    )
    sampled = group_rows(result.to_pylist(), "ano_pesquisa", "regiao")
    for stratum, rows in group_rows(responses, "ano_pesquisa", "regiao").items():
        size = math.ceil(len(rows) / 10)
        assert [row["weight"] for row in sampled[stratum]] == [len(rows) / size] * size


def test_stratified_sample_is_representative_of_each_stratum(spark):
    data_dir = sample_dir("sf0.01")
    strata = group_rows(load_rows(data_dir, "responses"), "ano_pesquisa", "regiao")
    sampled = group_rows(
        queries.stratified_sample(spark, data_dir).toArrow().to_pylist(),
        "ano_pesquisa",
        "regiao",
    )
    for stratum, sample in (
        (key, rows) for key, rows in sampled.items() if len(rows) >= 100
    ):
        for column in strata[stratum][0]:
            stratum_counts, sample_counts = (
                Counter(row[column] for row in rows)
                for rows in (strata[stratum], sample)
            )
            share_diffs = [
                abs(
                    stratum_counts[value] / stratum_counts.total()
                    - sample_counts[value] / sample_counts.total()
                )
                for value in stratum_counts
            ]
            assert max(share_diffs) <= 2.5 / math.sqrt(len(sample))


def test_stratified_sample_is_exact_when_partitions_share_file_names(
    spark, data_dir, responses, tmp_path
):
    gold_df = spark.read.parquet(f"{data_dir}/responses.parquet")
    samples = []
    gold_df.write.parquet(
        str(tmp_path / "here"), partitionBy=["ano_pesquisa", "genero"]
    )
    shutil.copytree(tmp_path / "here", tmp_path / "moved to/there")
    for folder in ("here", "moved to/there"):
        samples.append(
            stratified_sample(spark.read.parquet(str(tmp_path / folder))).toArrow()
        )
    sampled, strata = (
        group_rows(rows, "ano_pesquisa", "regiao")
        for rows in (samples[0].to_pylist(), responses)
    )
    assert all(
        len(sampled[stratum]) == math.ceil(len(rows) / 10)
        for stratum, rows in strata.items()
    )
    assert rows_of(samples[0]) == rows_of(samples[1])


def test_pay_drivers_returns_intercept_for_edition_without_frequent_answers(spark):
    factor_exprs = (f"string(id) AS {name}" for name in PAY_FACTORS)
    gold_df = spark.range(200).selectExpr(
        "'2024' AS ano_pesquisa", "'Até R$ 2.000' AS faixa_salarial", *factor_exprs
    )
    assert rows_of(pay_drivers(gold_df)) == [
        ("2024", "intercept", "", 200, pytest.approx(1_000))
    ]
