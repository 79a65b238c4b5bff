from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tallylake.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_dicts,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import (
    get_executed_plan,
    make_df,
    load_rows,
    rows_of,
    sample_dir,
    settings,
)


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, budget, targets = (
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)},
        1.5 * sum(sizes.values()),
        {},
    )
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in shares if shares[name] > 2 * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_valid_plan(plan: list[dict], docs: list[dict]) -> None:
    expected = Counter(
        (doc["doc_id"], doc["source"], len(tokenize_words(doc["text"]))) for doc in docs
    )
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in plan) == expected
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            abs(row["copies"] - target / max(sizes[source], 1)) < 1 for row in rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
            for row in rows
        )
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def make_skewed_rows() -> list[dict]:
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "￿", "😀", "", None]
    texts = ("w " * int(rng.lognormvariate(2, 1)) for _ in range(2_000))
    return [
        {"doc_id": i, "text": text, "source": rng.choice(sources)}
        for i, text in enumerate(texts)
    ]


def test_sample_mix_meets_targets_without_python_udfs(spark):
    mix_df = queries.source_mix(spark, sample_dir("sf0.01"))
    assert_valid_plan(
        collect_dicts(mix_df), load_rows(sample_dir("sf0.01"), "documents")
    )
    assert not any(
        op in get_executed_plan(mix_df)
        for op in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_plan_handles_edge_case_rows(spark):
    edge_cases = [
        {"doc_id": None, "text": text, "source": "odd"} for text in EDGE_CASE_TEXTS[:-1]
    ]
    rows = [
        *make_skewed_rows(),
        *make_skewed_rows()[:50],
        *edge_cases,
        {"doc_id": -1, "text": None, "source": "wordless"},
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert_valid_plan(
        collect_dicts(
            mixing.plan_mix(
                docs_df, mixing.assign_round_robin_weights(docs_df, (3, 1, 2))
            )
        ),
        rows,
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_skewed_rows())
    plan = collect_dicts(
        mixing.plan_mix(docs_df, mixing.assign_round_robin_weights(docs_df, (3, 1, 2)))
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    ):
        docs_df = with_conflicting_columns(
            make_documents_df(spark, make_skewed_rows()[::-1], partitions=5)
        )
        mix_df = mixing.mix_sources(
            docs_df, mixing.assign_round_robin_weights(docs_df, (3, 1, 2))
        )
        assert mix_df.columns == docs_df.columns
        assert Counter(row["doc_id"] for row in collect_dicts(mix_df)) == Counter(
            {row["doc_id"]: row["copies"] for row in plan}
        )


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b", None, "wanted"),
            (2, "c d", None, "zero"),
            (3, "e f", None, "unlisted"),
        ],
    )
    weights_df = make_df(
        spark, "source string, weight double", [("wanted", 1.0), ("zero", 0.0)]
    )
    plan_df = mixing.plan_mix(docs_df, weights_df).select("doc_id", "target", "copies")
    assert rows_of(plan_df) == [(1, 4, 2), (2, 0, 0), (3, 0, 0)]
