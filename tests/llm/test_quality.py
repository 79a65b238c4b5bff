from __future__ import annotations

import numpy as np
import pytest

from tallylake.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import load_rows, rows_of, sample_dir


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 6)) < accuracies) == is_good[:, None],
        quality.GOOD,
        quality.JUNK,
    )
    votes[rng.random(votes.shape) < 0.3] = quality.ABSTAIN
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.mean(axis=1) >= 1) == is_good
    ).mean() + 0.03


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_scores_match_ground_truth_labels_unseen_in_training(spark, scale):
    predictions = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(queries.quality_scores(spark, sample_dir(scale)))
    }
    labels = load_rows(sample_dir(scale), "labels")
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"]]) > 0.98
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.1
    )


def test_model_fit_on_bounded_sample_generalizes_and_is_partition_invariant(spark):
    rows = load_rows(sample_dir("sf0.01"), "documents")
    model_a, model_b = (
        quality.fit_quality_model(make_documents_df(spark, rows[:500], partitions), 200)
        for partitions in (1, 4)
    )
    assert (model_a.weights == model_b.weights).all()
    predictions = dict(
        rows_of(
            quality.score_quality(make_documents_df(spark, rows[500:]), model_a).select(
                "doc_id", "kept"
            )
        )
    )
    labels = [
        row
        for row in load_rows(sample_dir("sf0.01"), "labels")
        if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.95
    )


def test_retains_documents_in_clean_corpus(spark):
    clean_ids = {
        row["doc_id"]
        for row in load_rows(sample_dir("sf0.01"), "labels")
        if row["quality"]
    }
    docs_df = make_documents_df(
        spark,
        [
            row
            for row in load_rows(sample_dir("sf0.01"), "documents")
            if row["doc_id"] in clean_ids
        ],
    )
    scored = collect_dicts(
        quality.score_quality(docs_df, quality.fit_quality_model(docs_df))
    )
    assert np.mean([row["kept"] for row in scored]) > 0.98


@pytest.mark.parametrize(
    "texts", [[], [None, ""], EDGE_CASE_TEXTS * 2], ids=["empty", "wordless", "odd"]
)
def test_scores_edge_case_rows(spark, texts):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    scored = collect_dicts(
        quality.score_quality(docs_df, quality.fit_quality_model(docs_df))
    )
    assert len(scored) == len(texts) and all(0 <= row["quality"] <= 1 for row in scored)
    assert all(
        row["quality"] == 0 and not row["kept"]
        for row in scored
        if row["text"] in EDGE_CASE_TEXTS[:3]
    )
