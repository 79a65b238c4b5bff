"""Tests that evaluate the ML models on held-out rows and synthetic data with known structure."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.operators import naive_bayes
from tallylake.operators.clustering import cluster_item_sets
from tallylake.operators.naive_bayes import NaiveBayes
from tallylake.plans import models, queries
from tallylake.questionnaire import SENIORITY_LEVELS
from tallylake.sources.tables import read_table
from tests.support import (
    get_executed_plan,
    make_df,
    is_blank,
    load_rows,
    options,
    rows_of,
    sample_dir,
    settings,
)


def test_high_pay_model_generalizes_to_holdout_edition(spark):
    data_dir = sample_dir("sf0.01")
    scored_pdf = queries.high_pay_model(spark, data_dir).toPandas()
    is_high_pay = scored_pdf["high_pay"]
    probability = scored_pdf["probability"]
    roc_auc = (probability.rank()[is_high_pay].mean() - (is_high_pay.sum() + 1) / 2) / (
        ~is_high_pay
    ).sum()

    def log_loss(predicted):
        return -np.log(np.where(is_high_pay, predicted, 1 - predicted)).mean()

    assert roc_auc > 0.8
    assert log_loss(probability) < 0.85 * log_loss(is_high_pay.mean())
    assert probability.between(0, 1, inclusive="neither").all()
    assert (
        scored_pdf.groupby(list(models.HIGH_PAY_INPUTS), dropna=False)["probability"]
        .nunique()
        .max()
        == 1
    )


def test_high_pay_model_has_no_target_leakage_from_scored_edition(spark, data_dir):
    gold_df = read_table(spark, data_dir, "responses")
    is_scored = (F.col("ano_pesquisa") == "2025_2026") & F.isnotnull("faixa_salarial")
    altered_df = gold_df.withColumn(
        "faixa_salarial",
        F.when(is_scored, "Acima de 1").otherwise(F.col("faixa_salarial")),
    )
    baseline_rows = rows_of(models.high_pay_model(gold_df).drop("high_pay"))
    assert len(baseline_rows) == gold_df.where(is_scored).count()
    assert baseline_rows == rows_of(models.high_pay_model(altered_df).drop("high_pay"))


def test_seniority_imputation_beats_majority_class_baseline(spark):
    gold_df = read_table(spark, sample_dir("sf0.01"), "responses")
    is_holdout = F.col("senioridade").isin(*SENIORITY_LEVELS) & (
        F.xxhash64(*gold_df.columns) > 2**62
    )
    # The id column is not a model feature, so it can store the true label of the holdout rows.
    masked_df = gold_df.withColumns(
        {
            "id": F.when(is_holdout, F.col("senioridade")),
            "senioridade": F.when(is_holdout, " ").otherwise(F.col("senioridade")),
        }
    )
    holdout_pdf = models.impute_seniority(masked_df).where(F.isnotnull("id")).toPandas()
    assert (holdout_pdf["completed"] == holdout_pdf["id"]).mean() > holdout_pdf[
        "id"
    ].value_counts(normalize=True).max() + 0.18


def test_seniority_imputation_preserves_non_blank_answers(spark, data_dir):
    rows = rows_of(queries.impute_seniority(spark, data_dir))
    employed = [
        row for row in load_rows(data_dir, "responses") if not is_blank(row["cargo"])
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        (r["id"], r["ano_pesquisa"], r["senioridade"]) for r in employed
    )
    for _, _, observed, predicted, completed in rows:
        assert predicted in SENIORITY_LEVELS
        assert completed == (predicted if is_blank(observed) else observed)


@pytest.mark.parametrize(
    ("seen", "prediction"),
    [([], None), (["a"], "a"), (["b"], "b"), (["a", "b", "b", "?"], "b")],
)
def test_naive_bayes_handles_missing_classes_and_unseen_feature_values(
    spark, seen, prediction
):
    train_df = make_df(
        spark, "x string, label string", [("known", label) for label in seen * 10]
    )
    model = NaiveBayes.fit(train_df, ["x"], "label", ["a", "b"])
    test_df = make_df(spark, "x string", [("known",), ("new",), (None,)])
    for row in model.with_probability(
        model.with_prediction(test_df, "label"), "chance", "a"
    ).collect():
        assert row.label == prediction
        assert 0 < row.chance < 1


def test_language_clusters_are_compact_converged_and_deterministic(spark, data_dir):
    segments = rows_of(queries.language_stack_segments(spark, data_dir))
    assert segments == rows_of(queries.language_stack_segments(spark, data_dir))
    latest_rows = [
        row
        for row in load_rows(data_dir, "responses")
        if row["ano_pesquisa"] == "2025_2026"
    ]
    stack_counts = Counter(
        filter(
            None,
            (
                ",".join(sorted(options(row["linguagens_utilizadas"])))
                for row in latest_rows
            ),
        )
    )
    assert {stack: total for stack, total, _ in segments} == stack_counts

    languages = sorted(
        {language for stack in stack_counts for language in stack.split(",")}
    )
    rows = [
        (stack.split(","), segment)
        for stack, total, segment in segments
        for _ in range(total)
    ]
    points = np.array(
        [[language in stack for language in languages] for stack, _ in rows], float
    )
    labels = np.array([segment for _, segment in rows])
    sq_distances = np.array(
        [
            ((points - points[labels == segment].mean(0)) ** 2).sum(1)
            for segment in range(6)
        ]
    )
    assigned_sq_distances = sq_distances[labels, np.arange(len(rows))]
    assert assigned_sq_distances.sum() < 0.6 * ((points - points.mean(0)) ** 2).sum()
    assert (assigned_sq_distances <= sq_distances.min(0) + 1e-9).all()


def test_comment_themes_recovers_synthetic_topics_and_shares(spark):
    # Each synthetic comment has a filler word, stop words, and four words from one topic.
    topics = [
        ["salário", "bônus", "reajuste", "aumento", "benefício", "aluguel"],
        ["escritório", "trajeto", "remoto", "casa", "trânsito", "fuso"],
        ["curso", "prova", "estudo", "livro", "aula", "mentoria"],
    ]
    topic_sizes = {"2023": [60, 30, 9], "2024": [45, 54, 0]}
    rng = random.Random(3)
    silver_tables = {}
    for edition, counts in topic_sizes.items():
        texts = [
            "Sinceramente, o " + " e a ".join(rng.sample(words, 4)).upper()
            for words, count in zip(topics, counts)
            for _ in range(count)
        ]
        rows = [(edition, text) for text in [*texts, "???", " ", None]]
        silver_tables[edition] = make_df(
            spark, "ano_pesquisa string, q_9_a_comentario_livre string", rows
        )

    topic_rows = models.comment_themes(silver_tables, themes=3).collect()
    shares = {
        (
            row.ano_pesquisa,
            frozenset(row.keywords.split(", ")) - {"sinceramente"},
        ): row.pct
        for row in topic_rows
    }
    assert shares == {
        (edition, frozenset(words)): share
        for edition, counts in topic_sizes.items()
        for words, share in zip([*topics, [""]], [*counts, 1])
    }


def test_comment_themes_recovers_rare_word_topic_in_large_vocabulary(spark):
    # Each synthetic comment has six words from one of three topics; the third topic's words all rank below the top 1,000.
    rng = random.Random(5)
    topic_sizes = [12_000, 9_000, 3_000]
    vocabulary = [
        "".join(letters) for letters in itertools.product("bcdfghjklmnp", repeat=3)
    ]
    texts = [
        " ".join(rng.sample(vocabulary[i::3], 6))
        for i, size in enumerate(topic_sizes)
        for _ in range(size)
    ]
    silver_tables = {
        "2024": make_df(
            spark,
            "ano_pesquisa string, comentario_livre string",
            [("2024", text) for text in texts],
        )
    }
    topics_by_id = {
        row.theme: row
        for row in models.comment_themes(silver_tables, themes=3).collect()
    }
    for i, size in enumerate(topic_sizes):
        (topic,) = (
            row
            for row in topics_by_id.values()
            if set(row.keywords.split(", ")) <= set(vocabulary[i::3])
        )
        assert topic.comments == pytest.approx(size, rel=0.01)


def test_rare_feature_value_remains_predictive_in_large_dataset(spark):
    train_df = spark.range(1_000_000).selectExpr(
        "if(id < 400, 'rare', 'usual') AS x", "id < 400 OR id % 10 = 0 AS label"
    )
    model = NaiveBayes.fit(train_df, ["x"], "label", [False, True])
    assert (
        model.with_probability(make_df(spark, "x string", [("rare",)]), "chance", True)
        .first()
        .chance
        > 0.95
    )


def test_model_scores_match_with_broadcast_disabled(spark, data_dir, monkeypatch):
    expected = rows_of(queries.high_pay_model(spark, data_dir))
    monkeypatch.setattr(naive_bayes, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = queries.high_pay_model(spark, data_dir)
        assert rows_of(scored_df) == expected and "Broadcast" not in get_executed_plan(
            scored_df
        )


def test_rare_item_contributes_to_cluster_centroids(spark):
    # Only the rare item makes the last itemset closer to the second centroid than to the first.
    itemsets = [(["a"], 10**6), (["b"], 10**6), (["b", "rare"], 50), (["rare"], 1)]
    clustered_df = cluster_item_sets(
        make_df(spark, "items array<string>, total bigint", itemsets), 2
    )
    assert [segment for *_, segment in sorted(rows_of(clustered_df))] == [0, 1, 1, 1]
