from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from tallylake.llm import branches, contexts, frames, queries, successors, suffix_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_dicts,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import load_rows, sample_dir, settings

END_TOKEN = " "


def extract_context_token_pairs(
    text: str | None, depth: int
) -> list[tuple[tuple, str]]:
    tokens = [END_TOKEN, *tokenize_words(text), END_TOKEN]
    return [
        (tuple(tokens[max(i - depth, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model, backed by dictionaries."""

    def __init__(
        self,
        texts: list[str | None],
        depth: int,
        min_share: float,
        min_divergence: float,
    ) -> None:
        self.depth = depth
        self.after = defaultdict(Counter)
        for context, token in (
            pair for text in texts for pair in extract_context_token_pairs(text, depth)
        ):
            for start in range(len(context) + 1):
                self.after[context[start:]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        frequent = [
            context
            for context in self.after
            if context and self.totals[context] >= min_share * self.totals[()]
        ]
        informative = [
            context for context in frequent if self.gain(context) >= min_divergence
        ]
        self.retained = {
            context[start:] for context in informative for start in range(len(context))
        } | {()}

    def chance(self, context: tuple, token: str, leave_out: int = 0) -> float:
        counts = self.after[context]
        total = self.totals[context] - leave_out
        if not context:
            return (counts[token] - leave_out + 1) / (total + len(counts) + 1)
        backoff = self.chance(context[1:], token, leave_out)
        n_distinct = len(counts) - (counts[token] == leave_out == 1)
        discounted_count = max(counts[token] - leave_out - suffix_tree.DISCOUNT, 0)
        return (
            (discounted_count + suffix_tree.DISCOUNT * n_distinct * backoff) / total
            if total
            else backoff
        )

    def gain(self, context: tuple) -> float:
        counts = self.after[context].items()
        ratios = (
            (n, self.chance(context, token, 1) / self.chance(context[1:], token, 1))
            for token, n in counts
        )
        return sum(n * math.log(ratio) for n, ratio in ratios)

    def row(self, text: str | None) -> dict:
        pairs = extract_context_token_pairs(text, self.depth)
        states = [
            next(
                context[i:]
                for i in range(len(context) + 1)
                if context[i:] in self.retained
            )
            for context, _ in pairs
        ]
        return {
            "n_tokens": len(pairs),
            "n_known": sum(token in self.after[()] for _, token in pairs),
            "train_tokens": self.totals[()],
            "base_score": sum(math.log10(self.chance((), token)) for _, token in pairs),
            "score": sum(
                math.log10(self.chance(state, token))
                for state, (_, token) in zip(states, pairs)
            ),
        }


def generate_patterned_texts(count: int, seed: int) -> list[str]:
    """Generate texts where a third of the words are ``the`` and the word after ``x y`` depends on the one before."""
    rng = random.Random(seed)
    phrases = ["the"] * 8 + ["A x y one", "b x y two", *(f"w{i}" for i in range(6))]
    texts = (rng.choices(phrases, k=rng.randint(0, 30)) for _ in range(count))
    return [" ".join([*text, f"rare{rng.randrange(300)}"]) for text in texts]


def test_scores_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(contexts, "CHUNK_BYTES", 8_000)
    monkeypatch.setattr(successors, "BUCKET_TOKENS", 250)
    train_texts = [*generate_patterned_texts(400, 0), *EDGE_CASE_TEXTS[:-1]]
    test_texts = [*generate_patterned_texts(60, 1), *EDGE_CASE_TEXTS]
    model = suffix_tree.fit_suffix_tree(
        with_conflicting_columns(make_documents_df(spark, enumerate(train_texts))),
        4,
        0.002,
        5.0,
    )
    reference = ReferenceSuffixTree(train_texts, 4, 0, 5.0)
    assert ("a", "x", "y") in reference.retained and (
        "the",
        "the",
        "the",
    ) not in reference.retained
    n_branch_contexts = sum(row["n_contexts"] for row in collect_dicts(model.branches))
    assert (
        len(set(model.states)) + n_branch_contexts == len(reference.retained)
        and model.lanes.max() > 5
    )
    scored = collect_dicts(
        suffix_tree.score_texts(
            with_conflicting_columns(make_documents_df(spark, enumerate(test_texts))),
            model,
        )
    )
    assert sorted(row["doc_id"] for row in scored) == list(range(len(test_texts)))
    for row in scored:
        assert row == pytest.approx(
            {"doc_id": row["doc_id"]} | reference.row(test_texts[row["doc_id"]]),
            rel=1e-9,
        )


@pytest.mark.parametrize("share", [0.01, 1.0])
def test_learns_rare_passage_regardless_of_broadcast_threshold(spark, share):
    passage = " ".join(f"seldom{i}" for i in range(12))
    train_texts = [
        *generate_patterned_texts(200, 2),
        *[passage, "p m n o q", "r m n o s"] * 9,
        *["once more"] * 2,
    ]
    texts = [
        passage,
        "seldom3 seldom4 the",
        "p m n o q",
        "p m n o s",
        "once more",
        *generate_patterned_texts(20, 3),
    ]
    model = suffix_tree.fit_suffix_tree(
        make_documents_df(spark, enumerate(train_texts)), 5, share, 5.0
    )
    scored = {
        row["doc_id"]: row
        for row in collect_dicts(
            suffix_tree.score_texts(make_documents_df(spark, enumerate(texts)), model)
        )
    }
    assert scored[0]["score"] > scored[0]["base_score"] / 10
    reference = ReferenceSuffixTree(train_texts, 5, 0, 5.0)
    assert {("once",), ("p", "m", "n", "o")} <= reference.retained
    for doc_id, text in enumerate(texts):
        assert scored[doc_id] == pytest.approx(
            {"doc_id": doc_id} | reference.row(text), rel=1e-9
        )


def test_probabilities_sum_to_one_for_every_state():
    reference = ReferenceSuffixTree(generate_patterned_texts(200, 0), 3, 0.002, 5.0)
    for state in reference.retained:
        assert sum(
            reference.chance(state, token)
            for token in [*reference.after[()], "unknown"]
        ) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_sample_documents(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in load_rows(sample_dir("sf0.01"), "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    baseline = ReferenceSuffixTree(train_texts, 0, 1, 0)
    scored = collect_dicts(queries.language_model_scores(spark, sample_dir("sf0.01")))
    assert len(scored) == len(texts)
    for row in scored:
        expected = baseline.row(texts[row["doc_id"]]) | {
            "held_out": row["doc_id"] in held_out_ids,
            "score": row["score"],
        }
        assert row == pytest.approx({"doc_id": row["doc_id"]} | expected, rel=1e-9)
    novel_rows = [
        row
        for row in scored
        if row["held_out"] and row["n_known"] < 0.95 * row["n_tokens"]
    ]
    assert sum(row["score"] for row in novel_rows) > sum(
        row["base_score"] for row in novel_rows
    )


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, "c"), (None, None)]
    )
    empty_df = make_documents_df(spark, [])
    model = suffix_tree.fit_suffix_tree(empty_df)
    scored = Counter(
        tuple(row.values())
        for row in collect_dicts(suffix_tree.score_texts(docs_df, model))
    )
    assert scored == Counter(
        (*prefix, 0, 0, 0.0, 0.0)
        for prefix in [(1, 3), (1, 3), (1, 2), (None, 2), (None, 1)]
    )
    assert not collect_dicts(
        suffix_tree.score_texts(empty_df, suffix_tree.fit_suffix_tree(docs_df))
    )


def test_multiple_waves_preserve_scores_and_clean_up_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(branches, "SINGLE_WAVE_TOKENS", 1_500)
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    train_texts = [
        *generate_patterned_texts(200, 2),
        *["p m n o q", "r m n o s"] * 9,
        None,
    ]
    texts = ["p m n o q", "p m n o s", None, *generate_patterned_texts(20, 3)]
    files_before = list_shuffle_files()
    model = suffix_tree.fit_suffix_tree(
        make_documents_df(spark, enumerate(train_texts)), 5, 0.01, 5.0
    )
    scores_df = suffix_tree.score_texts(
        make_documents_df(spark, enumerate(texts)), model
    )
    # Shuffle cleanup is asynchronous, so files from the last step may still exist.
    assert (
        len({path.name.split("_")[1] for path in list_shuffle_files() - files_before})
        <= 4
    )
    scored = collect_dicts(scores_df)
    reference = ReferenceSuffixTree(train_texts, 5, 0, 5.0)
    assert model.layout.waves == 3 and len(scored) == len(texts)
    for row in scored:
        assert row == pytest.approx(
            {"doc_id": row["doc_id"]} | reference.row(texts[row["doc_id"]]), rel=1e-9
        )


def test_multiple_waves_do_not_add_input_scans(spark, monkeypatch):
    monkeypatch.setattr(branches, "SINGLE_WAVE_TOKENS", 1_500)
    docs_df = make_documents_df(spark, enumerate(generate_patterned_texts(200, 2)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    model = suffix_tree.fit_suffix_tree(instrumented_df, 5, 0.01, 5.0)
    assert (model.layout.waves, rows_read.value) == (3, 2 * 200)
    assert len(collect_dicts(suffix_tree.score_texts(instrumented_df, model))) == 200
    assert rows_read.value == 4 * 200


def test_scores_match_reference_with_saturated_sieve_and_single_empty_text(
    spark, monkeypatch
):
    monkeypatch.setattr(branches, "WAVE_SIEVE_BYTES", 1)
    train_texts = generate_patterned_texts(200, 2)
    model = suffix_tree.fit_suffix_tree(
        make_documents_df(spark, enumerate(train_texts)), 5, 0.01, 5.0
    )
    reference = ReferenceSuffixTree(train_texts, 5, 0, 5.0)
    assert model.layout.sieve_bytes == 1
    for texts in (generate_patterned_texts(20, 3), [""]):
        scored = collect_dicts(
            suffix_tree.score_texts(make_documents_df(spark, enumerate(texts)), model)
        )
        assert len(scored) == len(texts)
        for row in scored:
            assert row == pytest.approx(
                {"doc_id": row["doc_id"]} | reference.row(texts[row["doc_id"]]),
                rel=1e-9,
            )


def assert_edge_cases_match_reference(spark) -> suffix_tree.SuffixTreeModel:
    """Fit a model and check it against the reference on null or empty texts, null or duplicate ids and duplicate rows."""
    edge_case_rows = [
        (None, "p m n o q"),
        (None, None),
        (1, ""),
        (2, None),
        *[(3, "r m n o s")] * 9,
    ]
    train_rows = [*enumerate(generate_patterned_texts(200, 2)), *edge_case_rows]
    test_rows = [*enumerate(generate_patterned_texts(20, 3)), *edge_case_rows]
    model = suffix_tree.fit_suffix_tree(
        make_documents_df(spark, train_rows), 5, 0.01, 5.0
    )
    reference = ReferenceSuffixTree([text for _, text in train_rows], 5, 0, 5.0)

    def sort_scores(scores):
        filled_rows = (
            row | {"doc_id": -1} if row["doc_id"] is None else row for row in scores
        )
        return sorted(filled_rows, key=lambda row: (row["doc_id"], row["n_tokens"]))

    expected = sort_scores(
        {"doc_id": doc_id} | reference.row(text) for doc_id, text in test_rows
    )
    scored = sort_scores(
        collect_dicts(
            suffix_tree.score_texts(make_documents_df(spark, test_rows), model)
        )
    )
    assert scored == [pytest.approx(row, rel=1e-9) for row in expected]
    return model


def test_persisted_model_tables_are_not_reshuffled(spark, monkeypatch):
    monkeypatch.setattr(branches, "SINGLE_WAVE_TOKENS", 3_000)
    plans = []
    tables_before = spark.catalog.listTables()

    def capture_plan(*args, **kwargs):
        mapped_df = frames.map_sorted(*args, **kwargs)
        plans.append(mapped_df._jdf.queryExecution().executedPlan().toString())
        return mapped_df

    for module in (branches, suffix_tree):
        monkeypatch.setattr(module, "map_sorted", capture_plan)
    assert assert_edge_cases_match_reference(spark).layout.waves == 2
    union_plans = [plan for plan in plans if "Union" in plan]
    assert len(union_plans) == 2 * 3
    assert not any(re.search(r"Exchange .*\n\W*Union", plan) for plan in union_plans)
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(
    "setting",
    ["spark.sql.sources.bucketing.enabled", "spark.sql.unionOutputPartitioning"],
)
def test_scores_match_reference_without_bucketing_optimizations(spark, setting):
    with settings(spark, {setting: "false"}):
        assert_edge_cases_match_reference(spark)


@pytest.mark.parametrize("limit", [0, 30, 1_000])
def test_lexicon_encodes_repeated_words_up_to_limit_without_changing_scores(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(contexts, "LEXICON_WORDS", limit)
    text = " ".join(
        ["the"] * 2_000
        + [f"w{frequency}" for frequency in range(1, 50) for _ in range(frequency)]
    )
    _, corpus_stats = contexts.find_frequent_contexts(
        make_documents_df(spark, [(1, text)]).select("text"), 1, 0.5
    )
    repeated_words = ["the", *(f"w{frequency}" for frequency in range(49, 1, -1))]
    expected, _ = contexts.tokenize_texts(
        pa.array([" ".join(repeated_words[: max(limit, 1)])])
    )
    assert (corpus_stats.lexicon.words.tolist(), corpus_stats.lexicon.n_frequent) == (
        expected.tolist(),
        1,
    )
    assert_edge_cases_match_reference(spark)
