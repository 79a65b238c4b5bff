from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tallylake.llm import queries, setsketch
from tallylake.llm.arrays import lengths_to_offsets
from tallylake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    find_connected_components,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import load_rows, rows_of, sample_dir


def deduplicate_brute_force(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    words_by_doc = {doc_id: tokenize_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for doc_id, words in words_by_doc.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    )


def build_sketches(sets: list[np.ndarray]) -> np.ndarray:
    return setsketch.sketch_sets(
        np.concatenate(sets), lengths_to_offsets([len(elements) for elements in sets])
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 5_000, np.uint64)
    left, right, union, empty = build_sketches(
        [elements[:3], elements[2:], elements, elements[:0]]
    )
    assert (setsketch.merge(left, right) == union).all()
    assert (build_sketches([elements[:3]]) == left).all()
    assert not empty.any()


@pytest.mark.parametrize(
    ("common", "left", "right"), [(80, 10, 10), (80, 20, 0), (30, 50, 20), (4, 1, 0)]
)
def test_jaccard_estimate_is_unbiased_and_prefilter_has_no_false_negatives(
    common, left, right
):
    unions = np.random.default_rng(1).integers(
        0, 2**64, (2_000, left + common + right), np.uint64
    )
    similarity = common / unions.shape[1]
    ones = np.ones(len(unions))
    sketches = build_sketches(list(unions[:, : left + common])), build_sketches(
        list(unions[:, left:])
    )
    comparison = setsketch.SketchComparison(
        *sketches, ones * (left + common), ones * (common + right)
    )
    assert comparison.estimate().mean() == pytest.approx(similarity, abs=0.005)
    assert (
        comparison.estimate().std()
        <= 1.02 * (sketches[0] == sketches[1]).mean(axis=1).std()
    )
    assert comparison.may_reach(similarity).all()
    assert comparison.may_reach(min(similarity + 0.4, 0.99)).mean() < 0.01


def test_sample_groups_match_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in load_rows(data_dir, "documents")}
    assert sorted(
        rows_of(queries.near_duplicate_groups(spark, data_dir))
    ) == deduplicate_brute_force(texts, 85)


def test_finds_all_duplicates_among_many_variants_near_threshold(spark):
    rng, texts = random.Random(2), []
    base = random_words(rng, 200)
    chain = random_words(rng, 400)
    shared_prefix = random_words(rng, 80)
    for _ in range(150):
        changed_positions = rng.sample(range(len(base)), rng.randint(2, 4))
        texts.append(
            [
                f"new{len(texts)}" if i in changed_positions else word
                for i, word in enumerate(base)
            ]
        )
    texts += [chain[start : start + 100] for start in range(0, 300, 7)]
    texts += [shared_prefix + random_words(rng, rng.randint(5, 40)) for _ in range(100)]
    for length in (88, 89):
        words = random_words(rng, 104)
        texts += [words, words[:length]]
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts), start=-50))
    groups_df = find_near_duplicates(
        make_documents_df(spark, texts.items()), 85, block_sketches=16
    )
    assert sorted(rows_of(groups_df.drop("n_rows"))) == deduplicate_brute_force(
        texts, 85
    )


def test_edge_case_texts_match_brute_force(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "a b",
                "A\tB ",
                "b a",
                "a b c d e",
                "a b c d",
                "É",
                "é",
            ]
        )
    )
    groups_df = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts.items()))
    )
    assert sorted(rows_of(groups_df.drop("n_rows"))) == deduplicate_brute_force(
        texts, 80
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, "same"),
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (5, None),
        (6, None),
        (7, "a"),
        (7, "a b c d e f"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df.select("doc_id", "text")) == [
        (1, "same"),
        (5, None),
        (6, None),
        rows[-1],
        (None, "same"),
    ]
