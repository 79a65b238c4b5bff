from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_dicts,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import load_rows, sample_dir


def run_stages(spark, docs_df, work_dir) -> dict[str, list[dict]]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(work_dir)).write.parquet(str(work_dir / name))
        output_df = spark.read.parquet(str(work_dir / name))
        assert name == "bpe" or output_df.schema == make_documents_df(spark, []).schema
        results[name], docs_df = collect_dicts(output_df), with_conflicting_columns(
            output_df
        )
    return results


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rows = load_rows(sample_dir("sf0.001"), "documents")
    base_doc = max(
        (row for row in rows if row["lang"] == "en"),
        key=lambda row: len(set(tokenize_words(row["text"]))),
    )
    # Synthetic documents: a near-duplicate, a text without letters, and a text with an email address.
    texts = {
        900: base_doc["text"] + " the",
        901: "12 34 !!",
        902: "Write to the ann@mail.example.org and the rest.",
    }
    rows += [
        base_doc | {"doc_id": doc_id, "text": text, "source": "tiny"}
        for doc_id, text in texts.items()
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = run_stages(spark, make_documents_df(spark, rows), tmp_path)
    ids = {
        name: Counter(row["doc_id"] for row in result)
        for name, result in results.items()
    }

    assert {row["doc_id"] for row in rows} - set(ids["language_id"]) == {901}
    assert 900 not in ids["near_dedup"] and ids["pii"] == ids["near_dedup"]
    assert (
        len({row["text"] for row in results["near_dedup"]})
        == len(results["near_dedup"])
        > 0.85 * len(rows)
    )
    assert ids["mix_sources"][902] == 2 and not any(
        "ann@mail" in row["text"] for row in results["mix_sources"]
    )
    words_before, words_after = (
        sum(len(tokenize_words(row["text"])) for row in results[name])
        for name in ("pii", "mix_sources")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert ids["bpe"] == ids["mix_sources"] and all(
        row["n_tokens"] == len(row["token_ids"]) for row in results["bpe"]
    )
    pipeline_rows = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    assert Counter(row["ids_sha256"] for row in pipeline_rows) == Counter(
        row["ids_sha256"] for row in results["bpe"]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, stage):
    rows = [
        (doc_id, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for doc_id in (i, i, None)
    ]
    assert collect_dicts(
        stage(spark, with_conflicting_columns(make_documents_df(spark, rows)), "")
    )
    assert not collect_dicts(stage(spark, make_documents_df(spark, []), ""))
