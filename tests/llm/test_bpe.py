from __future__ import annotations

import hashlib
import json
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallylake.llm import bpe, queries
from tallylake.llm.merge_trie import MergeTrie
from tallylake.llm.vocabulary import read_tokenizer, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df, load_rows, rows_of, sample_dir

TOKENIZERS = [queries.WORD_TOKENIZER, queries.CHAT_TOKENIZER]
# Edge-case fragments used to generate synthetic texts.
FRAGMENTS = [
    *"aaabethAÉÿ!.,0  \n  \x1c\x85éİΣ😀中-",
    "é",
    "'s",
    "'S",
    "ha",
    "==",
    "<|endoftext|>",
    "<|",
]


def generate_texts(count: int) -> list[str]:
    rng = random.Random(0)
    alphabets = (rng.sample(FRAGMENTS, rng.randint(1, 7)) for _ in range(count))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, 50))) for alphabet in alphabets
    ]


def apply_merges(word: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    for left, right, merged_id in merges:
        merged = []
        for token in word:
            merged[-1:] = (
                [merged_id]
                if merged[-1:] == [left] and token == right
                else [*merged[-1:], token]
            )
        word = merged
    return word


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_sequential_merges(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 25:
        pairs.setdefault(
            tuple(int(rng.random() ** 2 * (2 + len(pairs))) for _ in range(2)),
            2 + len(pairs),
        )
    merges = [(*pair, merged_id) for pair, merged_id in pairs.items()]
    words = [rng.choices([0, 1], k=rng.randint(0, 25)) for _ in range(400)]
    assert MergeTrie(merges).encode(words) == [
        apply_merges(word, merges) for word in words
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_texts_match_reference_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 200_000)
    tokenizer_json = read_tokenizer(tokenizer_path(name))
    texts = generate_texts(10_000)
    encoder = bpe.TextEncoder(tokenizer_json)
    column = pa.array(texts)
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = [
        ids
        for i in range(0, len(texts), 500)
        for ids in encoder.encode(column[i : i + 500]).to_pylist()
    ]
    assert actual == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_reference_tokenizer_on_edge_case_rows(spark, name):
    path = tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *generate_texts(300)]
    reference = Tokenizer.from_file(path)
    rows = collect_dicts(
        bpe.decode(
            bpe.encode(
                with_conflicting_columns(
                    make_documents_df(spark, [(None, text) for text in texts])
                ),
                path,
            ),
            path,
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["token_ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference.decode(
            row["token_ids"], skip_special_tokens=False
        )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    path = tokenizer_path(queries.CHAT_TOKENIZER)
    ids_df = make_df(
        spark,
        "at int, token_ids array<int>",
        [(0, None), (1, [64, None, -1, 10**6, 65]), (2, [127])],
    )
    assert rows_of(bpe.decode(ids_df, path).drop("token_ids")) == [
        (0, ""),
        (1, "ab"),
        (2, "�"),
    ]


def test_sample_digests_match_reference_tokenizer(spark):
    reference = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc in load_rows(sample_dir("sf0.001"), "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        rows_of(queries.token_digests(spark, sample_dir("sf0.001")))
    ) == sorted(expected)


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(read_tokenizer(tokenizer_path(queries.WORD_TOKENIZER)))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(make_documents_df(spark, []), str(tmp_path / "random.json"))
