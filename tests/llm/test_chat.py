"""Tests for chat formatting. All turns are synthetic; some deliberately imitate special tokens."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import compress
from operator import itemgetter

from tallylake.llm import chat, queries
from tallylake.llm.vocabulary import read_tokenizer, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_dicts, with_conflicting_columns
from tests.support import make_df, load_rows, sample_dir

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *chat.MARKERS,
    "<|endoftext|>",
    "\\",
    "<",
    "<\\turn>",
    "turn>",
    " ",
    "\n",
    "ok",
    "😀",
    "é",
]


def compute_expected_digests(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), turns_digest, len(loss_text), loss_digest)
    return digests


def collect_digests(digests_df) -> dict:
    rows = collect_dicts(digests_df)
    assert len({row["conv_id"] for row in rows}) == len(rows)
    return {
        row["conv_id"]: itemgetter(
            "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
        )(row)
        for row in rows
    }


def test_template_prevents_turn_injection_and_limits_loss_mask_to_replies():
    template = chat.ChatTemplate(read_tokenizer(tokenizer_path(queries.CHAT_TOKENIZER)))
    rng = random.Random(0)
    special_ids = set(template.tokenizer.get_added_tokens_decoder())
    for _ in range(500):
        roles = rng.choices(["user", "assistant", "<text>", ""], k=rng.randint(1, 5))
        turns = [
            (role, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))))
            for role in roles
        ]
        encoded = template.encode(turns)
        assert chat.parse_turns(encoded["formatted"]) == turns
        assert sum(token in special_ids for token in encoded["token_ids"]) == 3 * len(
            turns
        )
        loss_text = template.tokenizer.decode(
            list(compress(encoded["token_ids"], encoded["loss_mask"])), False
        )
        replies = "".join(text for role, text in turns if role == "assistant")
        assert chat.parse_turns(chat.TURN + chat.TEXT + loss_text + chat.END) == [
            ("", replies)
        ]


def test_sample_conversations_round_trip(spark):
    rows = [
        tuple(row.values()) for row in load_rows(sample_dir("sf0.01"), "conversations")
    ]
    assert collect_digests(
        queries.chat_digests(make_df(spark, TURNS_SCHEMA, rows))
    ) == compute_expected_digests(rows)


def test_edge_case_rows_round_trip(spark):
    rows = [(1, -i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        *[(2, 5, "user", "a")] * 2,
        (2, 6, None, None),
    ]
    rows += [(None, 0, "assistant", "stray"), (None, None, None, None)]
    assert collect_digests(
        queries.chat_digests(
            with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
        )
    ) == compute_expected_digests(rows)
    assert not collect_dicts(queries.chat_digests(make_df(spark, TURNS_SCHEMA, [])))


def test_chunked_encoding_of_large_conversation_matches_unchunked(spark):
    rows = [
        (1, i, ("user", "assistant")[i % 2], f"turn {i} é") for i in range(-100, 900)
    ]
    rows += [(1, None, "assistant", f"tied {i % 7}") for i in range(500)] + [
        (2, 0, "user", "hi")
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).repartition(3)
    path = tokenizer_path(queries.CHAT_TOKENIZER)
    chunked_df = chat.format_conversations(turns_df, path, part_chars=3_000)
    parts = sorted(
        collect_dicts(chunked_df.filter("conv_id = 1")), key=lambda row: row["part"]
    )
    (unchunked,) = collect_dicts(
        chat.format_conversations(turns_df, path).filter("conv_id = 1")
    )
    assert len(parts) > 10 and max(len(part["formatted"]) for part in parts) < 3_100
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unchunked[column]
    assert collect_digests(
        chat.compute_conversation_digests(chunked_df)
    ) == compute_expected_digests(rows)
