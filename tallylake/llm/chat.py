"""Format conversations as token sequences with a loss mask over the assistant's turns.

Each conversation is rendered in full and tokenized once, with character offsets. The spans of the trained turns
and the token spans are both sorted, so they are intersected with binary search. The template's markers are special
tokens, so no token crosses a message boundary. Markers are also escaped inside message text, so a message cannot
inject a turn.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import AddedToken, Tokenizer

from tallylake.llm.arrays import slice_by_size, concat_ranges
from tallylake.llm.frames import (
    broadcast_if_small,
    limit_arrow_batch_size,
    map_sorted,
    with_prefix_sum,
)
from tallylake.llm.vocabulary import read_tokenizer
from tallylake.session import get_shuffle_partitions
from tallylake.sources.storage import materialize

TURN, TEXT, END = MARKERS = ("<turn>", "<text>", "</turn>")
TRAINED_ROLES = ("assistant",)
PART_CHARS = 2_000_000

_BATCH_CHARS = 500_000
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "token_starts": pa.list_(pa.int32()),
        "token_ends": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)
_LOSS_SPANS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "spans": pa.list_(pa.list_(pa.int32())),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
        "finished": pa.struct(_DIGEST_SCHEMA),
    }
)
_RENDERED_TURN = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    r"""Renders a turn as ``<turn>role<text>text</turn>``, doubling backslashes and escaping ``<turn>`` as ``<\turn>``.

    The tokenizer's own special tokens are escaped in the same way. The markers are assigned the next unused ids.
    """

    def __init__(
        self, tokenizer_source: str, trained_roles: Sequence[str] = TRAINED_ROLES
    ) -> None:
        overrides = dict.fromkeys(("truncation", "padding", "post_processor"))
        self.tokenizer = Tokenizer.from_str(
            json.dumps(json.loads(tokenizer_source) | overrides)
        )
        self.tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False) for marker in MARKERS]
        )
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        ]
        self._to_escape = re.compile("|".join([r"\\", *patterns]))
        self._trained_roles = set(trained_roles)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Render (role, text) pairs, returning the text and the (start, end) span of each trained role's message."""
        fragments, spans, offset = [], [], 0
        for role, text in turns:
            header = TURN + self._escape(role) + TEXT
            body = self._escape(text)
            if role in self._trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            fragments += [header, body, END]
            offset += len(header) + len(body) + len(END)
        return "".join(fragments), np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, turns: Iterable[tuple[str, str]]) -> dict:
        """Render and tokenize the turns, returning the text, token ids, token offsets and loss mask."""
        text, spans = self.render(turns)
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int32).reshape(-1, 2).T.copy()
        start_idx = ends.searchsorted(spans[:, 0], "right")
        stop_idx = starts.searchsorted(spans[:, 1], "left")
        mask = np.zeros(len(starts), bool)
        mask[concat_ranges(start_idx, stop_idx - start_idx)] = True
        ids = np.array(encoding.ids, np.int32)
        return {
            "formatted": text,
            "token_ids": ids,
            "token_starts": starts,
            "token_ends": ends,
            "loss_mask": mask,
        }

    def _escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation back into (role, text) pairs."""
    return [
        (_unescape(role), _unescape(text))
        for role, text in _RENDERED_TURN.findall(formatted)
    ]


def find_loss_spans(
    starts: np.ndarray, ends: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the (start, end) character span of each run of tokens selected by the loss mask."""
    start_idx, stop_idx = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    return np.column_stack([starts[start_idx], ends[stop_idx - 1]])


def format_conversations(
    turns_df: DataFrame,
    tokenizer_file: str,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render and tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    Returns ``conv_id``, ``part``, ``is_whole``, ``formatted``, ``token_ids``, ``token_starts`` and ``token_ends``
    (in code points) and ``loss_mask``. A conversation far longer than any context window is split at turn boundaries
    into parts of about ``part_chars`` characters. Concatenating them in ``part`` order restores the conversation.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by role and text.
    Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form a single conversation.
    """
    source = read_tokenizer(tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = None
        for batch in batches:
            template = template or ChatTemplate(source, trained_roles)
            for row_slice in slice_by_size(batch["chars"].to_numpy(), _BATCH_CHARS):
                rows = batch[row_slice].to_pylist()
                encoded = [
                    row | template.encode(map(itemgetter("role", "text"), row["turns"]))
                    for row in rows
                ]
                yield pa.RecordBatch.from_pylist(encoded, _FORMATTED_SCHEMA)

    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    keyed_df = limit_arrow_batch_size(turns_df).select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "turn"
        ),
        (F.length(role) + F.length(text) + len("".join(MARKERS))).alias("chars"),
    )
    group_key = F.struct("key.conv_id", "part", "is_whole")
    parts_df = _with_parts(keyed_df, part_chars).withColumn("place", group_key)
    grouped = parts_df.repartition(
        get_shuffle_partitions(turns_df.sparkSession), "place"
    ).groupBy("place")
    conversations_df = grouped.agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.sum("chars").alias("chars"),
    )
    return conversations_df.select("place.*", "turns", "chars").mapInArrow(
        encode_batches, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests from the output of ``format_conversations`` to verify that it preserves the conversations.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars`` and ``loss_sha256`` (of the text selected by the loss mask), ``formatted_chars``, ``n_tokens`` and
    ``loss_tokens``. Hashing is sequential, so all parts of a conversation are streamed through a single task.
    """

    def prepare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(_prepare_digest_row, batch.to_struct_array())),
                _LOSS_SPANS_SCHEMA,
            )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _compute_digest(group) | {"conv_id": conv_id}
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, 1_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)

    parts_df = formatted_df.drop("token_ids").mapInArrow(
        prepare_parts, from_arrow_schema(_LOSS_SPANS_SCHEMA)
    )
    return map_sorted(
        parts_df,
        ["conv_id"],
        compute_digests,
        from_arrow_schema(_DIGEST_SCHEMA),
        ["part"],
    )


def _prepare_digest_row(row: pa.StructScalar) -> dict:
    """Reduce a row to its shuffle payload: an unsplit conversation's final digests, or a part's text and spans."""
    arrays = [
        row[name].values.to_numpy(zero_copy_only=False)
        for name in ("token_starts", "token_ends", "loss_mask")
    ]
    part = {
        "formatted": row["formatted"].as_py(),
        "spans": find_loss_spans(*arrays).tolist(),
    }
    part |= {"n_tokens": len(arrays[-1]), "loss_tokens": int(arrays[-1].sum())}
    part_key = {name: row[name].as_py() for name in ("conv_id", "part")}
    return part_key | (
        {"finished": _compute_digest([part])} if row["is_whole"].as_py() else part
    )


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for part in parts:
        if precomputed := part.get("finished"):
            return precomputed
        formatted, spans = part["formatted"], part["spans"]
        turns = parse_turns(formatted)
        loss_text = "".join(_unescape(formatted[start:end]) for start, end in spans)
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        counts.update(
            n_turns=len(turns),
            loss_chars=len(loss_text),
            formatted_chars=len(formatted),
        )
        counts.update(n_tokens=part["n_tokens"], loss_tokens=part["loss_tokens"])
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _with_parts(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Add each turn's ``part``. Only oversized conversations need sorting, and that sort is distributed."""
    sizes_df = turns_df.groupBy("key").agg(F.sum("chars").alias("chars"))
    oversized_df = broadcast_if_small(
        materialize(
            sizes_df.where(F.col("chars") > part_chars).drop("chars"),
            "long-conversations",
        )
    )
    unsplit_columns = {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    if oversized_df.isEmpty():
        return turns_df.withColumns(unsplit_columns)
    split_df = with_prefix_sum(
        turns_df.join(oversized_df, "key", "semi"), "chars", ["key"], ["turn"]
    )
    split_df = split_df.withColumns(
        {"part": F.floor(F.col("start") / part_chars), "is_whole": F.lit(False)}
    ).drop("start")
    return split_df.unionByName(
        turns_df.join(oversized_df, "key", "anti").withColumns(unsplit_columns)
    )


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)
