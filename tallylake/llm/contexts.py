"""Build a suffix tree of a corpus's frequent contexts, where a context is a sequence of tokens preceding a token."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    GOLDEN_RATIO_64,
    find_run_offsets,
    mix64,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
)
from tallylake.llm.keys import KeyIndex
from tallylake.llm.words import split_words
from tallylake.sources.storage import materialize, release_materialized

CHUNK_BYTES = 8 << 20
END_TOKEN = np.uint64(0)
ROOT_NODE = 0
# The lexicon is sent to every task, so it is capped at 2 MB of word hashes regardless of corpus size.
LEXICON_WORDS = 1 << 18

# Blocks of this size fit in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 18
# Sentinel depth for the rows that carry a chunk's word counts for the lexicon.
_LEXICON_DEPTH = -1


class ContextTree(NamedTuple):
    """A tree of contexts. Node 0 is the empty context; a node's parent is its context without the earliest token."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray


class Lexicon(NamedTuple):
    """The common ``words`` to dictionary-encode, always including the end token. The selection never affects counts.

    The first ``n_frequent`` entries are the tree's single-word contexts, in node order.
    """

    words: np.ndarray
    n_frequent: int


class TokenStats(NamedTuple):
    """The total token count, the frequent tokens with lower bounds on their counts, and the lexicon."""

    total: int
    frequent: np.ndarray
    counts: np.ndarray
    lexicon: Lexicon


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks large enough for tokens to repeat. An undersized batch merges into the previous one."""
    pending = next(batches := rebatch_by_text_bytes(batches, CHUNK_BYTES), None)
    for batch in batches:
        if batch.nbytes < CHUNK_BYTES // 2:
            pending = pa.concat_batches([pending, batch])
        else:
            yield pending
            pending = batch
    if pending is not None:
        yield pending


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens and the count per text. An end token is also the context of the next text's first token."""
    tokens, lengths = [], []
    for rows in slice_by_text_bytes(texts, _CACHE_BLOCK_BYTES):
        words = split_words(texts[rows])
        tokens.append(np.insert(words.hashes, words.offsets[1:], END_TOKEN))
        lengths.append(np.diff(words.offsets) + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def find_frequent_contexts(
    texts_df: DataFrame, max_depth: int, min_support: float
) -> tuple[ContextTree, TokenStats]:
    """Return a tree that includes every context whose relative frequency reaches ``min_support``, plus token stats.

    Each chunk emits counts for the contexts that reach half the threshold locally. The omitted counts sum to less
    than half the threshold overall, so a context that meets the full threshold is emitted with at least half of it.
    Each chunk also emits counts for its repeated words, and the most common of those form the lexicon.
    """

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            tokens, _ = tokenize_texts(batch["text"])
            positions = np.arange(len(tokens))
            hashes = np.zeros(len(tokens), np.uint64)
            yield pa.record_batch([[0], [0], [0], [0], [len(tokens)]], [*keys, "count"])
            words, counts = _count_frequent_hashes(tokens, 2)
            zeros = np.zeros_like(counts)
            columns = [
                np.full_like(counts, _LEXICON_DEPTH),
                zeros,
                zeros,
                words.view(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, [*keys, "count"])
            for depth in range(1, max_depth + 1):
                suffixes, hashes = hashes, _apply_blockwise(
                    longer, hashes, edge_tokens := tokens[positions - depth]
                )
                frequent, counts = _count_frequent_hashes(
                    hashes, math.ceil(min_support / 2 * len(tokens))
                )
                codes = _apply_blockwise(KeyIndex(frequent).find, hashes)
                sample_idx = np.empty(len(frequent) + 1, np.int64)
                sample_idx[codes] = np.arange(len(codes))
                columns = [
                    np.full(len(frequent), depth),
                    frequent,
                    suffixes[sample_idx[:-1]],
                    edge_tokens[sample_idx[:-1]],
                    counts,
                ]
                yield pa.record_batch(
                    [column.view(np.int64) for column in columns], [*keys, "count"]
                )
                active = np.flatnonzero((codes >= 0) & (edge_tokens != END_TOKEN))
                positions = positions[active]
                hashes = hashes[active]

    keys = ("depth", "context", "suffix", "latest")
    counts_df = texts_df.mapInArrow(
        count_per_chunk, ", ".join(f"{name} long" for name in (*keys, "count"))
    )
    counts_df = materialize(
        counts_df.groupBy(*keys).agg(F.sum("count").alias("count")), "context-reports"
    )
    total = counts_df.where(F.col("depth") == 0).agg(F.sum("count")).first()[0] or 0
    context_table = counts_df.where(
        (F.col("depth") > 0) & (F.col("count") >= min_support / 2 * total)
    ).toArrow()
    common_words = _most_frequent_words(
        counts_df.where(F.col("depth") == _LEXICON_DEPTH)
    )
    release_materialized(counts_df)
    context_table = context_table.sort_by(
        [("depth", "ascending"), ("count", "descending")]
    )
    depths, hashes, suffixes, edge_tokens, counts = (
        np.append(0, column.to_numpy()) for column in context_table.columns
    )
    tree = ContextTree(
        hashes.view(np.uint64), pd.Index(hashes).get_indexer(suffixes), depths
    )
    frequent = edge_tokens[depths == 1].view(np.uint64)
    lexicon = Lexicon(
        pd.unique(np.concatenate([frequent, common_words, [END_TOKEN]])), len(frequent)
    )
    return tree, TokenStats(total, frequent, counts[depths == 1], lexicon)


class ContextLocator:
    """Finds the tree node of the longest matching context before each given token position."""

    def __init__(self, tree: ContextTree) -> None:
        self._index = KeyIndex(tree.hashes)
        self._depth = tree.depths[-1]

    def __call__(self, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
        return _apply_blockwise(partial(self._nodes, tokens), places)

    def _nodes(self, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
        nodes = np.full(len(places), ROOT_NODE)
        active = np.arange(len(places))
        hashes = np.zeros(len(places), np.uint64)
        # No context in the tree extends past an end token, so the search needs no check for the start of a text.
        for depth in range(1, self._depth + 1):
            hashes = longer(hashes, tokens.take(places[active] - depth, mode="wrap"))
            node_ids = self._index.find(hashes)
            matched = np.flatnonzero(node_ids >= 0)
            active, hashes = active[matched], hashes[matched]
            nodes[active] = node_ids[matched]
        return nodes


def longer(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each sequence, identified by its hash or node id, by one token and return the new hashes."""
    return mix64((hashes.view(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64 + tokens)


def _most_frequent_words(reports: DataFrame) -> np.ndarray:
    """Return up to ``LEXICON_WORDS`` words, most frequent first. A histogram finds the cutoff without a full sort."""
    histogram = (
        reports.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() > LEXICON_WORDS
    ]
    words = (
        reports.where(F.col("count") > int(excluded_counts.max(initial=0)))
        .select("latest", "count")
        .toArrow()
    )
    return (
        words.sort_by([("count", "descending"), ("latest", "ascending")])["latest"]
        .to_numpy()
        .view(np.uint64)
    )


def _apply_blockwise(
    func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply an element-wise function in blocks that fit in the CPU cache."""
    blocks = (
        np.array_split(column, columns[0].nbytes // _CACHE_BLOCK_BYTES + 1)
        for column in columns
    )
    return np.concatenate([*map(func, *blocks)])


def _count_frequent_hashes(
    hashes: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that occur at least ``min_count`` times, and their counts."""
    sorted_hashes = np.sort(hashes)
    shifted = sorted_hashes[(shift := max(min_count - 1, 0)) :]
    matches = shifted[shifted == sorted_hashes[: len(shifted)]]
    run_offsets = find_run_offsets(matches)
    return matches[run_offsets[:-1]], np.diff(run_offsets) + shift
