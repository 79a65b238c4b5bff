"""Next-token counts for each context, stored as a table that grows with the corpus.

Counts are bucketed by token, so a single bucket is enough to compute a token's probability in any context.
Tokens are shuffled in compressed packets, and a bucket with a very frequent token is salted to reduce skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    sum_runs,
    stable_argsort,
)
from tallylake.llm.contexts import ContextTree, Lexicon, TokenStats
from tallylake.llm.frames import map_sorted
from tallylake.llm.keys import split_by_offsets, sort_hashes
from tallylake.llm.packets import pack, unpack_arrays
from tallylake.llm.token_chunks import read_chunks
from tallylake.sources.storage import materialize

BUCKET_TOKENS = 4_000_000
MIN_BUCKETS = 32
EMPTY_PAIRS_PACKET = pack([], [], [], [], [])


def plan_salt_counts(token_stats: TokenStats) -> np.ndarray:
    """Return the number of salts per bucket that gives every salted bucket roughly the same number of tokens."""
    buckets = max(MIN_BUCKETS, math.ceil(token_stats.total / BUCKET_TOKENS))
    return np.maximum(
        np.rint(
            estimate_bucket_sizes(token_stats, buckets)
            * buckets
            / max(token_stats.total, 1)
        ),
        1,
    ).astype(np.int64)


def estimate_bucket_sizes(token_stats: TokenStats, buckets: int) -> np.ndarray:
    """Estimate the number of tokens in each bucket, given the number of buckets."""
    frequent_counts = np.bincount(
        assign_buckets(token_stats.frequent, buckets), token_stats.counts, buckets
    )
    return frequent_counts + (token_stats.total - frequent_counts.sum()) / buckets


def assign_buckets(tokens: np.ndarray, buckets: int) -> np.ndarray:
    scaled = (tokens >> np.uint64(33)).view(np.int64)
    scaled *= buckets
    scaled >>= 31
    return scaled


def assign_salted_buckets(
    tokens: np.ndarray, salt_seeds: np.ndarray, salt_counts: np.ndarray
) -> np.ndarray:
    """Return each token's cell (global salted bucket id). Salts derive from the data, so retries are deterministic."""
    buckets = assign_buckets(tokens, len(salt_counts))
    cells = lengths_to_offsets(salt_counts)[buckets]
    salted_idx = np.flatnonzero((salt_counts > 1)[buckets])
    cells[salted_idx] += salt_seeds[salted_idx] % salt_counts[buckets[salted_idx]]
    return cells


def pack_by_salted_bucket(
    tokens: np.ndarray,
    run_lengths: np.ndarray,
    columns: list[np.ndarray],
    draw: int,
    salt_counts: np.ndarray,
) -> Iterator[tuple[int, bytes]]:
    """Pack sorted tokens and their column runs into one ``(cell, packet)`` per bucket. ``draw`` selects the salt."""
    offsets = find_run_offsets(
        cells := assign_salted_buckets(tokens, np.full(len(tokens), draw), salt_counts)
    )
    column_slices = (
        split_by_offsets(column, lengths_to_offsets(run_lengths)[offsets])
        for column in columns
    )
    return zip(
        cells[offsets[:-1]].tolist(),
        map(
            pack,
            split_by_offsets(tokens, offsets),
            split_by_offsets(run_lengths, offsets),
            *column_slices,
        ),
    )


def count_successors(
    chunks_df: DataFrame,
    lexicon: Lexicon,
    contexts: ContextTree,
    salt_counts: np.ndarray,
) -> DataFrame:
    """Count each stored token under its longest context, aggregating first by salted bucket and then by bucket."""
    contexts_bc = chunks_df.sparkSession.sparkContext.broadcast(tuple(contexts))
    n_nodes = len(contexts.hashes)
    cell_offsets = lengths_to_offsets(salt_counts)

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches, lexicon):
            order, words = sort_hashes(chunk.words)
            root_keys = np.empty_like(order)
            root_keys[order] = np.arange(len(order)) * n_nodes
            key_offsets = find_run_offsets(
                keys := np.sort(root_keys.take(chunk.codes) + chunk.nodes)
            )
            token_offsets = find_run_offsets(
                token_ids := (keys := keys[key_offsets[:-1]]) // n_nodes
            )
            tokens = words[token_ids[token_offsets[:-1]]]
            columns = [keys - token_ids * n_nodes, np.diff(key_offsets)]
            for cell, packet in pack_by_salted_bucket(
                tokens, np.diff(token_offsets), columns, chunk.owners.sum(), salt_counts
            ):
                yield pa.record_batch({"key": [cell], "packet": [packet]})

    def merge_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        partials, n_buffered, current_key = [], 0, None
        for batch in batches:
            for key, packet in zip(batch["key"].to_pylist(), batch["packet"]):
                if partials and key != current_key:
                    yield current_key, _merge_counts(partials, n_nodes)
                    partials, n_buffered = [], 0
                current_key = key
                partials.append(_unpack_counts(packet.as_py()))
                n_buffered += len(partials[-1][0])
                if n_buffered > BUCKET_TOKENS // 2:
                    partials = [_merge_counts(partials, n_nodes)]
                    n_buffered = 0
        if partials:
            yield current_key, _merge_counts(partials, n_nodes)

    def merge_salted_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell, merged_counts in merge_by_key(batches):
            packet = _pack_counts(*merged_counts)
            yield pa.record_batch(
                {
                    "key": [cell_offsets.searchsorted(cell, "right") - 1],
                    "packet": [packet],
                }
            )

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, merged_counts in merge_by_key(batches):
            packet = _pack_pairs(*merged_counts, ContextTree(*contexts_bc.value))
            start, stop = cell_offsets[bucket : bucket + 2]
            yield pa.record_batch(
                {"first_cell": [start], "last_cell": [stop - 1], "packet": [packet]}
            )

    packets_df = chunks_df.mapInArrow(count_per_chunk, "key long, packet binary")
    salted_counts_df = map_sorted(
        packets_df, ["key"], merge_salted_bucket, "key long, packet binary"
    )
    bucket_counts_df = map_sorted(
        salted_counts_df,
        ["key"],
        merge_bucket,
        "first_cell long, last_cell long, packet binary",
    )
    return materialize(bucket_counts_df, "successor-counts")


def replicate_per_salt(counts_df: DataFrame) -> DataFrame:
    """Replicate each bucket's ``packet`` of counts to one row per salted bucket (``cell``)."""
    return counts_df.select(
        F.explode(F.sequence("first_cell", "last_cell")).alias("cell"), "packet"
    )


class TokenContextCounts(NamedTuple):
    """A bucket's sorted tokens, each with a sorted run of the context nodes it follows, starting at the root.

    Each (token, node) pair has a count. ``distances`` holds its offset from the (token, parent node) pair before it.
    """

    vocabulary: np.ndarray
    runs: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray
    distances: np.ndarray

    def levels(self, contexts: ContextTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of the pairs and of their parent pairs for each context length, starting at one."""
        depths = contexts.depths[self.nodes]
        for depth in range(1, contexts.depths[-1] + 1):
            pair_idx = np.flatnonzero(depths == depth)
            yield pair_idx, pair_idx - self.distances[pair_idx]


def _pack_pairs(
    tokens: np.ndarray, nodes: np.ndarray, counts: np.ndarray, contexts: ContextTree
) -> bytes:
    """Serialize a bucket's ``TokenContextCounts``, rolling each count up to all suffixes of its context."""
    n_nodes = len(contexts.hashes)
    offsets = find_run_offsets(tokens)
    vocabulary, token_ids = np.unique(tokens[offsets[:-1]], return_inverse=True)
    keys = np.repeat(token_ids * n_nodes, np.diff(offsets)) + nodes
    depths = contexts.depths[nodes]
    parent_deltas = contexts.parents - np.arange(n_nodes)
    levels = []
    parent_keys = keys[:0]
    level_counts = counts[:0]
    for depth in range(contexts.depths[-1], -1, -1):
        level_idx = np.flatnonzero(depths == depth)
        level_keys = np.concatenate([parent_keys, keys[level_idx]])
        level_counts = np.concatenate([level_counts, counts[level_idx]])
        order = stable_argsort(level_keys)
        offsets = find_run_offsets(level_keys := level_keys[order])
        level_keys = level_keys[offsets[:-1]]
        level_counts = sum_runs(level_counts[order], offsets)
        parent_keys = level_keys + parent_deltas[level_keys % n_nodes]
        levels.append((level_keys, level_counts))
    keys, counts = map(np.concatenate, zip(*levels))
    order = stable_argsort(keys)
    token_ids, nodes = np.divmod(keys := keys[order], n_nodes)
    distances = np.arange(len(keys)) - keys.searchsorted(keys + parent_deltas[nodes])
    return pack(vocabulary, np.bincount(token_ids), nodes, counts[order], distances)


def _pack_counts(tokens: np.ndarray, nodes: np.ndarray, counts: np.ndarray) -> bytes:
    offsets = find_run_offsets(tokens)
    return pack(tokens[offsets[:-1]], np.diff(offsets), nodes, counts)


def _unpack_counts(packet: bytes) -> tuple[np.ndarray, ...]:
    vocabulary, run_lengths, nodes, counts = unpack_arrays(packet)
    return np.repeat(vocabulary.view(np.uint64), run_lengths), nodes, counts


def _merge_counts(
    partials: Iterable[tuple[np.ndarray, ...]], size: int
) -> tuple[np.ndarray, ...]:
    """Sum partial counts by (token, node). Each token's entries are contiguous in the result."""
    tokens, nodes, counts = map(np.concatenate, zip(*partials))
    keys = pd.factorize(tokens)[0] * size + nodes
    order = stable_argsort(keys)
    offsets = find_run_offsets(keys[order])
    first_idx = order[offsets[:-1]]
    return tokens[first_idx], nodes[first_idx], sum_runs(counts[order], offsets)
