"""Contexts beyond a suffix tree's trunk of frequent contexts, stored as a table that grows with the corpus.

A branch consists of a non-trunk context that extends a trunk node by one word, plus all contexts that have it as a
suffix. Branches are hash-partitioned into buckets. Each precedes a smaller fraction of the tokens than the trunk's
frequency threshold, so frequent words or passages cannot skew a bucket.

Each token is shuffled to its branch with its preceding words, which amounts to several times the corpus size. Buckets
are therefore processed in waves, with only one wave on disk at a time. The preceding word determines a token's wave.
For scoring, only the words that pass a Bloom filter of the retained contexts are shuffled with the token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    find_run_offsets,
    iter_sorted_groups,
    stable_argsort,
)
from tallylake.llm.contexts import ContextTree, Lexicon, TokenStats, longer
from tallylake.llm.frames import map_sorted
from tallylake.llm.keys import (
    KeyIndex,
    split_by_offsets,
    argsort_small_keys,
    sort_hashes,
)
from tallylake.llm.packets import pack, unpack_arrays
from tallylake.llm.successors import (
    MIN_BUCKETS,
    estimate_bucket_sizes,
    assign_buckets,
    pack_by_salted_bucket,
)
from tallylake.llm.token_chunks import (
    Chunk,
    packets_by_key,
    read_chunks,
    store_partitioned_packets,
)
from tallylake.session import get_shuffle_partitions

BUCKET_EVENTS = 1_000_000
SINGLE_WAVE_TOKENS = 16_000_000
MAX_WAVES = 8
BUCKET_BLOOM_FILTER_BYTES = 64 << 10
WAVE_SIEVE_BYTES = 16 << 20

_HASH_SLOTS = 1024


class BucketLayout(NamedTuple):
    """Branch partitioning settings: maximum context length, number of waves and buckets per wave.

    ``slots`` maps each word hash range to its wave. ``lexicon`` holds the common words, which are dictionary-encoded.
    ``sieve_bytes`` is the Bloom filter size per bucket, reduced if a wave's filters would be too large to broadcast.
    All shuffles and stored tables of a wave use the same ``partitions``, so stored tables are read without a shuffle.
    """

    max_depth: int
    waves: int
    buckets: int
    slots: np.ndarray
    lexicon: Lexicon
    sieve_bytes: int
    partitions: int

    def first_bucket(self, wave: int) -> int:
        """Return the wave's first bucket id. Bucket ids are always negative, unlike the trunk's cell ids."""
        return -(wave + 1) * self.buckets


class TokenPositions(NamedTuple):
    """Token positions in a chunk, each with its trunk node, number of extra context words and target bucket."""

    places: np.ndarray
    nodes: np.ndarray
    spans: np.ndarray
    buckets: np.ndarray


class TokenEvents(NamedTuple):
    """Token occurrences with their trunk nodes.

    From each start offset, ``words`` holds the token, then the ``spans`` words before its trunk context, nearest first.
    """

    nodes: np.ndarray
    spans: np.ndarray
    starts: np.ndarray
    words: np.ndarray


class ContextLevel(NamedTuple):
    """Contexts at the same depth beyond the trunk, each with a run of ``kinds`` pairs, one per distinct next token.

    Each (context, token) pair has a count, and ``suffixes`` indexes the same token's pair in the parent level.
    """

    contexts: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray


class CandidateContexts(NamedTuple):
    """A bucket's context levels. The first extends the trunk nodes in ``stems`` and the trunk pairs for ``tokens``."""

    tokens: np.ndarray
    stems: np.ndarray
    levels: list[ContextLevel]


def plan_layout(
    spark: SparkSession, max_depth: int, census: TokenStats
) -> BucketLayout:
    """Plan waves balanced by token count. Doubling the corpus adds only one, as smaller packets pack less efficiently.

    Each wave uses only its share of the session's shuffle partitions, provided that keeps all cores busy.
    """
    n_waves = min(
        1 + math.ceil(math.log2(max(census.total / SINGLE_WAVE_TOKENS, 1))), MAX_WAVES
    )
    n_buckets = math.ceil(max(MIN_BUCKETS, census.total / BUCKET_EVENTS) / n_waves)
    load = estimate_bucket_sizes(census, _HASH_SLOTS)
    slots = np.minimum(
        (load.cumsum() - load / 2) * n_waves / max(census.total, 1), n_waves - 1
    ).astype(np.int8)
    filter_bytes = max(min(BUCKET_BLOOM_FILTER_BYTES, WAVE_SIEVE_BYTES // n_buckets), 1)
    shuffle_partitions = get_shuffle_partitions(spark)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(
        shuffle_partitions, max(shuffle_partitions // n_waves, 2 * n_cores)
    )
    return BucketLayout(
        max_depth, n_waves, n_buckets, slots, census.lexicon, filter_bytes, n_partitions
    )


def find_token_positions(
    chunk: Chunk,
    depths: np.ndarray,
    layout: BucketLayout,
    wave: int,
    filters: np.ndarray | None = None,
) -> TokenPositions:
    """Find the wave's tokens whose context extends beyond the trunk, trimming spans with Bloom ``filters`` if given."""
    in_wave = (layout.slots == wave)[assign_buckets(chunk.words, _HASH_SLOTS)]
    positions = np.flatnonzero(np.roll(in_wave.take(chunk.codes), 1))
    offsets = lengths_to_offsets(chunk.lengths)
    nodes = chunk.nodes[positions].astype(np.int64)
    n_preceding = (
        positions
        + 1
        - np.repeat(offsets[:-1], np.diff(positions.searchsorted(offsets)))
    )
    spans, branch_pos = (
        np.minimum(n_preceding, layout.max_depth) - (depths := depths[nodes]),
        positions - depths - 1,
    )
    hashes = longer(nodes, chunk.words.take(chunk.codes.take(branch_pos, mode="wrap")))
    buckets = assign_buckets(hashes << np.uint64(33), layout.buckets)
    if filters is not None:
        active = np.flatnonzero(spans > 0)
        max_spans = spans
        spans = np.zeros_like(spans)
        hashes, size = hashes[active], layout.sieve_bytes
        for step in range(1, layout.max_depth + 1):
            bits = assign_buckets(hashes, 8 * size)
            hits = (
                filters.take(buckets[active] * size + (bits >> 3))
                >> (bits.astype(np.uint8) & 7)
                & 1
            ).view(bool)
            spans[active] = step - 1 + hits
            active = active[
                keep_idx := np.flatnonzero(hits & (max_spans[active] > step))
            ]
            hashes = longer(
                hashes[keep_idx],
                chunk.words.take(chunk.codes[branch_pos[active] - step]),
            )
    active = np.flatnonzero(spans > 0)
    nodes, spans = (
        chunk.nodes[positions := positions[active]],
        spans.astype(np.min_scalar_type(layout.max_depth))[active],
    )
    return TokenPositions(positions, nodes, spans, buckets[active])


def encode(
    chunk: Chunk,
    selected: TokenPositions,
    depths: np.ndarray,
    layout: BucketLayout,
    owned: bool = False,
) -> Iterator[tuple]:
    """Yield each bucket with its arrays for ``decode``. The first code past the lexicon marks a word stored separately.

    If ``owned`` is set, two extra arrays hold the owner and length of each text's run of events.
    """
    order = argsort_small_keys(selected.buckets)
    buckets = np.flatnonzero(sizes := np.bincount(selected.buckets))
    positions = selected.places[order]
    nodes = selected.nodes[order]
    spans = selected.spans[order]
    offsets = lengths_to_offsets(sizes[buckets])
    starts = lengths_to_offsets(widths := spans.astype(np.int64) + 1)
    source_idx = np.repeat(positions - depths.take(nodes) + starts[:-1], widths)
    source_idx -= np.arange(len(source_idx))
    source_idx[starts[:-1]] = positions
    codes = chunk.codes[source_idx]
    escape_code = np.uint32(len(layout.lexicon.words))
    bounds = starts[offsets]
    rare_idx = np.flatnonzero(codes >= escape_code)
    columns = [split_by_offsets(nodes, offsets), split_by_offsets(spans, offsets)]
    columns.append(
        split_by_offsets(
            np.minimum(codes, escape_code).astype(np.min_scalar_type(escape_code)),
            bounds,
        )
    )
    columns.append(
        split_by_offsets(
            chunk.words.take(codes[rare_idx]), rare_idx.searchsorted(bounds)
        )
    )
    if owned:
        rows = lengths_to_run_ids(
            np.diff(selected.places.searchsorted(lengths_to_offsets(chunk.lengths)))
        )[order]
        bounds = (
            text_offsets := find_run_offsets(lengths_to_run_ids(np.diff(offsets)), rows)
        ).searchsorted(offsets)
        columns += [
            split_by_offsets(
                chunk.owners[rows[text_offsets[:-1]]].view(np.uint64), bounds
            ),
            split_by_offsets(np.diff(text_offsets), bounds),
        ]
    return zip(buckets.tolist(), *columns)


def decode(
    layout: BucketLayout,
    nodes: np.ndarray,
    spans: np.ndarray,
    codes: np.ndarray,
    rare_words: np.ndarray,
) -> TokenEvents:
    words = layout.lexicon.words.take(codes, mode="clip")
    words[np.flatnonzero(codes == len(layout.lexicon.words))] = rare_words.view(
        np.uint64
    )
    return TokenEvents(
        nodes.astype(np.int64),
        spans := spans.astype(np.int64),
        lengths_to_offsets(spans + 1)[:-1],
        words,
    )


def build_bloom_filter(contexts: np.ndarray, size: int) -> bytes:
    """Build a single-hash Bloom filter of ``size`` bytes for a bucket's retained contexts. Allows false positives."""
    bits = np.zeros(8 * size, bool)
    bits[assign_buckets(contexts, 8 * size)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def collect_bloom_filters(branches_df: DataFrame, layout: BucketLayout) -> np.ndarray:
    """Collect a wave's Bloom filters to the driver, one row per bucket and at most ``WAVE_SIEVE_BYTES`` in total."""
    filters = np.zeros((layout.buckets, layout.sieve_bytes), np.uint8)
    for bucket, bloom_filter in branches_df.select("bucket", "sieve").collect():
        filters[bucket % layout.buckets] = np.frombuffer(bloom_filter, np.uint8)
    return filters


def count_candidates(
    chunks_df: DataFrame,
    tree: ContextTree,
    salt_counts: np.ndarray,
    layout: BucketLayout,
    wave: int,
) -> DataFrame:
    """Count the contexts with a repeated next token, and store one ``packet`` of counts per ``bucket`` of the wave.

    ``questions`` holds the bucket's lookup requests: its distinct tokens and trunk nodes, per cell with their counts.
    """
    depths_bc = chunks_df.sparkSession.sparkContext.broadcast(tree.depths)
    n_nodes = len(tree.hashes)

    def encode_chunk(chunk: Chunk) -> Iterator[tuple]:
        return encode(
            chunk,
            find_token_positions(chunk, depths_bc.value, layout, wave),
            depths_bc.value,
            layout,
        )

    def bucket_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, packet in packets_by_key(
            read_chunks(batches, layout.lexicon), encode_chunk, layout.waves
        ):
            yield pa.record_batch(
                {"bucket": [layout.first_bucket(wave) + bucket], "packet": [packet]}
            )

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches, "bucket"):
            event_batches = (
                decode(layout, *unpack_arrays(packet.as_py(), narrow=True))
                for packet in rows["packet"]
            )
            events, tokens, hashes = _filter_repeating_branches(event_batches)
            if not len(tokens):
                continue
            order, tokens = sort_hashes(tokens)
            vocabulary = tokens[(runs := find_run_offsets(tokens))[:-1]]
            pair_order = stable_argsort(
                keys := lengths_to_run_ids(np.diff(runs)) * n_nodes
                + events.nodes[order]
            )
            pair_offsets = find_run_offsets(keys := keys[pair_order])
            token_idx = (keys := keys[pair_offsets[:-1]]) // n_nodes
            runs = np.bincount(token_idx)
            nodes = keys - token_idx * n_nodes
            levels = [
                *_count_levels(
                    events,
                    hashes,
                    order[pair_order],
                    lengths_to_run_ids(np.diff(pair_offsets)),
                )
            ]
            parent_nodes = nodes[
                levels[0].suffixes[lengths_to_offsets(levels[0].kinds)[:-1]]
            ]
            packet = pack(
                vocabulary,
                runs,
                parent_nodes,
                *(column for level in levels for column in level),
            )
            cell_packets = pack_by_salted_bucket(
                vocabulary,
                runs,
                [nodes],
                bucket := rows["bucket"][0].as_py(),
                salt_counts,
            )
            requests = [
                {"cell": cell, "packet": request} for cell, request in cell_packets
            ]
            yield pa.record_batch(
                {"bucket": [bucket], "packet": [packet], "questions": [requests]}
            )

    bucketed_df = chunks_df.mapInArrow(bucket_events, "bucket long, packet binary")
    schema = "bucket long, packet binary, questions array<struct<cell: long, packet: binary>>"
    counts_df = map_sorted(
        bucketed_df, ["bucket"], count_contexts, schema, partitions=layout.partitions
    )
    return store_partitioned_packets(
        counts_df, "branch-candidates", "bucket", layout.partitions
    )


def map_with_probabilities(
    candidates_df: DataFrame,
    layout: BucketLayout,
    counts_df: DataFrame,
    build_lookup: Callable[[bytes], Callable[..., tuple[np.ndarray, ...]]],
    func: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each bucket's id, its stored ``CandidateContexts``, and their tokens' trunk probabilities.

    ``build_lookup`` turns a cell's packet in ``counts_df`` into a function that maps tokens and their runs of nodes to
    those probabilities. A bucket's lookup requests are shuffled to the counts, and the responses return in cell order.
    """

    def look_up_probs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["bucket"] is None:
                lookup = build_lookup(row["packet"])
                continue
            packet = pack(
                *(
                    column.view(np.uint64)
                    for column in lookup(*unpack_arrays(row["packet"]))
                )
            )
            yield pa.record_batch(
                {"cell": [row["cell"]], "bucket": [row["bucket"]], "packet": [packet]}
            )

    def map_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches, "bucket"):
            (vocabulary, runs, parent_nodes, *columns), *responses = (
                unpack_arrays(packet.as_py()) for packet in rows["packet"]
            )
            n_fields = len(ContextLevel._fields)
            levels = [
                ContextLevel(*columns[i : i + n_fields])
                for i in range(0, len(columns), n_fields)
            ]
            candidates = CandidateContexts(
                np.repeat(vocabulary.view(np.uint64), runs), parent_nodes, levels
            )
            probs = (
                np.concatenate(column).view(np.float64) for column in zip(*responses)
            )
            yield func(rows["bucket"][0].as_py(), candidates, *probs)

    response_schema = "cell long, bucket long, packet binary"
    requests_df = candidates_df.select("bucket", F.inline("questions"))
    packets_df = candidates_df.drop("questions")
    responses_df = map_sorted(
        requests_df,
        ["cell"],
        look_up_probs,
        response_schema,
        [F.asc_nulls_first("bucket")],
        layout.partitions,
        counts_df,
    )
    return map_sorted(
        responses_df,
        ["bucket"],
        map_buckets,
        schema,
        [F.asc_nulls_first("cell")],
        layout.partitions,
        packets_df,
    )


class ContextFactors:
    """One bucket's retained contexts, stored as log10 factors that adjust their suffixes' probabilities.

    A packet holds the context hashes, their factors for unseen tokens, the hashes of the observed (context, token)
    pairs, and the factors for those pairs.
    """

    def __init__(self, packet: bytes) -> None:
        contexts, unseen_factors, pairs, seen_factors = unpack_arrays(packet)
        self._contexts = KeyIndex(contexts)
        self._pairs = KeyIndex(pairs)
        self._unseen = unseen_factors.view(np.float64)
        self._seen = seen_factors.view(np.float64)

    def of(self, events: TokenEvents) -> np.ndarray:
        """Return the adjustment that each event's branch adds to its log10 trunk probability."""
        sums = np.zeros(len(events.nodes))
        active = np.arange(len(sums))
        hashes = events.nodes
        tokens = events.words[events.starts]
        for step in range(1, events.spans.max() + 1):
            hashes = longer(hashes, events.words[events.starts[active] + step])
            keep_idx = np.flatnonzero((context_idx := self._contexts.find(hashes)) >= 0)
            active = active[keep_idx]
            hashes = hashes[keep_idx]
            factors = self._unseen[context_idx[keep_idx]]
            seen_idx = np.flatnonzero(
                (pair_idx := self._pairs.find(longer(hashes, tokens[active]))) >= 0
            )
            factors[seen_idx] = self._seen[pair_idx[seen_idx]]
            sums[active] += factors
            keep_idx = np.flatnonzero(events.spans[active] > step)
            active = active[keep_idx]
            hashes = hashes[keep_idx]
        return sums


def _filter_repeating_branches(
    event_batches: Iterable[TokenEvents],
) -> tuple[TokenEvents, np.ndarray, np.ndarray]:
    """Return the events, their tokens and their branch hashes, dropping branches known to have no repeated token."""
    columns, n_words = [], 0
    for nodes, spans, starts, words in event_batches:
        columns.append(
            (
                nodes,
                spans,
                starts + n_words,
                words,
                words[starts],
                longer(nodes, words[starts + 1]),
            )
        )
        n_words += len(words)
    nodes, spans, starts, words, tokens, hashes = [
        np.concatenate(column) for column in zip(*columns)
    ]
    keep_idx = np.flatnonzero(_may_repeat(hashes, tokens >> np.uint64(32)))
    return (
        TokenEvents(nodes[keep_idx], spans[keep_idx], starts[keep_idx], words),
        tokens[keep_idx],
        hashes[keep_idx],
    )


def _count_levels(
    events: TokenEvents, hashes: np.ndarray, places: np.ndarray, suffixes: np.ndarray
) -> Iterator[ContextLevel]:
    """Count the events indexed by ``places`` per level. They must be sorted by their trunk pair index, ``suffixes``.

    A stable sort by context keeps equal tokens adjacent, so each level needs only one sort. Contexts known to have
    no repeated next token are pruned, as they cannot diverge.
    """
    # A cursor packs the index of an event's current word (low 32 bits) and the remaining word count (high 32 bits).
    hashes = hashes[places]
    cursors = ((events.spans - 1) << 32 | (events.starts + 1))[places]
    radix = 1 << 32
    while len(cursors):
        order, hashes = sort_hashes(hashes)
        cursors = cursors[order]
        suffixes = suffixes[order]
        pair_offsets = find_run_offsets(hashes, suffixes)
        run_offsets, counts = find_run_offsets(
            pair_contexts := hashes[pair_offsets[:-1]]
        ), np.diff(pair_offsets)
        yield ContextLevel(
            pair_contexts[run_offsets[:-1]],
            np.diff(run_offsets),
            counts,
            suffixes[pair_offsets[:-1]],
        )
        active = np.flatnonzero(cursors >= radix)
        cursors = cursors[active] + (1 - radix)
        suffixes = lengths_to_run_ids(counts)[active]
        hashes = longer(hashes[active], events.words[cursors & (radix - 1)])
        keep_idx = np.flatnonzero(_may_repeat(hashes, suffixes.view(np.uint64)))
        cursors = cursors[keep_idx]
        hashes = hashes[keep_idx]
        suffixes = suffixes[keep_idx]


def _may_repeat(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Flag all events of each context with a repeated 32-bit next token. A few contexts may be false positives."""
    n_bits = min(len(contexts).bit_length() + 2, 32)
    shift = np.uint64(64 - n_bits)
    pairs = contexts ^ tokens
    pairs.sort()
    has_duplicate = np.zeros(1 << n_bits, bool)
    has_duplicate[
        (pairs[np.flatnonzero(pairs[1:] == pairs[:-1])] >> shift).view(np.int64)
    ] = True
    return has_duplicate.take((contexts >> shift).view(np.int64))
