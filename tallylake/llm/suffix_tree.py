"""A word-level probabilistic suffix tree: a language model with variable-length contexts.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). Every context is a candidate, however rare. It is
retained if its next-token distribution diverges from that of its suffix, or if it is a suffix of a longer context
that does. A token is scored using its state, the longest retained context that precedes it.

Distributions are smoothed by absolute discounting, interpolated with the suffix's; the root is the add-one unigram
model. Divergence uses a leave-one-out estimate, because on a large vocabulary the plug-in estimate would find
every context informative. Under that estimate, a context with no repeated next token cannot diverge.

The frequent contexts form the trunk, whose size is bounded by a frequency threshold, so it is broadcast. Its
next-token counts and the branches of rarer contexts grow with the corpus and are never collected; tokens are
shuffled to them in multiple passes (waves). The texts are tokenized once for all waves but read twice, so the input
must be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    sum_runs,
)
from tallylake.llm.branches import (
    CandidateContexts,
    ContextFactors,
    BucketLayout,
    TokenPositions,
    collect_bloom_filters,
    count_candidates,
    decode,
    encode,
    find_token_positions,
    map_with_probabilities,
    plan_layout,
    build_bloom_filter,
)
from tallylake.llm.contexts import (
    END_TOKEN,
    ROOT_NODE,
    ContextTree,
    find_frequent_contexts,
    longer,
)
from tallylake.llm.frames import limit_arrow_batch_size, map_sorted
from tallylake.llm.keys import KeyIndex
from tallylake.llm.packets import pack, unpack_arrays
from tallylake.llm.successors import (
    EMPTY_PAIRS_PACKET,
    TokenContextCounts,
    assign_buckets,
    replicate_per_salt,
    assign_salted_buckets,
    count_successors,
    plan_salt_counts,
)
from tallylake.llm.token_chunks import (
    Chunk,
    packets_by_key,
    read_chunks,
    store_chunks,
    store_partitioned_packets,
)
from tallylake.session import session_defaults
from tallylake.sources.storage import materialize, release_materialized

MAX_DEPTH = 5
TRUNK_SHARE = 1e-5
MIN_DIVERGENCE = 10.0
DISCOUNT = 0.9

# Without this, a completed step's shuffle files stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BRANCH_SCHEMA = (
    "bucket long, stems array<long>, n_contexts long, sieve binary, packet binary"
)
_SUM_COLUMNS = ("copies", "n_tokens", "n_known", "base_score", "score")


class SuffixTreeModel(NamedTuple):
    """A fitted model. Arrays are indexed by trunk node, except ``lanes``, the number of salts per bucket.

    ``states`` holds each node's longest retained suffix; ``totals`` and ``kinds`` hold its total and distinct
    next-token counts. ``counts`` is a materialized table with one packet per salted bucket (``cell``), and
    ``branches`` has one per ``bucket``. The latter also records the number of retained contexts (``n_contexts``),
    the trunk nodes they extend (``stems``) and their Bloom filter (``sieve``).
    """

    contexts: ContextTree
    states: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    lanes: np.ndarray
    counts: DataFrame
    layout: BucketLayout
    branches: DataFrame


def fit_suffix_tree(
    docs_df: DataFrame,
    max_depth: int = MAX_DEPTH,
    trunk_threshold: float = TRUNK_SHARE,
    min_divergence: float = MIN_DIVERGENCE,
) -> SuffixTreeModel:
    """Fit a model on ``text``. Each text is tokenized into words, with A to Z lowercased, plus one end token.

    A context is retained if its count times its divergence reaches ``min_divergence`` nats. ``trunk_threshold`` is
    the relative frequency that decides which contexts are broadcast, at most ``2 * max_depth / trunk_threshold``;
    it does not affect scores. Null texts are treated as empty, and duplicate rows are each counted.
    """
    if min_divergence <= 0:
        raise ValueError("the divergence must be positive")
    with session_defaults(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _fit(
            limit_arrow_batch_size(docs_df).select("text"),
            max_depth,
            trunk_threshold,
            min_divergence,
        )


def score_texts(docs_df: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the text including its end token; ``base_score`` is the same under the
    unigram model. ``n_known`` counts the tokens seen in training; all out-of-vocabulary tokens share one count. A null
    text is treated as empty and has only the end token. Duplicate rows and null ids are scored like any others.
    """
    doc_id = F.col("doc_id").cast("long")
    texts_df = limit_arrow_batch_size(docs_df).select(
        doc_id, "text", F.xxhash64(doc_id.isNull(), doc_id, "text").alias("owner")
    )
    with session_defaults(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        chunks_df = store_chunks(texts_df, model.contexts, model.layout.lexicon)
        wave_dfs = [
            materialize(_score_wave(chunks_df, model, wave), "wave-scores")
            for wave in range(model.layout.waves)
        ]
    release_materialized(chunks_df)
    # Duplicate rows are summed under one key, so divide by the number of copies, counted from their end tokens.
    return texts_df.join(
        _sum_by_owner(reduce(DataFrame.union, wave_dfs)), "owner"
    ).select(
        "doc_id",
        *(
            (F.col(name) / F.col("copies")).cast("long").alias(name)
            for name in ("n_tokens", "n_known")
        ),
        F.lit(int(model.totals[ROOT_NODE])).cast("long").alias("train_tokens"),
        *(
            (F.col(name) / F.col("copies")).alias(name)
            for name in ("base_score", "score")
        ),
    )


def _fit(
    texts_df: DataFrame, max_depth: int, trunk_threshold: float, min_divergence: float
) -> SuffixTreeModel:
    contexts, token_stats = find_frequent_contexts(texts_df, max_depth, trunk_threshold)
    salt_counts = plan_salt_counts(token_stats)
    layout = plan_layout(texts_df.sparkSession, max_depth, token_stats)
    wave_dfs = []
    chunks_df = store_chunks(
        texts_df.withColumn("owner", F.xxhash64("text")), contexts, layout.lexicon
    )
    counts_df = count_successors(chunks_df, layout.lexicon, contexts, salt_counts)
    contexts_bc = texts_df.sparkSession.sparkContext.broadcast(tuple(contexts))

    def extract_counts(packet: bytes) -> tuple[np.ndarray, ...]:
        pairs = TokenContextCounts(*unpack_arrays(packet))
        return pairs.nodes, pairs.counts, pairs.counts > 0

    totals, n_distinct = _sum_by_node(
        counts_df, extract_counts, 2, len(contexts.hashes)
    )

    def compute_divergence_terms(packet: bytes) -> tuple[np.ndarray, ...]:
        loo_probs = _leave_one_out_probs(
            pairs := TokenContextCounts(*unpack_arrays(packet)),
            ContextTree(*contexts_bc.value),
            totals,
            n_distinct,
        )
        return pairs.nodes, pairs.counts * np.log(
            loo_probs / loo_probs[np.arange(len(loo_probs)) - pairs.distances]
        )

    def load_prob_lookup(packet: bytes) -> Callable[..., tuple[np.ndarray, ...]]:
        return _ObservedProbs(
            TokenContextCounts(*unpack_arrays(packet)), totals, n_distinct
        ).of

    (divergence,) = _sum_by_node(
        counts_df, compute_divergence_terms, 1, len(contexts.hashes)
    )
    partitioned_df = replicate_per_salt(counts_df).repartition(
        layout.partitions, "cell"
    )
    cell_counts_df = store_partitioned_packets(
        partitioned_df, "cell-counts", "cell", layout.partitions
    )
    release_materialized(counts_df)

    grow_branches = partial(
        _grow_branches, min_divergence=min_divergence, sieve_bytes=layout.sieve_bytes
    )
    for wave in range(layout.waves):
        candidates_df = count_candidates(chunks_df, contexts, salt_counts, layout, wave)
        if wave == layout.waves - 1:
            release_materialized(chunks_df)
        wave_branches_df = map_with_probabilities(
            candidates_df,
            layout,
            cell_counts_df,
            load_prob_lookup,
            grow_branches,
            _BRANCH_SCHEMA,
        )
        wave_dfs.append(
            store_partitioned_packets(
                wave_branches_df, "branches", "bucket", layout.partitions
            )
        )
        release_materialized(candidates_df)
    branches_df = reduce(DataFrame.union, wave_dfs)

    selected = divergence >= min_divergence
    selected[
        branches_df.select(F.explode("stems")).distinct().toArrow()[0].to_numpy()
    ] = True
    states = _longest_retained_suffixes(contexts, selected)
    return SuffixTreeModel(
        contexts,
        states,
        totals,
        n_distinct,
        salt_counts,
        cell_counts_df,
        layout,
        branches_df,
    )


def _score_wave(chunks_df: DataFrame, model: SuffixTreeModel, wave: int) -> DataFrame:
    """Compute partial sums per document key (``owner``) over the branches and trunk buckets assigned to this wave."""
    salt_counts = model.lanes
    layout = model.layout
    sc = chunks_df.sparkSession.sparkContext
    first_cells = lengths_to_offsets(salt_counts)[:-1]
    first_bucket = layout.first_bucket(wave)
    in_wave = first_cells * layout.waves // salt_counts.sum() == wave
    counts_df = model.counts.filter(
        F.col("cell").isin(np.flatnonzero(np.repeat(in_wave, salt_counts)).tolist())
    )
    branches_df = model.branches.filter(
        F.col("bucket").between(first_bucket, first_bucket + layout.buckets - 1)
    )
    trunk_bc = sc.broadcast(
        (tuple(model.contexts), model.states, model.totals, model.kinds)
    )
    bloom_filters_bc = sc.broadcast(collect_bloom_filters(branches_df, layout))

    def split_chunk(chunk: Chunk) -> Iterator[tuple]:
        (_, _, depths), states, *_ = trunk_bc.value
        positions = find_token_positions(
            chunk, depths, layout, wave, bloom_filters_bc.value
        )
        for bucket, *arrays in encode(chunk, positions, depths, layout, owned=True):
            yield first_bucket + bucket, *arrays
        token_idx = np.flatnonzero(
            in_wave[assign_buckets(chunk.words, len(salt_counts))].take(chunk.codes)
        )
        doc_keys = np.repeat(
            chunk.owners,
            np.diff(token_idx.searchsorted(lengths_to_offsets(chunk.lengths))),
        )
        cells = assign_salted_buckets(
            chunk.words.take(chunk.codes[token_idx]), doc_keys, salt_counts
        )
        positions = TokenPositions(
            token_idx,
            states.astype(np.int32).take(chunk.nodes[token_idx]),
            np.zeros(len(token_idx), np.uint8),
            cells,
        )
        yield from encode(chunk, positions, depths, layout, owned=True)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one lookup request per chunk group and cell, holding its tokens and their states in runs by document.

        Negative cells identify branch buckets, whose tokens are sent with their nodes and preceding words.
        """
        for cell, packet in packets_by_key(
            read_chunks(batches, layout.lexicon), split_chunk, layout.waves
        ):
            yield pa.record_batch({"cell": [cell], "packet": [packet], "asks": [True]})

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum each request's terms by document key. A cell's model packet, if any, is sorted before its requests."""
        contexts, _, totals, n_distinct = trunk_bc.value
        current_cell = lookup = None
        for batch in batches:
            for cell, packet, is_request in zip(
                batch["cell"].to_pylist(), batch["packet"], batch["asks"].to_pylist()
            ):
                if cell != current_cell and cell < 0:
                    current_cell = cell
                    lookup = ContextFactors(
                        pack([], [], [], []) if is_request else packet.as_py()
                    )
                elif cell != current_cell:
                    pairs = TokenContextCounts(
                        *unpack_arrays(
                            EMPTY_PAIRS_PACKET if is_request else packet.as_py()
                        )
                    )
                    current_cell = cell
                    lookup = _LogProbs(
                        pairs, ContextTree(*contexts), totals, n_distinct
                    )
                if not is_request:
                    continue
                *arrays, doc_keys, run_lengths = unpack_arrays(
                    packet.as_py(), narrow=True
                )
                events, run_starts = (
                    decode(layout, *arrays),
                    lengths_to_offsets(run_lengths)[:-1],
                )
                if cell < 0:
                    sums = (
                        *np.zeros((len(_SUM_COLUMNS) - 1, len(doc_keys))),
                        np.add.reduceat(lookup.of(events), run_starts),
                    )
                else:
                    columns = (
                        events.words == END_TOKEN,
                        *lookup.of(events.words, events.nodes),
                    )
                    copies, *other_sums = (
                        np.add.reduceat(column, run_starts, dtype=np.float64)
                        for column in columns
                    )
                    sums = (copies, run_lengths.astype(np.float64), *other_sums)
                yield pa.record_batch([doc_keys, *sums], ["owner", *_SUM_COLUMNS])

    requests_df = chunks_df.mapInArrow(
        build_requests, "cell long, packet binary, asks boolean"
    )
    lookup_df = counts_df.union(branches_df.select("bucket", "packet")).withColumn(
        "asks", F.lit(False)
    )
    schema = "owner long, " + ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    return _sum_by_owner(
        map_sorted(
            requests_df,
            ["cell"],
            score_requests,
            schema,
            ["asks"],
            layout.partitions,
            lookup_df,
        )
    )


def _sum_by_owner(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy("owner").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _smooth(
    counts: np.ndarray | int,
    totals: np.ndarray,
    n_distinct: np.ndarray,
    suffix_probs: np.ndarray | int,
) -> np.ndarray:
    return (
        np.maximum(counts - DISCOUNT, 0) + DISCOUNT * n_distinct * suffix_probs
    ) / totals


def _smooth_leave_one_out(
    counts: np.ndarray,
    totals: np.ndarray,
    n_distinct: np.ndarray,
    suffix_probs: np.ndarray,
) -> np.ndarray:
    """Return each token's smoothed probability with one of its occurrences held out."""
    smoothed = _smooth(
        counts - 1, np.maximum(totals - 1, 1), n_distinct - (counts == 1), suffix_probs
    )
    return np.where(totals > 1, smoothed, suffix_probs)


def _smoothed_probs(
    pairs: TokenContextCounts,
    contexts: ContextTree,
    totals: np.ndarray,
    n_distinct: np.ndarray,
) -> np.ndarray:
    probs = (pairs.counts + 1) / (totals[ROOT_NODE] + n_distinct[ROOT_NODE] + 1)
    for pair_idx, suffix_idx in pairs.levels(contexts):
        nodes = pairs.nodes[pair_idx]
        probs[pair_idx] = _smooth(
            pairs.counts[pair_idx], totals[nodes], n_distinct[nodes], probs[suffix_idx]
        )
    return probs


def _leave_one_out_probs(
    pairs: TokenContextCounts,
    contexts: ContextTree,
    totals: np.ndarray,
    n_distinct: np.ndarray,
) -> np.ndarray:
    probs = pairs.counts / (totals[ROOT_NODE] + n_distinct[ROOT_NODE])
    for pair_idx, suffix_idx in pairs.levels(contexts):
        nodes = pairs.nodes[pair_idx]
        probs[pair_idx] = _smooth_leave_one_out(
            pairs.counts[pair_idx], totals[nodes], n_distinct[nodes], probs[suffix_idx]
        )
    return probs


def _grow_branches(
    bucket: int,
    found: CandidateContexts,
    chances: np.ndarray,
    left_out: np.ndarray,
    min_divergence: float,
    sieve_bytes: int,
) -> pa.RecordBatch:
    """Build a bucket's row of retained contexts from its candidates.

    ``chances`` and ``left_out`` are the smoothed and leave-one-out probabilities in the trunk.
    """
    tokens = found.tokens
    context_ids = None
    levels = []
    for contexts, n_distinct, counts, suffix_idx in found.levels:
        offsets = lengths_to_offsets(n_distinct)
        parents = context_ids[suffix_idx[offsets[:-1]]] if levels else found.stems
        tokens = tokens[suffix_idx]
        context_ids = lengths_to_run_ids(n_distinct)
        totals = sum_runs(counts, offsets)
        context_stats = (totals[context_ids], n_distinct[context_ids])
        suffix_probs = chances[suffix_idx]
        suffix_loo_probs = left_out[suffix_idx]
        chances = _smooth(counts, *context_stats, suffix_probs)
        left_out = _smooth_leave_one_out(counts, *context_stats, suffix_loo_probs)
        selected = (
            np.bincount(context_ids, counts * np.log(left_out / suffix_loo_probs))
            >= min_divergence
        )
        backoff_weights = _smooth(0, totals, n_distinct, 1)
        prob_ratios = chances / suffix_probs
        levels.append(
            (
                selected,
                parents,
                contexts.view(np.uint64),
                backoff_weights,
                context_ids,
                tokens,
                prob_ratios,
            )
        )

    parts, retained_parents = [], found.stems[:0]
    for (
        retained,
        parents,
        contexts,
        backoff_weights,
        context_ids,
        tokens,
        prob_ratios,
    ) in reversed(levels):
        retained[retained_parents] = True
        retained_parents = parents[retained]
        pair_mask = retained[context_ids]
        pair_hashes = longer(contexts[context_ids[pair_mask]], tokens[pair_mask])
        parts.append(
            (
                contexts[retained],
                np.log10(backoff_weights[retained]),
                pair_hashes,
                np.log10(prob_ratios[pair_mask]),
            )
        )
    contexts, backoff_weights, pair_hashes, prob_ratios = map(
        np.concatenate, zip(*parts)
    )
    packet = pack(
        contexts,
        backoff_weights.view(np.int64),
        pair_hashes,
        prob_ratios.view(np.int64),
    )
    retained_parents = np.unique(retained_parents)
    bloom_filter = build_bloom_filter(contexts, sieve_bytes)
    columns = [
        [bucket],
        to_list_array(retained_parents, [0, len(retained_parents)]),
        [len(contexts)],
        [bloom_filter],
        [packet],
    ]
    return pa.record_batch(
        columns, ["bucket", "stems", "n_contexts", "sieve", "packet"]
    )


class _ObservedProbs:
    """Smoothed and leave-one-out probabilities for the (token, node) pairs observed in one bucket."""

    def __init__(
        self, pairs: TokenContextCounts, totals: np.ndarray, n_distinct: np.ndarray
    ) -> None:
        self._pairs = pairs
        self._totals = totals
        self._kinds = n_distinct
        self._vocabulary = KeyIndex(pairs.vocabulary)
        self._roots = lengths_to_offsets(pairs.runs)
        self._keys = np.repeat(self._roots[:-1] * len(totals), pairs.runs) + pairs.nodes

    def of(
        self, tokens: np.ndarray, run_lengths: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        pair_idx = np.repeat(self._roots[self._vocabulary.find(tokens)], run_lengths)
        non_root_idx = np.flatnonzero(nodes != ROOT_NODE)
        pair_idx[non_root_idx] = self._keys.searchsorted(
            pair_idx[non_root_idx] * len(self._totals) + nodes[non_root_idx]
        )
        return self._at(pair_idx)

    def _at(self, places: np.ndarray) -> tuple[np.ndarray, ...]:
        counts = self._pairs.counts[places]
        nodes = self._pairs.nodes[places]
        denominator = self._totals[ROOT_NODE] + self._kinds[ROOT_NODE]
        probs = (counts + 1) / (denominator + 1)
        loo_probs = counts / denominator
        if len(non_root_idx := np.flatnonzero(nodes != ROOT_NODE)):
            places = places[non_root_idx]
            nodes = nodes[non_root_idx]
            suffix_probs, suffix_loo_probs = self._at(
                places - self._pairs.distances[places]
            )
            stats = counts[non_root_idx], self._totals[nodes], self._kinds[nodes]
            probs[non_root_idx], loo_probs[non_root_idx] = _smooth(
                *stats, suffix_probs
            ), _smooth_leave_one_out(*stats, suffix_loo_probs)
        return probs, loo_probs


class _LogProbs:
    """The smoothed log10 probabilities of one bucket's tokens in any context."""

    def __init__(
        self,
        pairs: TokenContextCounts,
        contexts: ContextTree,
        totals: np.ndarray,
        n_distinct: np.ndarray,
    ) -> None:
        self._vocabulary = KeyIndex(pairs.vocabulary)
        self._parents = contexts.parents
        self._size = len(totals)
        self._passed_on = np.log10(
            _smooth(0, np.maximum(totals, 1), np.maximum(n_distinct, 1), 1)
        )
        self._pairs = KeyIndex(
            lengths_to_run_ids(pairs.runs) * self._size + pairs.nodes
        )
        # Out-of-vocabulary tokens have id -1, so their root probability is appended after all pairs.
        oov_prob = 1 / (totals[ROOT_NODE] + n_distinct[ROOT_NODE] + 1)
        self._scores = np.log10(
            np.append(_smoothed_probs(pairs, contexts, totals, n_distinct), oov_prob)
        )
        self._base = self._scores[lengths_to_offsets(pairs.runs)]

    def of(self, tokens: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return whether each token is in the vocabulary, its unigram score, and its score in the given state."""
        base_scores = self._base[token_ids := self._vocabulary.find(tokens)]
        matched_scores = base_scores.copy()
        log_backoff = np.zeros(len(nodes))
        token_idx = np.arange(len(nodes))
        while len(non_root_idx := np.flatnonzero(nodes != ROOT_NODE)):
            token_idx = token_idx[non_root_idx]
            nodes = nodes[non_root_idx]
            pair_idx = self._pairs.find(token_ids[token_idx] * self._size + nodes)
            hits = np.flatnonzero(pair_idx >= 0)
            misses = np.flatnonzero(pair_idx < 0)
            matched_scores[token_idx[hits]] = self._scores[pair_idx[hits]]
            token_idx = token_idx[misses]
            nodes = nodes[misses]
            log_backoff[token_idx] += self._passed_on[nodes]
            nodes = self._parents[nodes]
        return token_ids >= 0, base_scores, matched_scores + log_backoff


def _sum_by_node(
    counts_df: DataFrame, extract_terms: Callable[[bytes], tuple], width: int, size: int
) -> np.ndarray:
    """Sum ``width`` columns by node across all buckets. ``extract_terms`` maps a packet to ``(nodes, *columns)``."""
    names = [f"sum_{i}" for i in range(width)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, size))
        for packet in (packet for batch in batches for packet in batch["packet"]):
            nodes, *columns = extract_terms(packet.as_py())
            sums += [np.bincount(nodes, column, size) for column in columns]
        nonzero_nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_nodes, *sums[:, nonzero_nodes].copy(order="C")], ["node", *names]
        )

    partials_df = counts_df.select("packet").mapInArrow(
        sum_partition, "node long, " + ", ".join(f"{name} double" for name in names)
    )
    nodes, *columns = partials_df.groupBy("node").sum(*names).toArrow().columns
    sums = np.zeros((width, size))
    sums[:, nodes.to_numpy()] = [column.to_numpy() for column in columns]
    return sums


def _longest_retained_suffixes(
    contexts: ContextTree, selected: np.ndarray
) -> np.ndarray:
    """Retain the selected nodes and all their suffixes, and map every node to its longest retained suffix."""
    retained = selected.copy()
    states = np.arange(len(selected))
    for depth in range(contexts.depths[-1], 0, -1):
        retained[contexts.parents[retained & (contexts.depths == depth)]] = True
    for depth in range(1, contexts.depths[-1] + 1):
        pruned = ~retained & (contexts.depths == depth)
        states[pruned] = states[contexts.parents[pruned]]
    return states
