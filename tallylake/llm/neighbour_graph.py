"""Approximate nearest-neighbour graphs built with NN-descent, implemented as iterative joins.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures"
(WWW 2011): a neighbour of a neighbour is likely to be a neighbour. A node's neighbourhood (keyed by ``circle``) is the
node, its neighbours, and a subset of its reverse neighbours, newest and closest first. Each iteration joins the
neighbourhoods with their members' vectors, compares the members of each neighbourhood, and merges better candidates
into the neighbour lists. The initial neighbourhoods are the leaves of random projection trees.

Neighbourhoods and leaves are bounded in size, so a hub node cannot overload a task. They are processed in blocks, so a
vector is shuffled once per block. Nodes are compared only within their ``part``. Every iteration is materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_offsets,
    iter_sorted_groups,
)
from tallylake.llm.frames import map_sorted, top_n_per_group
from tallylake.sources.storage import materialize, release_materialized

LEAF_NODES = 256
BLOCK_NODES = 4_096
PARALLEL_BLOCKS = 8

_MAX_TREE_DEPTH = 40
_MAX_BUFFERED_CANDIDATES = 1_000_000
_CANDIDATE_SCHEMA = (
    "node long, part long, home long, neighbours array<long>, scores array<double>"
)


class NNDescentConfig(NamedTuple):
    """NN-descent settings. Each node keeps ``degree`` neighbours, ranked by inner product or ``cosine`` similarity.

    A neighbour scoring at least ``link_score`` is a link. When links alone would fill a neighbour list, its capacity
    doubles, up to ``max_degree``. A node with ``max_degree`` links is saturated (``crowded``) and stops searching.
    """

    degree: int
    max_degree: int
    link_score: float = math.inf
    cosine: bool = False

    def links(self) -> Column:
        """Count a node's neighbours that score at least ``link_score``."""
        return F.size(F.filter("scores", lambda score: score >= self.link_score))

    def crowded(self) -> Column:
        return self.links() >= self.max_degree


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector's components are all finite and not all zero."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, unit: bool = False
) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix, L2-normalized if ``unit`` is set."""
    matrix = flatten_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    if unit:
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def init_graph(nodes: DataFrame) -> DataFrame:
    """Materialize a graph with empty neighbour lists from ``node``, ``part``, ``part_size`` and ``vector``.

    Each list is three parallel arrays: ``neighbours``, ``scores`` (descending) and ``fresh`` (whether the neighbour
    was added in the last iteration).
    """
    element_types = {"neighbours": "long", "scores": "double", "fresh": "boolean"}
    empty_arrays = (
        F.array().cast(f"array<{dtype}>").alias(name)
        for name, dtype in element_types.items()
    )
    home_block = _block_id("node").alias("home")
    return materialize(
        nodes.select("node", "part", "part_size", "vector", home_block, *empty_arrays),
        "graph",
    )


def random_projection_leaves(nodes: DataFrame, trees: int, seed: int) -> DataFrame:
    """Group nodes on the same sides of random hyperplanes into neighbourhoods, splitting oversized leaves by hash."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                vectors = vectors_to_matrix(rows["vector"])
                depths = np.ceil(np.log2(rows["part_size"].to_numpy() / LEAF_NODES))
                bits = (np.arange(_MAX_TREE_DEPTH) < depths[:, None]) << np.arange(
                    _MAX_TREE_DEPTH
                )
                for tree in range(trees):
                    planes = np.random.default_rng([seed, tree]).standard_normal(
                        (dim, _MAX_TREE_DEPTH)
                    )
                    leaf = (bits * (vectors @ planes > 0)).sum(
                        axis=1
                    ) | tree << _MAX_TREE_DEPTH
                    yield rows.drop_columns("vector").append_column(
                        "leaf", pa.array(leaf)
                    )

    assignments = nodes.select("node", "part", "part_size", "vector")
    assignments = assignments.mapInArrow(
        assign_leaves, "node long, part long, part_size long, leaf long"
    )
    split_counts = assignments.groupBy("part", "leaf").agg(
        F.ceil(F.count("*") / (2 * LEAF_NODES)).alias("pieces")
    )
    neighbourhood_id = F.xxhash64(
        "leaf", F.pmod(F.xxhash64(F.lit(seed), "leaf", "node"), F.col("pieces"))
    )
    members = assignments.join(split_counts, ["part", "leaf"])
    return members.select(
        neighbourhood_id.alias("circle"),
        "node",
        "part_size",
        F.lit(True).alias("fresh"),
    )


def build_neighbourhoods(graph: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return one row per neighbourhood (``circle``) and member ``node``, with the ``fresh`` flag of its edge."""
    neighbours = F.inline(F.arrays_zip("neighbours", "scores", "fresh")).alias(
        "neighbour", "score", "fresh"
    )
    edges = graph.filter(~descent.crowded()).select("node", "part_size", neighbours)
    reverse_edges = top_n_per_group(
        edges, ["neighbour"], [F.desc("fresh"), F.desc("score"), "node"], descent.degree
    )
    return (
        graph.select(
            F.col("node").alias("circle"),
            "node",
            "part_size",
            F.lit(False).alias("fresh"),
        )
        .union(edges.select("node", "neighbour", "part_size", "fresh"))
        .union(reverse_edges.select("neighbour", "node", "part_size", "fresh"))
    )


def refine_graph(
    graph: DataFrame, neighbourhoods: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Run one NN-descent iteration and return the materialized result. The input graph is released."""
    memberships = neighbourhoods.groupBy(
        "node", _block_id("circle").alias("block")
    ).agg(
        F.collect_list(F.when(F.col("fresh"), F.col("circle"))).alias("fresh_in"),
        F.collect_list(F.when(~F.col("fresh"), F.col("circle"))).alias("known_in"),
    )
    members = memberships.join(graph.drop("fresh", "part_size"), "node")
    candidates = map_sorted(
        members,
        ["part", "block"],
        partial(_local_join, descent=descent),
        _CANDIDATE_SCHEMA,
        ["node"],
    )
    combined = graph.unionByName(candidates, allowMissingColumns=True)
    order = [F.col("vector").isNull(), "node"]
    merged = map_sorted(
        combined,
        ["part", "home"],
        partial(_merge_candidates, descent=descent),
        graph.schema,
        order,
    )
    refined = materialize(merged, "graph")
    release_materialized(graph)
    return refined


def _block_id(key: str) -> Column:
    size = F.col("part_size")
    n_blocks = F.greatest(
        F.ceil(size / BLOCK_NODES),
        F.least(F.ceil(size / LEAF_NODES), F.lit(PARALLEL_BLOCKS)),
    )
    return F.pmod(F.xxhash64(key), n_blocks)


def _local_join(
    batches: Iterator[pa.RecordBatch], descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """For each node in a block, yield the candidates from its neighbourhoods that could enter its neighbour list."""
    for block in iter_sorted_groups(batches, "part", "block"):
        ids = block["node"].to_numpy()
        vectors = vectors_to_matrix(block["vector"], descent.cosine)
        (neighbours, lengths), (scores, _) = flatten_list_array(
            block["neighbours"]
        ), flatten_list_array(block["scores"])
        thresholds = _score_thresholds(scores, lengths, descent)
        candidates = [(ids[:0], ids[:0], scores[:0])]
        n_buffered = 0
        for members, fresh in _iter_active_neighbourhoods(block):
            candidates.append(
                _score_neighbourhood(members, fresh, vectors, thresholds, descent)
            )
            if (
                n_buffered := n_buffered + len(candidates[-1][0])
            ) > _MAX_BUFFERED_CANDIDATES:
                candidates = [_select_top_candidates(candidates, len(ids), descent)]
                n_buffered = 0

        src, dst, scores = _select_top_candidates(candidates, len(ids), descent)
        indices = np.minimum(ids.searchsorted(neighbours), len(ids) - 1)
        existing_edges = (lengths_to_run_ids(lengths) * len(ids) + indices)[
            ids[indices] == neighbours
        ]
        is_new = ~np.isin(
            src * len(ids) + dst, existing_edges, assume_unique=True, kind="sort"
        )
        offsets = find_run_offsets(src[is_new])
        keys = block.select(["node", "part", "home"]).take(src[is_new][offsets[:-1]])
        candidate_batch = keys.append_column(
            "neighbours", to_list_array(ids[dst[is_new]], offsets)
        )
        yield candidate_batch.append_column(
            "scores", to_list_array(scores[is_new], offsets)
        )


def _score_neighbourhood(
    members: np.ndarray,
    fresh: np.ndarray,
    vectors: np.ndarray,
    thresholds: np.ndarray,
    descent: NNDescentConfig,
) -> tuple[np.ndarray, ...]:
    """Return the source indices, destination indices and scores of one neighbourhood's candidate edges.

    Increases ``thresholds`` in place for nodes that found enough candidates.
    """
    active = np.flatnonzero(thresholds[members] < np.inf)
    src = members[active]
    similarity = vectors[src] @ vectors[members].T
    similarity[np.arange(len(src)), active] = -np.inf
    saturated = src[:0]
    if len(members) > 2 * descent.degree + 1:
        kth_scores = np.partition(similarity, -descent.degree)[:, -descent.degree]
        thresholds[src] = np.maximum(
            thresholds[src], np.minimum(kth_scores, descent.link_score)
        )
        if (
            is_saturated := (similarity >= descent.link_score).sum(axis=1)
            >= descent.max_degree
        ).any():
            saturated = src[is_saturated]
            thresholds[saturated] = np.partition(
                similarity[is_saturated], -descent.max_degree
            )[:, -descent.max_degree]
    rows, columns = np.nonzero(
        (similarity >= thresholds[src, None]) & (fresh[active, None] | fresh)
    )
    thresholds[saturated] = np.inf
    return src[rows], members[columns], similarity[rows, columns]


def _iter_active_neighbourhoods(
    block: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member row indices and ``fresh`` flags of each neighbourhood with at least one fresh member."""
    (fresh_in, fresh_counts), (known_in, known_counts) = flatten_list_array(
        block["fresh_in"]
    ), flatten_list_array(block["known_in"])
    neighbourhood_ids = np.concatenate([fresh_in, known_in])
    members = np.concatenate(
        [lengths_to_run_ids(fresh_counts), lengths_to_run_ids(known_counts)]
    )
    order = np.lexsort((members, neighbourhood_ids))
    order = order[find_run_offsets(neighbourhood_ids[order], members[order])[:-1]]
    members = members[order]
    fresh = order < len(fresh_in)
    for start, end in pairwise(find_run_offsets(neighbourhood_ids[order]).tolist()):
        if fresh[start:end].any():
            yield members[start:end], fresh[start:end]


def _score_thresholds(
    scores: np.ndarray, lengths: np.ndarray, descent: NNDescentConfig
) -> np.ndarray:
    """Return, for each node, the minimum score a candidate neighbour must reach."""
    thresholds = np.full(len(lengths), np.finfo(float).min)
    is_full = lengths >= descent.degree
    thresholds[is_full] = np.minimum(
        scores[lengths_to_offsets(lengths)[:-1][is_full] + descent.degree - 1],
        descent.link_score,
    )
    thresholds[
        np.bincount(
            lengths_to_run_ids(lengths), scores >= descent.link_score, len(lengths)
        )
        >= descent.max_degree
    ] = np.inf
    return thresholds


def _select_top_candidates(
    candidates: list[tuple[np.ndarray, ...]], n_nodes: int, descent: NNDescentConfig
) -> tuple[np.ndarray, ...]:
    src, dst, scores = map(np.concatenate, zip(*candidates))
    top_k = _top_k_indices(src, dst, scores, n_nodes, descent)
    return src[top_k], dst[top_k], scores[top_k]


def _top_k_indices(
    src: np.ndarray,
    dst: np.ndarray,
    scores: np.ndarray,
    dst_bound: int,
    descent: NNDescentConfig,
) -> np.ndarray:
    """Return the indices of the edges that form each source node's neighbour list, in list order.

    Duplicate edges keep their first occurrence. ``src`` and ``dst`` are integer indices, with ``dst < dst_bound``.
    """
    _, indices = np.unique(src * dst_bound + dst, return_index=True)
    indices = indices[np.lexsort((-scores[indices], src[indices]))]
    src = src[indices]
    link_counts = np.bincount(src, scores[indices] >= descent.link_score)
    doublings = np.ceil(np.log2(np.maximum((link_counts + 1) / descent.degree, 1)))
    capacity = np.minimum(descent.degree * 2**doublings, descent.max_degree)
    return indices[concat_ranges(0, np.bincount(src)) < capacity[src]]


def _merge_candidates(
    batches: Iterator[pa.RecordBatch], descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """Merge candidates into each block's neighbour lists. Node rows must precede candidate rows within a block."""
    for block in iter_sorted_groups(batches, "part", "home"):
        nodes = block[: len(block) - block["vector"].null_count]
        (neighbours, lengths), (scores, _) = flatten_list_array(
            block["neighbours"]
        ), flatten_list_array(block["scores"])
        src = np.repeat(
            nodes["node"].to_numpy().searchsorted(block["node"].to_numpy()), lengths
        )
        top_k = _top_k_indices(
            src,
            np.unique(neighbours, return_inverse=True)[1],
            scores,
            len(neighbours),
            descent,
        )
        offsets = lengths_to_offsets(np.bincount(src[top_k], minlength=len(nodes)))
        list_values = {
            "neighbours": neighbours[top_k],
            "scores": scores[top_k],
            "fresh": top_k >= lengths[: len(nodes)].sum(),
        }
        columns = {name: nodes[name] for name in block.schema.names}
        columns |= {
            name: to_list_array(values, offsets) for name, values in list_values.items()
        }
        yield pa.record_batch(columns)
