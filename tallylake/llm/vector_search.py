"""Approximate nearest neighbours by inner product: greedy search over NN-descent graphs.

Distinct vectors are clustered by direction into regions, each region is hash-partitioned into shards of bounded
size, and NN-descent builds all shard graphs together. A query is routed to the shards of its nearest regions. Each
task runs a beam search on one shard's graph for one block of queries, and the per-shard results are merged.

Since a graph never grows beyond a shard, memory use is independent of table size. The number of regions to probe
and the beam width are both calibrated against brute force, so recall is independent of table size too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    flatten_list_array,
    lengths_to_run_ids,
    concat_ranges,
    iter_sorted_groups,
)
from tallylake.llm.frames import bottom_k_by_hash, map_sorted, top_n_per_group
from tallylake.llm.neighbour_graph import (
    NNDescentConfig,
    vectors_to_matrix,
    init_graph,
    is_valid_vector,
    build_neighbourhoods,
    random_projection_leaves,
    refine_graph,
)
from tallylake.llm.regions import (
    Centroids,
    fit_centroids,
    max_region_count,
    with_regions,
)
from tallylake.sources.storage import materialize, release_materialized

SHARD_VECTORS = 32_768
BLOCK_QUERIES = 4_096
DEGREE = 24
TREES = 4
MAX_STEPS = 4
CONVERGENCE_THRESHOLD = 0.1
BEAM_WIDTH = 64
RECALL_CHECK_QUERIES = 64
TARGET_RECALL = 0.96
ROUTING_QUERIES = 512
ROUTING_RECALL = 0.99

_QUERY_BATCH_SIZE = 128
_EXPANSION_BATCH_SIZE = 8


class VectorIndex(NamedTuple):
    """Materialized tables of graph ``nodes`` and the number of ``shards`` per region, plus the region centroids."""

    nodes: DataFrame
    shards: DataFrame
    centres: Centroids
    max_neighbours: int


def build_index(
    embeddings_df: DataFrame, max_neighbours: int, shard_vectors: int = SHARD_VECTORS
) -> VectorIndex:
    """Index every ``vec_id`` and ``embedding`` for searches of up to ``max_neighbours``.

    Identical vectors are deduplicated into one node, which stores as many of their smallest ids as a search can
    return. NN-descent stops when the fraction of new edges drops below ``CONVERGENCE_THRESHOLD``, or after
    ``MAX_STEPS``; the search compensates for an unconverged graph. Only the region centroids are fitted on a sample;
    see ``fit_centroids``.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain null or non-finite components.
    For duplicate ids, the greatest vector is kept. Vectors of different dimensions are never compared.
    """
    smallest_ids_df = top_n_per_group(
        _deduplicate_by_id(embeddings_df), ["vector"], ["vec_id"], max_neighbours + 1
    )
    distinct_df = smallest_ids_df.groupBy("vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", F.get("ids", 0)), "distinct-vectors"
    )
    centroids = fit_centroids(
        distinct_df, shard_vectors, min_vectors=max_neighbours + 1
    )
    nodes_df = materialize(
        _explode_regions(with_regions(distinct_df, centroids, 1)), "placed-vectors"
    )
    release_materialized(distinct_df)
    shards_df = (
        nodes_df.groupBy("region")
        .count()
        .withColumn("shards", F.ceil(F.col("count") / shard_vectors))
    )
    shards_df = materialize(shards_df, "shards")
    shard_key = F.xxhash64(
        "region", F.pmod(F.xxhash64(F.lit("shard"), "node"), F.col("shards"))
    )
    shard_size = F.ceil(F.col("count") / F.col("shards"))
    sharded_df = nodes_df.join(shards_df, "region").withColumns(
        {"part": shard_key, "part_size": shard_size}
    )

    config = NNDescentConfig(DEGREE, DEGREE)
    graph_df = init_graph(sharded_df)
    graph_df = refine_graph(
        graph_df, random_projection_leaves(graph_df, TREES, seed=0), config
    )
    new_edge_fraction = F.try_divide(
        F.sum(F.size(F.array_remove("fresh", False))), F.sum(F.size("fresh"))
    )
    for _ in range(MAX_STEPS):
        graph_df = refine_graph(
            graph_df, build_neighbourhoods(graph_df, config), config
        )
        if (graph_df.agg(new_edge_fraction).first()[0] or 0) < CONVERGENCE_THRESHOLD:
            break

    final_graph_df = graph_df.withColumn(
        "fresh", F.transform("fresh", lambda _: F.lit(False))
    )
    adjacency_df = (
        build_neighbourhoods(final_graph_df, config)
        .groupBy("circle")
        .agg(F.collect_set("node"))
        .toDF("node", "adjacent")
    )
    index_df = (
        graph_df.select("node", "part", "vector")
        .join(adjacency_df, "node")
        .join(nodes_df.select("node", "ids"), "node")
    )
    index_df = materialize(index_df, "vector-index")
    release_materialized(nodes_df, graph_df)
    return VectorIndex(index_df, shards_df, centroids, max_neighbours)


def search(
    index: VectorIndex, queries_df: DataFrame, neighbours: int, exact: bool = False
) -> DataFrame:
    """Find the nearest indexed rows for each ``vec_id`` and ``embedding``, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties go
    to the smaller id. Invalid queries and duplicate ids are handled as in ``build_index``.

    ``estimate_regions_to_probe`` sets how many regions a query probes. Each task first answers a sample of its queries
    by brute force, and doubles the beam width until recall on the sample reaches ``TARGET_RECALL``. With ``exact``, all
    queries are answered by brute force in all regions.
    """
    if neighbours > index.max_neighbours:
        raise ValueError(f"the index serves at most {index.max_neighbours} neighbours")
    n_probes = (
        max_region_count(index.centres)
        if exact
        else estimate_regions_to_probe(index, queries_df, neighbours)
    )
    routed_df = materialize(
        with_regions(_deduplicate_by_id(queries_df), index.centres, n_probes), "queries"
    )
    return _nearest_in_regions(index, routed_df, neighbours, exact).select(
        "query_id", "rank", "vec_id", "score"
    )


def estimate_regions_to_probe(
    index: VectorIndex, queries_df: DataFrame, neighbours: int
) -> int:
    """Estimate how many of a query's nearest regions must be probed to cover ``ROUTING_RECALL`` of the true neighbours.

    Uses brute force on a hash-based sample of ``ROUTING_QUERIES`` queries. Clustered vectors need few
    regions; vectors without structure need nearly all.
    """
    if not index.centres:
        return 1
    sample_df = bottom_k_by_hash(
        _deduplicate_by_id(queries_df), F.xxhash64("vec_id"), ROUTING_QUERIES
    )
    sample_df = materialize(
        with_regions(sample_df, index.centres, max_region_count(index.centres)),
        "audited-queries",
    )
    ground_truth_df = _nearest_in_regions(index, sample_df, neighbours, exact=True)
    last_probe_rank = ground_truth_df.agg(
        F.percentile("visit", ROUTING_RECALL)
    ).first()[0]
    release_materialized(sample_df)
    return (
        max_region_count(index.centres)
        if last_probe_rank is None
        else math.ceil(last_probe_rank) + 1
    )


def measure_recall(index: VectorIndex, queries_df: DataFrame, neighbours: int) -> float:
    """Return the fraction of the queries' true neighbours that ``search`` finds."""
    ground_truth_df, approx_df = (
        search(index, queries_df, neighbours, exact) for exact in (True, False)
    )
    joined_df = ground_truth_df.join(
        approx_df.select("query_id", "vec_id", F.lit(True).alias("found")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined_df.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0


def _deduplicate_by_id(embeddings_df: DataFrame) -> DataFrame:
    valid_df = embeddings_df.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def _explode_regions(df: DataFrame) -> DataFrame:
    """Explode ``regions`` into ``region``, a key unique across vector dimensions, and ``visit``, its array position."""
    exploded_df = df.select("*", F.posexplode("regions").alias("visit", "region")).drop(
        "regions"
    )
    return exploded_df.withColumn("region", F.xxhash64(F.size("vector"), "region"))


def _nearest_in_regions(
    index: VectorIndex, queries_df: DataFrame, neighbours: int, exact: bool
) -> DataFrame:
    """Search each query's ``regions``. Hot regions get more query blocks, with their graphs replicated to each."""
    probes_df = _explode_regions(queries_df.withColumnRenamed("vec_id", "node"))
    blocks_df = probes_df.groupBy("region").agg(
        F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
    )
    shards_df = blocks_df.join(index.shards, "region").withColumn(
        "shard", _explode_range("shards")
    )
    shards_df = materialize(
        shards_df.select(
            "region", F.xxhash64("region", "shard").alias("part"), "blocks"
        ),
        "visited",
    )
    probes_df = probes_df.join(shards_df, "region").withColumn(
        "block", F.pmod(F.hash("node"), F.col("blocks"))
    )
    graphs_df = index.nodes.join(shards_df, "part").withColumn(
        "block", _explode_range("blocks")
    )
    candidates_df = map_sorted(
        graphs_df.unionByName(probes_df, allowMissingColumns=True).drop(
            "region", "blocks"
        ),
        ["part", "block"],
        partial(_search_shards, neighbours=neighbours, exact=exact),
        "query_id long, visit int, vec_id long, score double",
        [F.col("ids").isNull(), "node"],
    )
    return top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], neighbours
    )


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _search_shards(
    batches: Iterator[pa.RecordBatch], neighbours: int, exact: bool
) -> Iterator[pa.RecordBatch]:
    for group in iter_sorted_groups(batches, "part", "block"):
        n_nodes = len(group) - group["ids"].null_count
        node_rows, query_rows = group[:n_nodes], group[n_nodes:]
        if not len(node_rows) or not len(query_rows):
            continue
        shard = _Shard(node_rows)
        queries = vectors_to_matrix(query_rows["vector"])
        beam_width = (
            n_nodes if exact else shard.sufficient_beam(queries, neighbours + 1)
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            node_idx, scores = shard.nearest(
                queries[start : start + _QUERY_BATCH_SIZE], neighbours + 1, beam_width
            )
            vec_ids, ids_per_node = flatten_list_array(
                node_rows["ids"].take(node_idx.ravel())
            )
            query_idx = (start + np.arange(node_idx.size) // node_idx.shape[1]).repeat(
                ids_per_node
            )
            query_ids, probe_ranks = (
                query_rows[name].to_numpy()[query_idx] for name in ("node", "visit")
            )
            columns = {
                "query_id": query_ids,
                "visit": probe_ranks,
                "vec_id": vec_ids,
                "score": scores.ravel().repeat(ids_per_node),
            }
            yield pa.record_batch(columns).filter(query_ids != vec_ids)


class _Shard:
    """One shard's in-memory graph, with nodes indexed in id order."""

    def __init__(self, nodes: pa.RecordBatch) -> None:
        self._vectors = vectors_to_matrix(nodes["vector"])
        self._size = len(nodes)
        neighbour_ids, degrees = flatten_list_array(nodes["adjacent"])
        self._adjacent = np.full((self._size, degrees.max()), self._size, np.int32)
        self._adjacent[lengths_to_run_ids(degrees), concat_ranges(0, degrees)] = (
            nodes["node"].to_numpy().searchsorted(neighbour_ids)
        )

    def sufficient_beam(self, queries: np.ndarray, count: int) -> int:
        """Double the beam width until it reaches the target recall on a sample of the queries, and return it."""
        sample = queries[:: math.ceil(len(queries) / RECALL_CHECK_QUERIES)]
        kth_scores = self.nearest(sample, count, self._size)[1][:, -1:]
        beam_width = max(BEAM_WIDTH, count)
        while (
            beam_width < self._size
            and (self.nearest(sample, count, beam_width)[1] >= kth_scores).mean()
            < TARGET_RECALL
        ):
            beam_width *= 2
        return beam_width

    def nearest(
        self, queries: np.ndarray, count: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top nodes found for each query and their scores. A beam as wide as the shard is brute force."""
        nodes = np.linspace(
            0, self._size, min(beam_width, self._size), endpoint=False
        ).astype(np.int32)
        scores = queries @ self._vectors[nodes].T
        nodes = np.tile(nodes, (len(queries), 1))
        if beam_width < self._size:
            nodes, scores = self._walk(queries, nodes, scores)
        nodes = np.take_along_axis(
            nodes, np.lexsort((nodes, -scores))[:, :count], axis=1
        )
        # Recompute scores with a left-to-right sum so floating-point rounding does not depend on the search path.
        return nodes, (queries[:, None] * self._vectors[nodes]).cumsum(axis=2)[:, :, -1]

    def _walk(
        self, queries: np.ndarray, nodes: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search: expand the best unexpanded nodes and keep the top candidates until all are expanded."""
        rows = np.arange(len(queries))[:, None]
        beam_width = nodes.shape[1]
        visited = np.zeros((len(queries), self._size + 1), bool)
        visited[rows, nodes] = visited[:, self._size] = True
        pending = np.ones(nodes.shape, bool)
        while pending.any():
            expand_idx = np.argpartition(
                np.where(pending, -scores, np.inf), _EXPANSION_BATCH_SIZE
            )[:, :_EXPANSION_BATCH_SIZE]
            candidates = np.where(
                pending[rows, expand_idx, None],
                self._adjacent[nodes[rows, expand_idx]],
                self._size,
            )
            pending[rows, expand_idx] = False
            candidates = np.sort(candidates.reshape(len(queries), -1))
            is_new = ~visited[rows, candidates] & (np.diff(candidates, prepend=-1) > 0)
            visited[rows, candidates] = True
            candidate_scores = np.full(candidates.shape, -np.inf)
            for row in np.flatnonzero(is_new.any(axis=1)):
                candidate_scores[row, is_new[row]] = (
                    self._vectors[candidates[row, is_new[row]]] @ queries[row]
                )
            nodes = np.hstack([nodes, candidates])
            scores = np.hstack([scores, candidate_scores])
            pending = np.hstack([pending, is_new])
            top_idx = np.argpartition(-scores, beam_width)[:, :beam_width]
            nodes = nodes[rows, top_idx]
            scores = scores[rows, top_idx]
            pending = pending[rows, top_idx]
        return nodes, scores
