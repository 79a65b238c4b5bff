"""Near-duplicate detection for embeddings using NN-descent.

Identical vectors are first deduplicated into one node. A link is an edge at or above the cosine threshold. NN-descent
iterates while it finds new links, enlarging neighbour lists that are saturated with them. Recall is then estimated by
comparing a sample of the unsaturated nodes against all of them; while it is below the target, NN-descent restarts
from new random projection leaves. Only the links are kept.

A very large cluster of near-duplicates does not fit in the neighbour lists, and its pairs are never materialized.
Components with such saturated nodes use exact search instead. Each is compared with every node in range and merged with
those it links to, until convergence. Its links are then counted: members within half the threshold angle of its centroid
are all linked by the triangle inequality, and the rest are compared in tiles.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    find_run_offsets,
    sum_runs,
    iter_sorted_groups,
)
from tallylake.llm.frames import (
    TILE_KEYS,
    into_tiles,
    map_sorted,
    find_connected_components,
)
from tallylake.llm.neighbour_graph import (
    NNDescentConfig,
    vectors_to_matrix,
    init_graph,
    is_valid_vector,
    build_neighbourhoods,
    random_projection_leaves,
    refine_graph,
)
from tallylake.sources.storage import materialize, release_materialized

DEGREE = 12
MAX_DEGREE = 96
TREES = 16
AUDITED_NODES = 2_000
AUDIT_SAMPLE_LINKS = 1_000
AUDIT_PASS_NODES = 32_000
TARGET_RECALL = 0.99
MAX_ATTEMPTS = 8
BLOCK_VECTORS = 1_024

# Upper bound on the floating-point rounding error of an angle, in radians.
_ANGLE_TOLERANCE = 1e-5


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float,
    within: Column | None = None,
    max_degree: int = MAX_DEGREE,
) -> DataFrame:
    """Link rows with the same ``within`` value whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest reachable id), ``kept`` (whether that is the row's own id) and ``audited_recall``, the sampled recall of
    NN-descent in its worst degree bucket. A warning is logged if recall stays below ``TARGET_RECALL``. There are no
    false positives: every link meets the threshold.

    A row has no links if ``within`` is null, or its vector is null, zero or contains null or non-finite
    elements. Vectors of different lengths are never compared. Rows with a null id are dropped; for duplicate
    ids, the row with the greatest valid (group, vector) is used.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("the cosine must lie between 0 and 1")
    group = (F.lit(0) if within is None else within).alias("group")
    is_valid = group.isNotNull() & is_valid_vector(F.col("embedding"))
    point = F.max(
        F.when(is_valid, F.struct(group, F.col("embedding").alias("vector")))
    ).alias("point")
    rows = embeddings.filter(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    rows = materialize(rows.agg(point), "vectors")
    nodes = rows.filter(F.col("point").isNotNull()).groupBy("point")
    nodes = materialize(
        nodes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )

    descent = NNDescentConfig(
        min(DEGREE, max_degree), max_degree, min_cosine, cosine=True
    )
    points = nodes.select("node", "point.*").withColumn("length", F.size("vector"))
    graph, recall = _run_nn_descent(
        init_graph(_with_parts(points, "group", "length")), descent
    )
    links = graph.select(
        F.col("node").alias("a"),
        F.explode(F.slice("neighbours", 1, descent.links())).alias("b"),
    )
    saturated = graph.filter(descent.crowded()).select("node", "vector")
    weights = nodes.select("node", "copies")
    if saturated.isEmpty():
        components = find_connected_components(links)
        link_counts = _count_graph_links(links, weights)
    else:
        components = _merge_saturated_components(
            graph, saturated, find_connected_components(links), min_cosine
        )
        counts = _count_graph_links(links, weights).union(
            _count_exact_links(saturated, components, nodes, min_cosine)
        )
        link_counts = counts.groupBy("node").agg(F.max("linked").alias("linked"))

    node_stats = nodes.join(components, "node", "left").join(
        link_counts, "node", "left"
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    return rows.join(node_stats, "point", "left").select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("linked", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _with_parts(points: DataFrame, *keys: str) -> DataFrame:
    parts = points.groupBy(*keys).agg(
        F.min("node").alias("part"), F.count("*").alias("part_size")
    )
    return points.join(materialize(parts, "parts"), list(keys))


def _run_nn_descent(
    graph: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    def count_links() -> int:
        return graph.agg(F.sum(descent.links())).first()[0] or 0

    for attempt in range(MAX_ATTEMPTS):
        graph = refine_graph(
            graph, random_projection_leaves(graph, TREES, seed=attempt), descent
        )
        prev_count, link_count = -1, count_links()
        while link_count > prev_count:
            graph = refine_graph(graph, build_neighbourhoods(graph, descent), descent)
            prev_count, link_count = link_count, count_links()
        if (recall := _estimate_recall(graph, descent, seed=attempt)) >= TARGET_RECALL:
            break
    else:
        logging.getLogger(__name__).warning(
            "descent found only %.1f%% of the audited links", 100 * recall
        )
    return graph, recall


def _estimate_recall(graph: DataFrame, descent: NNDescentConfig, seed: int) -> float:
    """Estimate link recall among unsaturated nodes from a sample, returning the minimum over degree buckets.

    Nodes are bucketed by log2 of their link count, because larger clusters are far easier to find and would
    mask missed pairs. The sample grows until its effective size reaches ``AUDIT_SAMPLE_LINKS`` isolated links or it
    covers all nodes; each linked node contributes the inverse of its link count.
    """
    found_neighbours = F.slice("neighbours", 1, descent.links()).alias("listed")
    nodes = graph.filter(~descent.crowded()).select(
        "node", "part", "vector", found_neighbours
    )
    num_nodes, (expected, found) = nodes.count(), np.zeros((2, 64))
    start = 0
    pass_size = AUDITED_NODES
    effective_size = 0.0
    while start < num_nodes and effective_size < AUDIT_SAMPLE_LINKS:
        in_sample = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(num_nodes)).between(
            start, start + pass_size - 1
        )
        links, hits = _count_true_and_found_links(
            nodes.filter(in_sample).toArrow(), nodes, descent.link_score
        )
        buckets = np.log2(links).astype(int)
        expected = expected + np.bincount(buckets, links, 64)
        found = found + np.bincount(buckets, hits, 64)
        start = start + pass_size
        effective_size = effective_size + (1 / links).sum()
        nodes_needed = math.ceil(
            start * (AUDIT_SAMPLE_LINKS / max(effective_size, 1) - 1)
        )
        pass_size = min(nodes_needed + AUDITED_NODES, AUDIT_PASS_NODES)
    return float((found[expected > 0] / expected[expected > 0]).min(initial=1.0))


def _count_true_and_found_links(
    sample: pa.Table, nodes: DataFrame, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the true and found link counts of each sampled node that has at least one true link to ``nodes``."""
    parts = sample["part"].to_numpy()
    blocks_by_part = {}
    for part in set(parts):
        blocks_by_part[part] = [
            (
                rows["node"].to_numpy(),
                vectors_to_matrix(rows["vector"], unit=True),
                *flatten_list_array(rows["listed"]),
            )
            for rows in sample.filter(parts == part)
            .combine_chunks()
            .to_batches(BLOCK_VECTORS)
        ]
    sample_bc = nodes.sparkSession.sparkContext.broadcast(blocks_by_part)

    def compare_with_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for rows in (
            batch[i : i + BLOCK_VECTORS]
            for batch in batches
            for i in range(0, len(batch), BLOCK_VECTORS)
        ):
            parts = rows["part"].to_numpy()
            for part in sample_bc.value.keys() & set(parts):
                part_rows = rows.filter(parts == part)
                node_ids = part_rows["node"].to_numpy()
                node_vectors = vectors_to_matrix(part_rows["vector"], unit=True)
                for block, (ids, vectors, neighbour_ids, lengths) in enumerate(
                    sample_bc.value[part]
                ):
                    links = (
                        (vectors @ node_vectors.T >= min_cosine)
                        & (ids[:, None] != node_ids)
                    ).sum(axis=1)
                    hits = sum_runs(
                        np.isin(neighbour_ids, node_ids), lengths_to_offsets(lengths)
                    )
                    totals[part, block] = totals.get((part, block), 0) + np.stack(
                        [links, hits]
                    )
        for (part, block), (links, hits) in totals.items():
            ids = sample_bc.value[part][block][0]
            yield pa.record_batch({"node": ids, "links": links, "hits": hits}).filter(
                links > 0
            )

    counts = nodes.drop("listed").mapInArrow(
        compare_with_sample, "node long, links long, hits long"
    )
    _, links, hits = counts.groupBy("node").sum("links", "hits").toArrow().columns
    sample_bc.destroy()
    return links.to_numpy(), hits.to_numpy()


def _merge_saturated_components(
    graph: DataFrame, saturated: DataFrame, components: DataFrame, min_cosine: float
) -> DataFrame:
    """Merge components until none with saturated nodes has an outgoing link. Each member is queried only once."""
    points = graph.select("node", "part", "vector")
    visited = saturated.select("node").limit(0)
    while True:
        saturated_components = (
            components.join(saturated, "node").select("component_id").distinct()
        )
        members = components.join(saturated_components, "component_id")
        frontier = materialize(
            members.join(visited, "node", "anti").join(points, "node"),
            "seeking-members",
        )
        if (
            frontier.isEmpty()
            or (
                cross_edges := _find_cross_component_edges(
                    frontier, points, components, min_cosine
                )
            ).isEmpty()
        ):
            release_materialized(frontier)
            return components
        visited = members.select("node")
        components = find_connected_components(
            cross_edges.union(components.select("node", "component_id"))
        )
        release_materialized(frontier, cross_edges)


def _find_cross_component_edges(
    members: DataFrame, points: DataFrame, components: DataFrame, min_cosine: float
) -> DataFrame:
    """Return materialized edges from each component to all external points that link to one of its ``members``.

    Members are bucketed into shells by their angle to the centroid. Each shell is compared only with points within
    its radius plus the threshold angle, so a few outliers do not widen the search for the whole component.
    """
    threshold_angle = math.acos(min_cosine)
    centroids = materialize(_compute_centroids(members), "centres")
    # Vectors may sum to zero. An arbitrary centre still gives correct bounds, just looser ones.
    fallback_centroid = F.array_repeat(F.lit(1.0), F.size("centre"))
    centroid = F.when(_dot("centre", "centre") > 1e-12, F.col("centre")).otherwise(
        fallback_centroid
    )
    cosine = F.coalesce(F.nanvl(_cosine("vector", "centre"), F.lit(-1.0)), F.lit(-1.0))
    angle = F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))
    bucketed = members.join(
        centroids.withColumn("centre", centroid), "component_id"
    ).withColumn("angle", angle)
    bucketed = bucketed.withColumn(
        "ring", F.floor(F.col("angle") / (threshold_angle / 2))
    )
    search_radius = F.max("angle") + threshold_angle + _ANGLE_TOLERANCE
    shells = bucketed.groupBy("part", "component_id", "ring").agg(
        F.min("node").alias("shell"),
        F.first("centre").alias("vector"),
        F.when(search_radius < math.pi, F.cos(search_radius))
        .otherwise(-math.inf)
        .alias("floor"),
    )
    shells = materialize(shells, "shells")
    in_range = _match_shells_to_nodes(shells, points, "part").join(
        shells.select("shell", F.col("component_id").alias("own")), "shell"
    )
    external = in_range.join(components, "node", "left").filter(
        ~F.col("own").eqNullSafe(F.col("component_id"))
    )
    candidates = materialize(
        external.select("shell", "node").join(points, "node"), "visitors"
    )
    shell_members = bucketed.join(
        shells.select("component_id", "ring", "shell"), ["component_id", "ring"]
    )
    matches = _match_shells_to_nodes(
        shell_members.withColumn("floor", F.lit(min_cosine)), candidates, "shell"
    )
    cross_edges = materialize(matches.distinct().toDF("a", "b"), "bridges")
    release_materialized(centroids, shells, candidates)
    return cross_edges


def _match_shells_to_nodes(
    queries: DataFrame, points: DataFrame, key: str
) -> DataFrame:
    """Pair each ``shell`` with every ``node`` whose cosine with one of its queries is at least that query's ``floor``.

    All queries and points with the same join key are compared, in tiles of bounded size.
    """

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "key", *TILE_KEYS):
            right = tile[: tile["floor"].null_count]
            left = tile[tile["floor"].null_count :]
            if len(left) and len(right):
                cosines = (
                    vectors_to_matrix(left["vector"], unit=True)
                    @ vectors_to_matrix(right["vector"], unit=True).T
                )
                starts = find_run_offsets(left["id"].to_numpy())[:-1]
                rows, columns = np.nonzero(
                    np.logical_or.reduceat(
                        cosines >= left["floor"].to_numpy()[:, None], starts
                    )
                )
                yield pa.record_batch(
                    {
                        "shell": left["id"].take(starts[rows]),
                        "node": right["id"].take(columns),
                    }
                )

    def assign_tiles(
        rows: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        rows = rows.join(block_counts, "key").withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.col(block_col))
        )
        return rows.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1))
        )

    common_cols = F.col(key).alias("key"), F.col("vector").cast("array<double>").alias(
        "vector"
    )
    queries = queries.select(*common_cols, F.col("shell").alias("id"), "floor")
    points = points.select(*common_cols, F.col("node").alias("id"))
    num_blocks = F.ceil(F.count("*") / BLOCK_VECTORS)
    left_counts, right_counts = (
        rows.groupBy("key").agg(num_blocks.alias(side))
        for rows, side in zip((queries, points), TILE_KEYS)
    )
    block_counts = materialize(left_counts.join(right_counts, "key"), "blocks")
    tiles = assign_tiles(queries, *TILE_KEYS).unionByName(
        assign_tiles(points, *reversed(TILE_KEYS)), allowMissingColumns=True
    )
    return map_sorted(
        tiles,
        ["key", *TILE_KEYS],
        match_tiles,
        "shell long, node long",
        [F.col("floor").isNotNull(), "id"],
    )


def _count_graph_links(links: DataFrame, weights: DataFrame) -> DataFrame:
    """Count the rows ``linked`` to each node by summing its neighbours' ``copies``, treating links as undirected."""
    undirected = (
        links.union(links.select("b", "a"))
        .distinct()
        .join(weights.toDF("b", "copies"), "b")
    )
    return undirected.groupBy(F.col("a").alias("node")).agg(
        F.sum("copies").alias("linked")
    )


def _count_exact_links(
    saturated: DataFrame, components: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the exact ``linked`` count, weighted by ``copies``, for each node of a component with saturated nodes."""

    def count_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "component_id", *TILE_KEYS):
            block, copies = tile["block"].to_numpy(), tile["copies"].to_numpy()
            vectors = vectors_to_matrix(tile["vector"], unit=True)
            link_counts = np.zeros(len(tile), np.int64)
            left, right = (
                np.flatnonzero(block == tile[side][0].as_py()) for side in TILE_KEYS
            )
            is_linked = (vectors[left] @ vectors[right].T >= min_cosine) & (
                left[:, None] != right
            )
            link_counts[left], link_counts[right] = (
                is_linked @ copies[right],
                copies[left] @ is_linked,
            )
            yield pa.record_batch({"node": tile["node"], "linked": link_counts})

    vectors = nodes.select("node", "copies", "point.vector")
    centroids = materialize(
        _compute_centroids(components.join(saturated, "node")), "centres"
    )
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    is_settled = F.coalesce(
        F.nanvl(_cosine("vector", "centre"), F.lit(0.0)) >= half_angle_cosine,
        F.lit(False),
    )
    members = (
        components.join(vectors, "node")
        .join(centroids, "component_id")
        .withColumn("settled", is_settled)
    )
    members = materialize(members.drop("centre"), "dense-members")
    sizes = members.groupBy("component_id").agg(
        F.count_if("settled").alias("n_settled"),
        F.count_if(~F.col("settled")).alias("n_open"),
        F.sum(F.when(F.col("settled"), F.col("copies"))).alias("settled_copies"),
    )
    members = members.join(materialize(sizes, "dense-sizes"), "component_id")
    settled_counts = members.filter("settled").select(
        "node", (F.col("settled_copies") - F.col("copies")).alias("linked")
    )
    tiles = into_tiles(members.drop("settled_copies"), "node", BLOCK_VECTORS)
    tile_counts = map_sorted(
        tiles, ["component_id", *TILE_KEYS], count_tile_links, "node long, linked long"
    )
    return (
        settled_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Sum the unit vectors per ``component_id`` as ``centre``, since any single member could be an outlier."""
    with_norm = members.withColumn("norm", F.sqrt(_dot("vector", "vector")))
    values = with_norm.select(
        "component_id", "norm", F.posexplode("vector").alias("axis", "value")
    )
    sums = values.groupBy("component_id", "axis").agg(
        F.sum(F.try_divide("value", "norm")).alias("value")
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    return sums.groupBy("component_id").agg(centroid.alias("centre"))


def _cosine(left: str, right: str) -> Column:
    return F.try_divide(
        _dot(left, right), F.sqrt(_dot(left, left)) * F.sqrt(_dot(right, right))
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
