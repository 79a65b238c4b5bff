"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.session import session_defaults
from tallylake.sources.storage import materialize, release_materialized

BATCH_EDGES = 200_000


def connected_components(edges: DataFrame, batch_edges: int = BATCH_EDGES) -> DataFrame:
    """Return each non-isolated ``node`` of the undirected edges ``a``-``b`` with its ``component`` label.

    The label is one of the component's own nodes. Each iteration relabels every node with the
    minimum-hash node reachable from it within any one batch of ``batch_edges`` edges. This removes
    a constant fraction of the nodes regardless of topology, so even a chain needs only O(log n)
    iterations, and the edge count never grows. A high-degree node emits one row per batch, and both
    sides of every join are materialized, so adaptive query execution can split its skewed partition.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges), "edges")
    while (num_edges := edges.count()) or not mappings:
        batches = edges.coalesce(num_edges // batch_edges + 1)
        with session_defaults(
            edges.sparkSession,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_edges)},
        ):
            mappings.append(
                materialize(_relabel_nodes(batches, seed=len(mappings)), "renaming")
            )
        contracted = prev_edges = edges
        for end in ("a", "b"):
            contracted = (
                contracted.join(mappings[-1].toDF(end, "name"), end)
                .drop(end)
                .withColumnRenamed("name", end)
            )
        edges = materialize(_normalize_edges(contracted), "edges")
        release_materialized(prev_edges)
    release_materialized(edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.select(
        "a",
        "b",
        *(F.xxhash64(F.lit(seed), end).alias(f"hash_{end}") for end in ("a", "b")),
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidate_labels = hashed.mapInArrow(
        _propose_labels, f"node {node_type}, hash bigint, name {node_type}"
    )
    return candidate_labels.groupBy("node").agg(
        F.min(F.struct("hash", "name"))["name"].alias("component")
    )


def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node in a batch, yield the minimum-hash node reachable from it within that batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.concatenate([batch["hash_a"], batch["hash_b"]])
        hash_order = np.argsort(hashes, kind="stable")
        src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
        roots = hash_order[min_component_labels(src, dst, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "hash": hashes[roots],
                "name": nodes.take(roots),
            }
        )


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its component, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
