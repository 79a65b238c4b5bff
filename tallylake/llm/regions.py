"""Partition vectors into regions by cosine similarity to narrow a vector search.

Centroids are fitted with spherical k-means on a bounded sample. They are only used for partitioning: every
vector is assigned to the region of its nearest centroid, whether or not it was sampled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from tallylake.llm.frames import limit_arrow_batch_size, bottom_k_by_hash
from tallylake.llm.neighbour_graph import vectors_to_matrix

SAMPLE_VECTORS = 65_536
SAMPLES_PER_CENTROID = 64

_KMEANS_ITERATIONS = 10
_BATCH_ROWS = 2_048

Centroids = dict[int, np.ndarray]


def fit_centroids(nodes: DataFrame, region_vectors: int, min_vectors: int) -> Centroids:
    """Fit unit centroids per vector dimension, targeting ``region_vectors`` (``node``, ``vector``) rows per region.

    Each region has at least ``min_vectors`` vectors. The fit uses at most ``SAMPLE_VECTORS`` rows, sampled by
    hash, with at most one centroid per ``SAMPLES_PER_CENTROID`` samples; past that limit, regions exceed the
    target size. Vectors whose dimension has no centroids form a single region.
    """
    num_vectors = nodes.count()
    if num_vectors <= region_vectors:
        return {}
    samples_per_centroid = max(
        region_vectors * min(SAMPLE_VECTORS / num_vectors, 1), SAMPLES_PER_CENTROID
    )

    def fit_group(sample: pa.Table) -> pa.Table:
        unit_vectors = vectors_to_matrix(sample.sort_by("draw")["vector"], unit=True)
        centres = _k_means(
            unit_vectors,
            math.ceil(len(unit_vectors) / samples_per_centroid),
            min_vectors,
        )
        return pa.table(
            {"centres": pa.array([list(centres)], pa.list_(pa.list_(pa.float64())))}
        )

    hashed_df = nodes.select(
        "vector", F.xxhash64(F.lit("centres"), "node").alias("draw")
    )
    by_dimension = bottom_k_by_hash(hashed_df, F.col("draw"), SAMPLE_VECTORS).groupBy(
        F.size("vector")
    )
    centroids_df = by_dimension.applyInArrow(
        fit_group, "centres array<array<double>>"
    ).filter(F.size("centres") > 1)
    return {
        len(row.centres[0]): np.array(row.centres) for row in centroids_df.collect()
    }


def max_region_count(centres: Centroids) -> int:
    """Return the largest number of regions for any vector dimension."""
    return max(map(len, centres.values()), default=1)


def with_regions(df: DataFrame, centres: Centroids, count: int) -> DataFrame:
    """Add ``regions``: the indices of up to ``count`` centroids nearest to ``vector``, nearest first."""
    if not centres:
        return df.withColumn("regions", F.array(F.lit(0)))

    @F.arrow_udf("array<int>")
    def assign_regions(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        counts = np.ones(len(vectors), np.int64)
        fitted_dims = centres.keys() & set(dims.tolist())
        for dim in fitted_dims:
            counts[dims == dim] = min(count, len(centres[dim]))
        offsets = lengths_to_offsets(counts)
        regions = np.zeros(offsets[-1], np.int32)
        for dim in fitted_dims:
            mask = dims == dim
            centroid_ids = _nearest_centroids(
                vectors_to_matrix(vectors.filter(mask), unit=True), centres[dim], count
            )
            regions[concat_ranges(offsets[:-1][mask], counts[mask])] = (
                centroid_ids.ravel()
            )
        return to_list_array(regions, offsets)

    return limit_arrow_batch_size(df).withColumn("regions", assign_regions("vector"))


def _k_means(unit_vectors: np.ndarray, count: int, min_size: int) -> np.ndarray:
    """Run spherical k-means seeded with the first rows, then drop undersized clusters (the rest can only grow)."""
    centres = unit_vectors[:count]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(
            sums, _nearest_centroids(unit_vectors, centres, 1).ravel(), unit_vectors
        )
        norms = np.linalg.norm(sums, axis=1)
        if norms.any():
            centres = sums[norms > 0] / norms[norms > 0, None]
    return centres[
        np.bincount(
            _nearest_centroids(unit_vectors, centres, 1).ravel(), minlength=len(centres)
        )
        >= min_size
    ]


def _nearest_centroids(
    unit_vectors: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    indices = []
    for start in range(0, len(unit_vectors), _BATCH_ROWS):
        cosines = unit_vectors[start : start + _BATCH_ROWS] @ centres.T
        indices.append(
            cosines.argmax(axis=1)[:, None]
            if count == 1
            else np.argsort(-cosines, kind="stable")[:, :count]
        )
    return np.vstack(indices)
