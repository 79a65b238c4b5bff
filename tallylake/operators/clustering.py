"""Weighted k-means over a frequency table of item sets, treating each set as a binary vector over all items.

MLlib's k-means uses a random initialisation that depends on the partitioning and may leave clusters
empty. Segments that are reported year after year must be reproducible and non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frequencies import total_where
from tallylake.sources.storage import materialize, release_materialized

MAX_ITERATIONS = 500


class _Centroids(NamedTuple):
    """Materialized item counts per segment, with the segment sizes, squared centroid norms and a checksum."""

    sums: DataFrame
    sizes: list[int]
    norms: list[float]
    checksum: int


def cluster_item_sets(item_sets: DataFrame, k: int) -> DataFrame:
    """Add a ``segment`` from 0 to ``k - 1`` to a frequency table of distinct, non-empty ``items`` arrays.

    Lloyd's algorithm starts from the ``k`` most frequent sets and stops on convergence, or before it
    would empty a segment; it raises ``RuntimeError`` if neither happens. Exact integer sums make the
    result deterministic. The centroids stay in a DataFrame with one row per item and are never collected.
    """
    item_sets = materialize(item_sets, "item-sets")
    seeds = [
        row["items"]
        for row in item_sets.orderBy(F.desc("total"), "items").limit(k).collect()
    ]
    if not seeds:
        return item_sets.withColumn("segment", F.lit(0))

    seeded = item_sets.withColumn(
        "segment", F.array_position(F.lit(seeds), F.col("items")) - 1
    )
    prev_centroids = centroids = _compute_centroids(
        seeded.filter(F.col("segment") >= 0), len(seeds)
    )
    for _ in range(MAX_ITERATIONS):
        new_centroids = _compute_centroids(
            _assign_clusters(item_sets, centroids), len(seeds)
        )
        if not all(new_centroids.sizes) or new_centroids.checksum == centroids.checksum:
            release_materialized(new_centroids.sums)
            return _assign_clusters(
                item_sets, centroids if all(new_centroids.sizes) else prev_centroids
            )
        if prev_centroids is not centroids:
            release_materialized(prev_centroids.sums)
        prev_centroids = centroids
        centroids = new_centroids
    raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} iterations")


def _assign_clusters(item_sets: DataFrame, centroids: _Centroids) -> DataFrame:
    """Assign each item set to its nearest centroid.

    Omitting the set's size, which is the same for every centroid, the squared distance is
    |c|^2 - 2 * (c summed over the set).
    """
    distances = F.array(
        *(
            squared_norm
            - 2 * F.sum(F.coalesce(F.col("sums")[segment], F.lit(0))) / size
            for segment, (size, squared_norm) in enumerate(
                zip(centroids.sizes, centroids.norms)
            )
        )
    )
    nearest_segment = (
        F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    exploded = item_sets.withColumn("item", F.explode("items")).join(
        centroids.sums, "item", "left"
    )
    return exploded.groupBy(*item_sets.columns).agg(nearest_segment.alias("segment"))


def _compute_centroids(assignments: DataFrame, k: int) -> _Centroids:
    """Compute each segment's centroid. A null sentinel item is appended to every set to count the segment sizes."""
    exploded = assignments.withColumn(
        "item", F.explode(F.array_append("items", F.lit(None).cast("string")))
    )
    segment_counts = F.array(
        *(total_where(F.col("segment") == segment) for segment in range(k))
    )
    sums = materialize(
        exploded.groupBy("item").agg(segment_counts.alias("sums")), "centres"
    )
    decimal_counts = [
        F.col("sums")[segment].cast("decimal(18,0)") for segment in range(k)
    ]
    sizes, sums_of_squares, checksum = sums.agg(
        F.array(*(F.max(count).cast("bigint") for count in decimal_counts)),
        F.array(*(F.sum(count * count) for count in decimal_counts)),
        F.bit_xor(F.xxhash64("item", "sums")),
    ).first()
    squared_norms = [
        (int(sum_sq) - size**2) / max(size, 1) ** 2
        for size, sum_sq in zip(sizes, sums_of_squares)
    ]
    return _Centroids(sums, sizes, squared_norms, checksum)
