"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.components import connected_components
from tallylake.session import get_shuffle_partitions
from tallylake.sources.storage import materialize, release_materialized

BROADCAST_ROWS = 500_000
TILE_KEYS = ("left_block", "right_block")
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already set, and return ``rows`` unchanged.

    With Spark's default, a task holds several copies of 64 MB of text off-heap. Spark reads the setting
    at execution time, so it cannot be restored here.
    """
    if rows.sparkSession.conf.get(BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return rows


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``BROADCAST_ROWS`` rows.

    This avoids shuffling the other side of the join, usually the texts. Larger tables use a shuffle join.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``rank``. Spark limits skewed groups before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def bottom_k_by_hash(rows: DataFrame, row_hash: Column, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest 64-bit hashes. Only about ``2 * k`` are sorted, regardless of task count."""
    fraction = (2 * k + 100) / max(rows.count(), 1)
    return rows.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(k)


def exclusive_prefix_sum(
    value_col: str, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Sum ``value_col`` over the preceding rows of each group. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def with_prefix_sum(
    rows: DataFrame, value_col: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``exclusive_prefix_sum`` as ``start`` for groups of any size, by materializing range-partitioned rows."""
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    totals = partitioned.groupBy(*keys, "range").agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *keys, "range", exclusive_prefix_sum(value_col, keys, ["range"]).alias("start")
    )
    local_sum = exclusive_prefix_sum(value_col, [*keys, "range"], order)
    return (
        partitioned.join(offsets, [*keys, "range"])
        .withColumn("start", F.col("start") + local_sum)
        .drop("range")
    )


def map_sorted(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    order: Sequence[Column | str] = (),
    partitions: int | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Stream Arrow batches through ``func``, with each group's rows contiguous and sorted by ``order``.

    An optional ``stored`` table is unioned with ``rows``, with its missing columns filled with null. It is not shuffled
    if it is bucketed by ``keys`` into ``partitions`` buckets, which defaults to the session's shuffle partitions.
    """
    partitions = partitions or get_shuffle_partitions(rows.sparkSession)
    partitioned = limit_arrow_batch_size(rows).repartition(partitions, *keys)
    if stored is None:
        return partitioned.sortWithinPartitions(*keys, *order).mapInArrow(func, schema)
    # Spark skips this second shuffle if both sides are co-partitioned, but only preserves bucketing for a groupBy.
    combined = partitioned.unionByName(stored, allowMissingColumns=True).repartition(
        partitions, *keys
    )
    return (
        combined.sortWithinPartitions(*keys, *order)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Materialize each ``node`` of the ``a``-``b`` edge list with its ``component_id``, the smallest reachable node."""
    labels = connected_components(links)
    component_ids = materialize(
        labels.groupBy("component").agg(F.min("node").alias("component_id")), "smallest"
    )
    components = materialize(
        labels.join(component_ids, "component").drop("component"), "components"
    )
    release_materialized(component_ids)
    return components


def into_tiles(rows: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Replicate a group's rows into tiles (pairs of bounded blocks) for pairwise comparison.

    Input rows need a ``settled`` flag and their group's ``n_settled`` and ``n_open`` counts. Adds the row's
    ``block`` and the ``TILE_KEYS`` columns. Each pair is compared once, except that pairs of settled rows are skipped,
    so a very large group with few open (unsettled) rows takes linear time.
    """
    open_blocks, settled_blocks = (
        F.ceil(F.col(count_col) / block_rows) for count_col in ("n_open", "n_settled")
    )
    key_hash = F.xxhash64(key)
    block = F.when(
        F.col("settled"), open_blocks + F.pmod(key_hash, settled_blocks)
    ).otherwise(F.pmod(key_hash, open_blocks))
    num_partners = F.when(F.col("settled"), open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    return (
        rows.filter(F.col("n_open") > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {
                "left_block": F.least("block", "partner"),
                "right_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner", "settled", "n_open", "n_settled")
    )
