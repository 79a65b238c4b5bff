"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Each source's documents are sorted by descending word count and assigned consecutive intervals whose length is the
expected number of copies. The intervals are shifted by one random offset, and a document is emitted once per
integer in its interval. Because of the sort order, a source's sampled word count differs from its target by less
than its longest document. All random values are hashes of the seed and the data, so results are deterministic
under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.frames import with_prefix_sum, exclusive_prefix_sum
from tallylake.llm.words import WORD_PATTERN
from tallylake.session import get_shuffle_partitions
from tallylake.sources.storage import materialize

BUDGET_RATIO = 1.5
MAX_REPEATS = 2.0


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("one", F.lit(1))
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        (F.col("start") % len(weight_cycle)).cast("int"),
    )
    return with_prefix_sum(sources, "one", [], [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET_RATIO,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    ``budget`` times the total word count is allocated to the sources in proportion to their ``weight`` in
    ``weights``. Each target is capped at ``max_repeats`` times its source's word count, and the excess is
    redistributed to the other sources by weight. Returns one row per input row: ``doc_id``, ``size`` (word count),
    ``source_size``, ``target``, ``taken`` (``size`` times ``copies``), ``source`` and ``copies``.

    Null text counts as zero words, and long texts are not truncated. Null is treated as a regular source. A source
    without words or without a positive weight gets no copies. Duplicate rows and rows with a null id are
    sampled like all others. Ties in size are broken by hash.
    """
    sampling_rows = materialize(
        _prepare_sampling_rows(docs, F.struct("doc_id"), seed), "sizes"
    )
    return _with_copy_counts(sampling_rows, weights, budget, max_repeats, seed).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "key.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET_RATIO,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    plan = _with_copy_counts(
        _prepare_sampling_rows(docs, F.struct("*"), seed),
        weights,
        budget,
        max_repeats,
        seed,
    )
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _prepare_sampling_rows(docs: DataFrame, payload: Column, seed: int) -> DataFrame:
    """Select each document's payload, join key, word count and sampling hash.

    The source is wrapped in the struct ``key`` to make joins null-safe: structs containing null compare equal.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select(
        payload.alias("row"),
        F.struct("source").alias("key"),
        word_count.alias("size"),
        draw.alias("draw"),
    )


def _with_copy_counts(
    sampling_rows: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Add the ``copies`` column by systematic sampling.

    To avoid a window over all rows of a source, the prefix sum is computed in three levels: across sizes, across
    hash buckets (``lane``) within a size, and across rows within a bucket. The bucket is the leading bits of
    ``draw``, so the number of buckets does not affect the sort order.
    """
    bucket_bits = (4 * get_shuffle_partitions(sampling_rows.sparkSession)).bit_length()
    bucket_keys = ["key", "size", "lane"]
    rows = sampling_rows.withColumn("lane", F.shiftright("draw", 64 - bucket_bits))
    buckets = materialize(rows.groupBy(*bucket_keys).count(), "lanes")
    targets = _compute_source_targets(buckets, weights, budget, max_repeats)

    sizes = buckets.groupBy("key", "size").agg(F.sum("count").alias("count"))
    sizes = sizes.select(
        "key",
        "size",
        exclusive_prefix_sum("count", ["key"], [F.desc("size")]).alias("longer"),
    )
    buckets = buckets.select(
        *bucket_keys,
        exclusive_prefix_sum("count", ["key", "size"], ["lane"]).alias("earlier"),
    )
    bucket_offsets = buckets.join(sizes.join(targets, "key"), ["key", "size"])

    rank = (
        F.col("longer")
        + F.col("earlier")
        + F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("draw"))
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / 2.0**53
    # The integer part yields the same copies at any position; leaving it out of the sum keeps it exact.
    base_copies = F.floor(expected_copies)
    end, start = (
        F.floor((F.col("place") - lag) * (expected_copies - base_copies) + offset)
        for lag in (0, 1)
    )
    copies = base_copies + F.least(end - start, F.lit(1))
    return (
        rows.join(bucket_offsets, bucket_keys)
        .withColumn("place", rank)
        .withColumn("copies", copies)
    )


def _compute_source_targets(
    bucket_counts: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until no further source reaches its cap.
    """
    weights = weights.groupBy(F.struct("source").alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = bucket_counts.groupBy("key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources = sources.join(weights, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = materialize(sources, "source-sizes")

    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "key",
                "source_size",
                F.least(F.col("weight") * level, cap).alias("target"),
            )
        level = next_level
