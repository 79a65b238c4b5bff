"""Deterministic sampling: exact stratified sampling and the Poisson bootstrap.

All randomness comes from hashing the data, so reruns and retried tasks produce the same samples.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.frequencies import count_by, with_group_total
from tallylake.operators.joins import null_safe_join
from tallylake.sources.storage import materialize


def file_position(table: DataFrame) -> Column:
    """Return a key that uniquely identifies each row of a Parquet table, even duplicates, without a shuffle.

    Partition directories reuse file names, so the key includes the path. It is relative, so the table can be moved.
    """
    root = os.path.commonprefix(
        [re.split("/+", path)[:-1] for path in table.inputFiles()]
    )
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]*/+){{{len(root)}}}", ""
    )
    return F.struct(relative_path.alias("path"), "_metadata.row_index")


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: Fraction,
    row_key: Column,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(fraction * n)`` of each stratum's n rows and add a sampling ``weight``.

    ``row_key`` must be unique within a stratum. The rows with the lowest hash-based sort keys are
    selected. To avoid sorting a whole stratum, a histogram of the hashes locates the bucket containing
    the cutoff. Only that bucket is ranked, and all rows are then filtered by the cutoff key.
    """
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), *strata, row_key).alias("number"), row_key.alias("row")
    )
    keyed = df.withColumn("_ticket", sort_key)
    bucketed_keys = keyed.select(
        *strata, "_ticket", _bucket(F.col("_ticket.number"), fraction).alias("_bucket")
    )

    stratum_window = Window.partitionBy(*strata)
    buckets = (
        count_by(bucketed_keys, *strata, "_bucket")
        .withColumn("size", F.sum("total").over(stratum_window))
        .withColumn(
            "below",
            F.sum("total").over(stratum_window.orderBy("_bucket")) - F.col("total"),
        )
    )
    sample_size = F.expr(
        f"(size * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )
    cutoff_rank = sample_size - F.col("below")
    cutoff_buckets = buckets.filter(cutoff_rank.between(1, F.col("total"))).select(
        *strata,
        "_bucket",
        cutoff_rank.alias("needed"),
        (F.col("size") / sample_size).alias("weight"),
    )

    candidates = null_safe_join(
        bucketed_keys, materialize(cutoff_buckets, "last-buckets"), [*strata, "_bucket"]
    )
    ranked = candidates.withColumn(
        "place", F.row_number().over(stratum_window.orderBy("_ticket"))
    )
    cutoffs = ranked.filter(F.col("place") == F.col("needed")).select(
        *strata, F.col("_ticket").alias("_last"), "weight"
    )
    sampled = null_safe_join(keyed, materialize(cutoffs, "cutoffs"), strata).filter(
        F.col("_ticket") <= F.col("_last")
    )
    return sampled.select(*df.columns, "weight")


def bootstrap_mean(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_resamples: int,
    min_group_size: int,
    seed: int = 0,
) -> DataFrame:
    """Return ``total``, ``mean`` and the 95% percentile interval (``ci_low``, ``ci_high``) for each group.

    ``histogram`` is a frequency table keyed by ``keys`` and ``value_col``. Groups smaller than
    ``min_group_size`` are dropped. The Poisson bootstrap draws each row Poisson(1) times, so n rows with the
    same value are drawn Poisson(n) times in total. The cost therefore scales with distinct values, not rows.
    """

    @F.arrow_udf("array<bigint>")
    def draw_poisson_counts(seeds: pa.Array, totals: pa.Array) -> pa.Array:
        bins = zip(seeds.to_numpy().view(np.uint64), totals.to_numpy())
        counts = [
            np.random.default_rng(bin_seed).poisson(total, num_resamples)
            for bin_seed, total in bins
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    large_groups = with_group_total(histogram, keys, "size").filter(
        F.col("size") >= min_group_size
    )
    # Resample 0 is the original data.
    resample_counts = F.concat(
        F.array("total"),
        draw_poisson_counts(F.xxhash64(F.lit(seed), *keys, value_col), "total"),
    )
    means = (
        large_groups.select(
            *keys,
            "size",
            value_col,
            F.posexplode(resample_counts).alias("resample", "copies"),
        )
        .groupBy(*keys, "size", "resample")
        .agg(
            F.try_divide(
                F.sum(F.col(value_col) * F.col("copies")), F.sum("copies")
            ).alias("mean")
        )
    )
    interval = F.percentile(
        F.when(F.col("resample") > 0, F.col("mean")), [0.025, 0.975]
    )
    return means.groupBy(*keys, F.col("size").alias("total")).agg(
        F.min_by("mean", "resample").alias("mean"),
        interval[0].alias("ci_low"),
        interval[1].alias("ci_high"),
    )


def _bucket(hash_value: Column, fraction: Fraction) -> Column:
    """Map a 64-bit hash to one of about 50 ordered buckets that narrow towards the expected cutoff.

    For n rows, the actual cutoff is about sqrt(n) rows from the expected one, so its bucket holds about that many.
    """
    offset = (hash_value / 2.0**64 + 0.5 - float(fraction)) * 2.0**36
    return (F.signum(offset) * F.log1p(F.abs(offset))).cast("int")
