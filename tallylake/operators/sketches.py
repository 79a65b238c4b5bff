"""Sketch-based summaries of high-cardinality columns that avoid shuffling the raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.frequencies import count_by

SKETCH_BITS = 14


def distinct_cube(
    df: DataFrame, dimensions: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``total`` and approximate ``distinct`` counts of non-null values for every subset of dimensions.

    ``rolled_up`` is the bitmask of the omitted dimensions. Sketches are built once, at the finest
    grain, and unioned for subtotals. A theta sketch keeps the smallest hashes, so it is exact up to
    ``2 ** SKETCH_BITS`` values, has a standard error below 1% beyond that, and is unaffected by
    row order or duplicates.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    base_sketches = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("total"),
            F.theta_sketch_agg(F.xxhash64(value_col), SKETCH_BITS).alias("sketch"),
        )
    )
    return base_sketches.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("total").alias("total"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
            "distinct"
        ),
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_percent: int) -> DataFrame:
    """Find the values that make up at least ``min_percent`` of each string column's non-null values.

    Returns ``column_name``, ``value``, its ``total`` and the column's non-null count (``filled``). The first
    pass finds at most ``200 / min_percent`` candidates per column, with no false negatives; the
    second computes exact counts for those candidates only.
    """
    frequent_items = (
        df.freqItems(list(columns), min_percent / 200)
        .toDF(*columns)
        .unpivot([], list(columns), "name", "items")
    )
    candidates = frequent_items.select("name", F.explode("items").alias("candidate"))
    cells = df.unpivot([], list(columns), "column_name", "cell").filter(
        F.isnotnull("cell")
    )
    join_condition = (F.col("column_name") == F.col("name")) & (
        F.col("cell") == F.col("candidate")
    )
    joined = cells.join(F.broadcast(candidates), join_condition, "left")
    counts = count_by(joined, "column_name", F.col("candidate").alias("value"))
    counts = counts.withColumn(
        "filled", F.sum("total").over(Window.partitionBy("column_name"))
    )
    return counts.filter(
        F.isnotnull("value") & (F.col("total") * 100 >= F.col("filled") * min_percent)
    )
