"""Frequent itemset mining by pattern growth over a frequency table of baskets.

MLlib's FP-growth does not support weights, so it would process every row. Here identical baskets are
aggregated first, so all later work scales only with the number of distinct baskets.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.stats import percent
from tallylake.operators.conform import union_by_name
from tallylake.operators.frequencies import sum_counts_by
from tallylake.session import get_shuffle_partitions
from tallylake.sources.storage import materialize, release_materialized

SUBSETS_PER_BASKET = 4_096


def frequent_itemsets(
    baskets: DataFrame,
    min_total: int,
    min_support: Fraction,
    subsets_per_basket: int = SUBSETS_PER_BASKET,
) -> DataFrame:
    """Return every set of ``items``, of any size, that meets both support thresholds, with its ``total`` and ``pct``.

    ``baskets`` is a frequency table of sorted, deduplicated ``items`` arrays. Each pass extends the frequent
    itemsets found so far by as many items as keeps a basket within ``subsets_per_basket`` candidates.
    That setting trades the number of passes against their size and never changes the result.
    """
    baskets = materialize(baskets, "baskets")
    num_baskets = baskets.agg(F.sum("total")).first()[0] or 0
    is_frequent = F.col("total") >= max(min_total, ceil(min_support * num_baskets))

    # The number of frequent items is at most the average basket size divided by min_support.
    singletons = sum_counts_by(
        baskets.select(F.explode("items").alias("item"), "total"), "item"
    ).filter(is_frequent)
    frequent_items = F.array_intersect(
        "items", singletons.agg(F.collect_list("item")).scalar()
    )
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("items"), frequent_items.alias("rest"), "total"
    )

    results, prev_materialized = [], baskets
    while True:
        prefixes = materialize(sum_counts_by(prefixes, "items", "rest"), "open-sets")
        release_materialized(prev_materialized)
        prev_materialized = prefixes
        max_suffix_size = prefixes.agg(F.max(F.array_size("rest"))).first()[0] or 0
        step = _max_step_within_budget(max_suffix_size, subsets_per_basket)
        # The input is small but expensive to expand, so repartition for parallelism regardless of its size.
        repartitioned = prefixes.repartition(
            get_shuffle_partitions(baskets.sparkSession), "items", "rest"
        )
        candidates = repartitioned.withColumn(
            "added", F.explode(_subsets(F.col("rest"), step))
        )
        candidates = candidates.withColumn("items", F.concat("items", "added"))
        results.append(sum_counts_by(candidates, "items").filter(is_frequent))
        if step >= max_suffix_size:
            return union_by_name(results).withColumn(
                "pct", percent("total", F.lit(num_baskets))
            )

        results[-1] = materialize(results[-1], "frequent-sets")
        last = F.element_at("added", -1)
        extendable = candidates.filter(
            (F.array_size("added") == step) & (last < F.element_at("rest", -1))
        )
        prefixes = extendable.join(results[-1], "items", "semi").withColumn(
            "rest", _items_after(F.col("rest"), last)
        )


def _max_step_within_budget(num_items: int, budget: int) -> int:
    """Return the maximum number of items that one pass can add within the subset budget; at least one."""
    sizes = range(1, min(num_items, budget.bit_length()) + 1)
    return max(
        1,
        sum(
            num_subsets <= budget
            for num_subsets in accumulate(comb(num_items, size) for size in sizes)
        ),
    )


def _subsets(items: Column, max_size: int) -> Column:
    """Generate all non-empty subsets of at most ``max_size`` items, preserving the array's order."""

    def extend_subsets(acc: Column, item: Column) -> Column:
        extendable = F.filter(acc, lambda subset: F.array_size(subset) < max_size)
        return F.concat(
            acc,
            F.array(F.array(item)),
            F.transform(extendable, lambda s: F.array_append(s, item)),
        )

    return F.aggregate(items, F.array().cast("array<array<string>>"), extend_subsets)


def _items_after(items: Column, last: Column) -> Column:
    return F.filter(items, lambda item: item > last)
