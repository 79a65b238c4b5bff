"""Greedy maximum coverage over a frequency table of item sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.expressions import nested_literal
from tallylake.functions.stats import percent
from tallylake.operators.frequencies import sum_counts_by
from tallylake.sources.storage import materialize


def greedy_cover(item_sets: DataFrame, group_col: str, max_steps: int) -> DataFrame:
    """In each group, repeatedly select the item that covers the most uncovered rows.

    ``item_sets`` is a frequency table of ``items`` arrays in a few named groups. Ties go to the smaller item.
    Returns the group, ``step``, ``item``, ``newly_reached`` and the cumulative ``reached_pct``.
    Each step aggregates the materialized input once and collects one item per group to the driver.
    """
    item_sets = materialize(item_sets, "item-sets")
    chosen_by_group: dict[str, list[str]] = {}
    for _ in range(max_steps):
        uncovered = item_sets.filter(
            _first_covering_step(_chosen_items(group_col, chosen_by_group)).isNull()
        )
        gains = sum_counts_by(
            uncovered.withColumn("item", F.explode("items")), group_col, "item"
        )
        best_items = (
            gains.groupBy(group_col)
            .agg(F.min_by("item", F.struct(-F.col("total"), "item")))
            .collect()
        )
        if not best_items:
            break
        for group_name, item in best_items:
            chosen_by_group.setdefault(group_name, []).append(item)

    chosen = _chosen_items(group_col, chosen_by_group)
    group_window = Window.partitionBy(group_col)
    coverage = sum_counts_by(
        item_sets.withColumn("step", _first_covering_step(chosen)),
        group_col,
        "step",
        name="newly_reached",
    )
    running_total = F.sum("newly_reached").over(
        group_window.orderBy(F.asc_nulls_last("step"))
    )
    return (
        coverage.withColumn(
            "reached_pct",
            percent(running_total, F.sum("newly_reached").over(group_window)),
        )
        .filter(F.isnotnull("step"))
        .select(
            group_col,
            "step",
            F.try_element_at(chosen, "step").alias("item"),
            "newly_reached",
            "reached_pct",
        )
    )


def _chosen_items(group_col: str, chosen_by_group: dict[str, list[str]]) -> Column:
    """Look up the items chosen for the row's group."""
    return F.try_element_at(
        nested_literal(chosen_by_group, "map<string,array<string>>"), group_col
    )


def _first_covering_step(chosen: Column) -> Column:
    """Return the first step whose chosen item is in the row's ``items``, or null if there is none."""
    return F.array_position(chosen, F.get(F.array_intersect(chosen, "items"), 0)).cast(
        "int"
    )
