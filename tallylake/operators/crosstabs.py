"""Compute multiple two-way contingency tables in one scan and measure their strength of association."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.expressions import nested_literal
from tallylake.functions.stats import exact_product
from tallylake.operators.frequencies import sum_counts_by, count_by
from tallylake.operators.joins import null_safe_join
from tallylake.sources.storage import materialize

Pair = tuple[str, str]

_PAIR_POSITIONS_TYPE = "array<array<struct<pair:int,a:int,b:int>>>"


def crosstabs(df: DataFrame, group_col: str, pairs: Sequence[Pair]) -> DataFrame:
    """Cross-tabulate each pair of string columns over the rows where neither is null, omitting empty cells.

    Returns ``group_col``, the names ``column_a`` and ``column_b``, the values ``a`` and ``b``, the cell's
    ``total``, its marginal totals ``total_a`` and ``total_b``, and the table's ``table_total``, ``levels_a``
    and ``levels_b``.
    """
    keys = [group_col, "pair"]
    cells = materialize(_count_pairs(df, group_col, pairs), "crosstab-cells")
    margin_a = sum_counts_by(cells, *keys, "a", name="total_a")
    margin_b = sum_counts_by(cells, *keys, "b", name="total_b")
    table_stats = (
        margin_a.unionByName(margin_b, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("total_a").alias("table_total"),
            F.count("total_a").alias("levels_a"),
            F.count("total_b").alias("levels_b"),
        )
    )
    cells = null_safe_join(
        null_safe_join(
            null_safe_join(cells, margin_a, [*keys, "a"]), margin_b, [*keys, "b"]
        ),
        table_stats,
        keys,
    )
    column_names = nested_literal(list(pairs), "array<array<string>>")[F.col("pair")]
    return cells.withColumns(
        {"column_a": column_names[0], "column_b": column_names[1]}
    ).drop("pair")


def association(cells: DataFrame, group_col: str) -> DataFrame:
    """Compute Pearson's ``chi_square`` and ``cramers_v`` for each contingency table from ``crosstabs``.

    Empty cells are never generated: each contributes its expected count, and those sum to the
    table total minus the expected counts of the non-empty cells.
    """
    expected = F.col("total_a") / F.col("table_total") * F.col("total_b")
    table_stats = cells.groupBy(
        group_col, "column_a", "column_b", "table_total", "levels_a", "levels_b"
    ).agg(
        F.sum((F.col("total") - expected) ** 2 / expected).alias("from_filled"),
        F.sum(exact_product("total_a", "total_b")).alias("covered"),
    )
    empty_cell_products = exact_product("table_total", "table_total") - F.col("covered")
    min_dof = F.least("levels_a", "levels_b") - 1
    chi_square = F.when(
        min_dof > 0,
        F.col("from_filled")
        + empty_cell_products.cast("double") / F.col("table_total"),
    )
    return table_stats.withColumns(
        {
            "chi_square": F.coalesce(chi_square, F.lit(0.0)),
            "cramers_v": F.sqrt(
                F.try_divide(chi_square / F.col("table_total"), min_dof)
            ),
        }
    ).drop("from_filled", "covered")


def _count_pairs(df: DataFrame, group_col: str, pairs: Sequence[Pair]) -> DataFrame:
    """Count rows by ``group_col``, the ``pair`` index and the pair's values ``a`` and ``b``.

    Rows are pre-aggregated by three blocks of columns, each omitting a different third of the columns.
    Every pair lies within some block, so a row is counted three times regardless of the number of pairs.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    blocks = [
        [name for name in columns if name not in columns[offset::3]]
        for offset in range(3)
    ]
    positions: list[list[dict[str, int]]] = [[] for _ in blocks]
    for pair_index, (col_a, col_b) in enumerate(pairs):
        block = next(block for block in blocks if col_a in block and col_b in block)
        positions[blocks.index(block)].append(
            {"pair": pair_index, "a": block.index(col_a), "b": block.index(col_b)}
        )

    block_values = F.posexplode(F.array(*(F.array(*block) for block in blocks)))
    block_counts = count_by(
        df.select(group_col, block_values.alias("block", "values")),
        group_col,
        "block",
        "values",
    )
    paired = block_counts.select(
        "*", F.inline(F.get(nested_literal(positions, _PAIR_POSITIONS_TYPE), "block"))
    )
    cells = paired.withColumns({"a": F.get("values", "a"), "b": F.get("values", "b")})
    return sum_counts_by(cells.dropna(subset=["a", "b"]), group_col, "pair", "a", "b")
