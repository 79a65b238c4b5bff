"""Ridge regression on categorical factors, one model per group, from aggregated normal equations.

MLlib fits one model per job. Here all groups share one scan, and identical rows are pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frequencies import sum_counts_by, with_group_total
from tallylake.sources.storage import materialize

INTERCEPT = "intercept"


def ridge_on_factors(
    counts: DataFrame,
    group_col: str,
    factors: Sequence[str],
    min_percent: int = 1,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge model per group, one-hot encoding the factor levels found in at least ``min_percent`` of its rows.

    ``counts`` is a frequency table keyed by the non-null string column ``group_col`` and the factors, with the
    outcome sum in ``outcome``. Coefficients are penalised; the intercept is not. Returns the group,
    ``factor``, ``answer``, ``total`` and ``coefficient``; the intercept has an empty answer.

    A factor has at most ``100 / min_percent`` indicators. This bounds the size of the broadcast and of
    the linear system each task solves, regardless of the number of rows or rare levels.
    """
    counts = materialize(counts, "factor-cells")
    levels = sum_counts_by(
        counts.unpivot([group_col, "total"], list(factors), "factor", "answer"),
        group_col,
        "factor",
        "answer",
    )
    levels = with_group_total(levels, [group_col, "factor"], "base")
    frequent_levels = levels.where(F.col("total") * 100 >= F.col("base") * min_percent)
    levels_by_group = frequent_levels.groupBy(group_col).agg(
        *(
            F.collect_list(F.when(F.col("factor") == name, F.col("answer"))).alias(
                f"_kept_{name}"
            )
            for name in factors
        )
    )
    encoded = counts.join(F.broadcast(levels_by_group), group_col, "left").withColumns(
        {
            name: F.when(F.array_contains(f"_kept_{name}", F.col(name)), F.col(name))
            for name in factors
        }
    )
    sums = (F.sum("total").alias("total"), F.sum("outcome").alias("outcome"))
    design = (
        encoded.groupBy(group_col, *factors).agg(*sums).withColumn(INTERCEPT, F.lit(""))
    )

    blocks = list(combinations_with_replacement([INTERCEPT, *factors], 2))
    stack_args = [
        arg for block in blocks for name in block for arg in (F.lit(name), F.col(name))
    ]
    entry_keys = ["factor", "answer", "other_factor", "other_answer"]
    products = design.select(
        group_col,
        "total",
        "outcome",
        F.stack(F.lit(len(blocks)), *stack_args).alias(*entry_keys),
    )
    gram = products.dropna(subset=entry_keys).groupBy(group_col, *entry_keys).agg(*sums)

    def solve_normal_equations(entries: pd.DataFrame) -> pd.DataFrame:
        terms = entries[entries["factor"] == entries["other_factor"]].sort_values(
            entry_keys
        )
        index = pd.MultiIndex.from_frame(terms[entry_keys[:2]])
        rows = index.get_indexer(pd.MultiIndex.from_frame(entries[entry_keys[:2]]))
        columns = index.get_indexer(pd.MultiIndex.from_frame(entries[entry_keys[2:]]))
        matrix = np.zeros((len(index), len(index)))
        matrix[rows, columns] = matrix[columns, rows] = entries["total"]
        matrix += np.diag(penalty * (terms["factor"] != INTERCEPT))
        return terms[[group_col, "factor", "answer", "total"]].assign(
            coefficient=np.linalg.solve(matrix, terms["outcome"])
        )

    schema = f"{group_col} string, factor string, answer string, total bigint, coefficient double"
    return gram.groupBy(group_col).applyInPandas(solve_normal_equations, schema)
