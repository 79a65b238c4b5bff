"""Raking (iterative proportional fitting): weights that match several known margins at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rake(
    cells: DataFrame, group_col: str, margin_cols: Sequence[str], num_iterations: int
) -> DataFrame:
    """Compute the per-row ``weight`` for each cell of a frequency table by ``group_col`` and ``margin_cols``.

    For every margin, the column ``<margin>_target`` holds the target total for the cell's value. Each
    iteration scales the weights to each margin in turn. Iterations run on a group's cells, whose number
    is bounded by the combinations of target values, regardless of the underlying row count.
    """
    margin_cols = list(margin_cols)
    columns = [group_col, *margin_cols, "total"]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(margin_cols)
        counts = pdf["total"].to_numpy(float)
        margins = [
            (pd.factorize(pdf[name])[0], pdf[f"{name}_target"].to_numpy(float))
            for name in margin_cols
        ]
        weights = np.ones(len(pdf))
        for _ in range(num_iterations):
            for codes, targets in margins:
                weights *= targets / np.bincount(codes, weights * counts)[codes]
        return pdf[columns].assign(weight=weights)

    return cells.groupBy(group_col).applyInPandas(
        fit, cells.select(*columns, F.lit(1.0).alias("weight")).schema
    )
