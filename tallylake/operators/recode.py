"""Replace values in several columns of a large DataFrame using a single lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frequencies import count_by
from tallylake.operators.joins import salted_join
from tallylake.sources.storage import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 100


def recode(
    df: DataFrame,
    replacements: DataFrame,
    key: str,
    columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace the listed values in the string columns, preserving all other values and the row count.

    ``replacements`` has four columns: ``key``, a column name, an old value and its new value, and is
    unique on the first three. A column's replacements are broadcast if their estimated size fits
    ``broadcast_bytes``, which avoids shuffling ``df``. Otherwise the join salts its hot keys.
    """
    replacements = materialize(
        replacements.toDF(key, "_column", "_old", "_new"), "replacements"
    )
    row_bytes = F.octet_length("_old") + F.octet_length("_new") + _ROW_OVERHEAD_BYTES
    lookup_sizes = replacements.agg(
        *(F.sum(F.when(F.col("_column") == name, row_bytes)) for name in columns)
    ).first()

    recoded = df
    for name, size_bytes in zip(columns, lookup_sizes):
        if size_bytes is None:
            continue
        lookup = replacements.filter(F.col("_column") == name).select(
            key, F.col("_old").alias(name), "_new"
        )
        if size_bytes <= broadcast_bytes:
            joined = recoded.join(F.broadcast(lookup), [key, name], "left")
        else:
            joined = salted_join(
                recoded, lookup, [key, name], "left", key_sizes=count_by(df, key, name)
            )
        recoded = joined.withColumn(name, F.coalesce("_new", name)).select(*df.columns)
    return recoded
