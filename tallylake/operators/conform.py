"""Schema inference, alignment and validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallylake.functions.casts import safe_cast, compatible_type_mask, narrowest_type

_DOUBLE_DIGITS = 15
_NUMERIC_CODE_PATTERN = r"\A(?:\+|-?0[0-9]|-0\z)"


def conform(
    df: DataFrame, source_columns: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly; ``source_columns`` maps target to source names.

    A column is null if it is unmapped or its source is missing from ``df``. Enforcing the types here
    prevents a later union from widening them based on each input's stored types.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column:
        source_col = source_columns.get(field.name)
        if source_col not in source_types:
            return F.lit(None).cast(field.dataType)
        return safe_cast(F.col(source_col), source_types[source_col], field.dataType)

    return df.select(*(cast_field(field).alias(field.name) for field in schema))


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the narrowest type that can represent all of its values.

    A single incompatible value keeps a column as string. So does a number whose cast would be lossy: leading
    zeros or a plus sign, as in postal codes and telephone numbers, or more digits than a double holds.
    Inference scans ``df`` once, so it should be materialized.
    """
    cells = df.select(
        F.posexplode(F.array(*columns).cast("array<string>")).alias("place", "cell")
    )
    type_mask = F.when(F.col("cell").rlike(_NUMERIC_CODE_PATTERN), 0).otherwise(
        compatible_type_mask(F.col("cell"))
    )
    column_stats = cells.groupBy("place").agg(
        narrowest_type(F.bit_and(type_mask)), F.max(F.length("cell"))
    )
    target_types = {
        columns[index]: (
            "timestamp_ntz" if inferred_type == "timestamp" else inferred_type
        )
        for index, inferred_type, max_length in column_stats.collect()
        if inferred_type != "double" or max_length <= _DOUBLE_DIGITS
    }
    return df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in target_types.items()}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` listing every mismatch unless ``df`` has exactly the schema's columns and types."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'no such column')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise ValueError("unexpected schema; " + "; ".join(mismatches))
