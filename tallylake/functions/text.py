"""Expressions for answer text: blank handling, list parsing and spelling normalization."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces. Tabs and non-breaking spaces count as content."""
    return F.isnotnull(text) & (F.trim(text) != "")


def is_blank(text: Column | str) -> Column:
    """Return the negation of ``is_not_blank``; never null."""
    return ~is_not_blank(text)


def blank_to_null(name: str) -> Column:
    """Replace blank values in the column with null."""
    return F.when(is_not_blank(name), F.col(name))


def split_list_answer(answer: Column | str) -> Column:
    """Split a comma-separated list answer into trimmed items, keeping empty and duplicate items."""
    return F.transform(F.split(answer, r",\s*"), lambda item: F.trim(item))


def parse_distinct_options(answer: Column | str) -> Column:
    """Return a list answer's distinct, non-empty options, sorted by code point; null for null input."""
    return F.sort_array(F.array_distinct(F.array_remove(split_list_answer(answer), "")))


def empty_to_null(items: Column) -> Column:
    """Replace an empty array with null."""
    return F.when(F.array_size(items) > 0, items)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order; an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def normalize_spelling(text: Column | str) -> Column:
    """Strip accents, lowercase the text and trim whitespace, including non-breaking spaces.

    Spark has no built-in Unicode decomposition, so that step runs as an Arrow kernel. Apply this to
    distinct values rather than to every row.
    """

    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    normalized = F.lower(F.regexp_replace(decompose(text), r"[\u0300-\u036f]", ""))
    return F.btrim(normalized, F.lit(" \t\n\v\f\r\u00a0"))
