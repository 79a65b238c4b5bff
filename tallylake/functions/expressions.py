"""General-purpose helpers for column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a small list or dict as a single constant, avoiding an expression tree with a node per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def nulls_last_key(values: Iterable[Column]) -> Column:
    """Build a sort key that orders by each value ascending, with nulls last."""
    return F.struct(*(field for value in values for field in (value.isNull(), value)))


def null_safe_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns that, unlike a plain hash, is sensitive to which ones are null."""
    return F.xxhash64(nulls_last_key(map(F.col, columns)))
