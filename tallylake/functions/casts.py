"""Strict casts between strings and typed values.

Spark's built-in casts accept many more formats, and either fail or return null depending on ANSI mode.
These return null for invalid input regardless of the session configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Candidate types for inference, narrowest first; each maps to one bit of a type mask.
NUMERIC_TYPES = ("int", "bigint", "double")
INFERRED_TYPES = (*NUMERIC_TYPES, "boolean", "date", "timestamp")


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to the target type, returning null instead of failing on invalid input.

    Casts to integral types truncate the fractional part of numbers and plain decimal strings.
    Integer-valued floats are cast to strings without an exponent or trailing ``.0``.
    """
    if source_type == target_type:
        return value
    if isinstance(target_type, IntegralType) and not isinstance(
        source_type, NumericType
    ):
        return F.regexp_extract(
            value.cast("string"), r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z", 1
        ).try_cast(target_type)
    if isinstance(target_type, StringType) and isinstance(source_type, FractionalType):
        rounded = value.try_cast("decimal(38,0)")
        return F.when(rounded == value, rounded.cast(target_type)).otherwise(
            value.cast(target_type)
        )
    return value.try_cast(target_type)


def parse_day_first_timestamp(text: Column) -> Column:
    """Strictly parse ``dd/MM/yyyy HH:mm:ss`` into a ``timestamp_ntz``; null for invalid input."""
    pattern = rf"\A([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ({_TIME_PATTERN})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$2-$1 $4").try_cast("timestamp_ntz"),
    )


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the ``INFERRED_TYPES`` compatible with the text. Aggregate masks with ``bit_and``."""

    def to_mask(*type_names: str) -> int:
        return sum(1 << INFERRED_TYPES.index(name) for name in type_names)

    integer_mask = (
        F.when(text.try_cast("int").isNotNull(), to_mask("int", "bigint", "double"))
        .when(text.try_cast("bigint").isNotNull(), to_mask("bigint", "double"))
        .otherwise(to_mask("double"))
    )
    is_valid_date = F.substring(text, 1, 10).try_cast("date").isNotNull()
    is_boolean = (F.octet_length(text) <= 5) & text.rlike(r"(?i)\A(?:true|false)\z")
    # Fast path: most cells are words, which sort after digits and can skip the numeric and date regexes.
    return (
        F.when(text >= ":", F.when(is_boolean, to_mask("boolean")).otherwise(0))
        .when(text.rlike(r"\A[+-]?[0-9]+\z"), integer_mask)
        .when(text.rlike(r"\A[+-]?[0-9]+\.[0-9]+\z"), to_mask("double"))
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z") & is_valid_date, to_mask("date"))
        .when(
            text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z") & is_valid_date,
            to_mask("timestamp"),
        )
        .when(text.isNotNull(), 0)
    )


def mask_has_type(mask: Column, type_name: str) -> Column:
    """Return whether a mask from ``compatible_type_mask`` includes the given type."""
    return F.bit_get(mask, F.lit(INFERRED_TYPES.index(type_name))) == 1


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type's name from a ``compatible_type_mask`` mask, or ``string`` if it is 0 or null."""
    return F.coalesce(
        *(F.when(mask_has_type(mask, name), name) for name in INFERRED_TYPES),
        F.lit("string"),
    )
