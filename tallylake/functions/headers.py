"""Expressions that turn raw CSV headers into unique, sanitized column names.

Headers are processed as column data because there may be millions of files, each with its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.expressions import evaluate_once

_QUOTED = r"""(?:'(?:[^'\\\n]|\\.)*+'|"(?:[^"\\\n]|\\.)*+")"""
_ITEM = (
    rf"(?:{_QUOTED}|[+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+|[1-9][0-9]*|0+)|None|True|False)"
)
_TUPLE = rf"\A\s*\(\s*{_ITEM}\s*,\s*({_ITEM})\s*(?:,\s*{_ITEM}\s*)*+,?\s*\)\s*\z"
_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8}|[0-7]{1,3}|[abfnrtv\\])"


def extract_tuple_label(header: Column) -> Column:
    """Extract the label from a ``('code', 'label', ...)`` or ``(1, 'label')`` header. Other headers are unchanged.

    The label keeps its quotes, and escape sequences become spaces; ``sanitize_column_name`` removes both.
    """
    label = F.regexp_replace(F.regexp_extract(header, _TUPLE, 1), _ESCAPE, " ")
    return F.when(header.rlike(_TUPLE), label).otherwise(header)


def sanitize_column_name(label: Column) -> Column:
    """Extract the label's ASCII alphanumeric tokens, lowercase them and join them with underscores.

    Accented letters act as separators, like punctuation: ``Opções?`` becomes ``op_es``.
    """
    return F.lower(
        F.array_join(F.regexp_extract_all(label, F.lit("[a-zA-Z0-9]+"), 0), "_")
    )


def deduplicate_names(names: Column) -> Column:
    """Make names unique, left to right, by appending the smallest unused suffix ``_N`` to each duplicate."""

    def append_unique_name(used_names: Column, name: Column) -> Column:
        candidates = F.transform(
            used_names, lambda _, index: F.concat_ws("_", name, index + 1)
        )
        unique_name = F.when(
            F.array_contains(used_names, name),
            F.array_except(candidates, used_names)[0],
        ).otherwise(name)
        return F.array_append(used_names, unique_name)

    return F.aggregate(names, F.array().cast("array<string>"), append_unique_name)


def column_names(headers: Column, is_tuple_style: Column) -> Column:
    """Derive column names from one file's headers. A header without letters or digits becomes ``col_N``."""

    def to_column_name(header: Column, index: Column) -> Column:
        sanitized = sanitize_column_name(
            F.when(is_tuple_style, extract_tuple_label(header)).otherwise(header)
        )
        return evaluate_once(
            sanitized,
            lambda text: F.when(text != "", text).otherwise(
                F.concat_ws("_", F.lit("col"), index + 1)
            ),
        )

    return deduplicate_names(F.transform(headers, to_column_name))
