"""Expressions that parse a column of CSV text into records and cells.

Spark's CSV reader applies one header to all files and does not expose a record's actual cell count,
while every delivery here has its own header and may be ragged. The dialect is RFC 4180: records
end in LF or CRLF, cells with a comma, quote or line break are quoted, and embedded quotes are
doubled. As in Spark's reader, a quote is a literal character in a cell that does not start with one.
Empty lines are skipped. The patterns use possessive quantifiers, so matching takes linear time and
constant stack space regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
# Matches unquoted text, quoted text, literal quotes and bare carriage returns, up to a line terminator.
_RECORD = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?+|"|\r(?!\n))++'
# Matches an optional leading quoted section, then everything up to the next comma.
_CELL = rf'((?:"{_QUOTED_CONTENT}")?+[^,]*+),'
_FULLY_QUOTED = rf'\A"{_QUOTED_CONTENT}"\z'
_UNCLOSED_QUOTE = rf'\A(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"|(?<=[^,\n])")*+"'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some exporters add."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def first_record(text: Column) -> Column:
    """Return the first record of the text, or null if it has none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def count_records(text: Column) -> Column:
    """Count the records in the text, including the header."""
    return F.regexp_count(text, F.lit(_RECORD))


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the last quoted cell is missing its closing quote."""
    return text.rlike(_UNCLOSED_QUOTE)


def split_blocks(text: Column, records_per_block: int) -> Column:
    """Split the text into blocks of ``records_per_block`` complete records; the last may have fewer."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{_RECORD}(?:\r?\n)*+){{1,{records_per_block}}}+"), 0
    )


def split_records(text: Column | str) -> Column:
    """Split the text into records, dropping the line terminators."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_cells(record: Column | str) -> Column:
    """Split a record into raw cells. Use ``cell_value`` to parse the ones you need."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL), 1)


def cell_text(cell: Column) -> Column:
    """Unquote a cell from ``split_cells`` and unescape its doubled quotes. Unquoted cells are unchanged."""
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.rlike(_FULLY_QUOTED), unquoted).otherwise(
        cell
    )


def cell_value(cell: Column) -> Column:
    """Parse a cell like ``cell_text``, but return null for an empty cell."""
    return F.when(~cell.isin("", '""'), cell_text(cell))
