"""Reference SQL (DuckDB dialect) defining the expected result of each query.

The files live in the ``sql`` folder next to each query's code. Tests compare the Spark results against
them; no job depends on them. A ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FILES = {
    sql_file.name.removesuffix(".sql"): sql_file
    for package in ("plans", "jobs", "streaming")
    for sql_file in (files(__package__) / package / "sql").iterdir()
}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named statement, recursively inlining its placeholders as subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
