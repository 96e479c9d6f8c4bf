"""Reference implementations of the named queries in DuckDB SQL.

They are written for clarity rather than scale, share no code with the Spark jobs, and expect each input table to be
registered as a view with the same name. A ``{{name}}`` placeholder expands to that file's SQL in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
