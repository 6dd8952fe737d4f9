"""Reference SQL for each job's output, in the DuckDB dialect.

The statements live in the ``sql`` directory next to each job's code. Jobs never run them: they
serve as a concise specification, and the tests compare each job's output against its statement.
``{{name}}`` in a statement expands to the contents of ``name.sql`` in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def load_statement(name: str) -> str:
    """Load the expanded SQL for a job or shared subquery. Expects views named after the tables."""
    return expand_includes(STATEMENT_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the named statement."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
