"""Simple DuckDB SQL reference queries used to validate the Spark jobs.

Each statement is a file in the ``sql`` directory of the package that implements it. Statements refer to
input tables by name and can include other statements with ``{{name}}`` placeholders.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a query's SQL with all referenced statements inlined."""
    return inline_statements(_SQL_FILES[name].read_text("utf-8"))


def inline_statements(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with that statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
