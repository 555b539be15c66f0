"""Reference ``.sql`` statements that define the expected query results, in DuckDB's dialect.

They favour clarity over speed and are independent of the Spark code they validate.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    """Read ``<name>.sql`` and expand its subquery placeholders."""
    return expand_subqueries(STATEMENTS[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return _PLACEHOLDER_PATTERN.sub(lambda match: f"({statement(match[1])})", sql)
