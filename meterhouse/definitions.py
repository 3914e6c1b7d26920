"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the ``sql`` folder next to the query's code and reads the input tables by name.
They favour clarity over speed, share no code with the Spark jobs, and provide the expected results
in tests. A ``{{name}}`` placeholder expands to another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the fully expanded reference SQL for a query."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with that definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])})", statement
    )
