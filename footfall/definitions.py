"""Loader for the reference SQL definitions stored alongside the jobs.

Each definition is an unoptimised DuckDB query that specifies a job's expected output for the default
dates. The tests compare every job against its definition; the jobs themselves never execute them.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_definition(name: str) -> str:
    """Return the SQL of a definition with its includes expanded."""
    return expand_includes(definition_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named definition as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
