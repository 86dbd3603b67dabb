"""Reference implementations of the queries in DuckDB SQL, over the same tables.

The definitions favour readability over speed; the tests compare the Spark results against them.
In a SQL file, ``$name`` expands to the definition of that name as a subquery.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def has(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load(name: str) -> str:
    """Load a SQL definition as one statement, recursively inlining its ``$name`` references."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load(match[1])})", sql)
