"""Reference DuckDB queries in `sql/` that define the expected output of the plans. They are not optimized for scale.

The queries read each table through a view of the same name. `${name}` expands to the query in `sql/name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_specification(name: str) -> bool:
    """Return whether a reference query with the given name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_specification(name: str) -> str:
    """Load the named reference query, recursively inlining its dependencies as subqueries."""
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_specification(match[1])})", query
    )
