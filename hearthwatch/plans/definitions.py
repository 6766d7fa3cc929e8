"""Reference implementations of the plans in plain DuckDB SQL.

The queries read the same tables as views and favour readability over scalability, since they exist
to test the plans. A ``-- include name`` line is replaced with the contents of
``sql/shared/name.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE_PATTERN = re.compile(r"^-- include (\S+)\n", re.MULTILINE)


def list_sql_plans() -> list[str]:
    """List the names of the plans that have an exact SQL equivalent."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_plan_sql(plan_name: str) -> str:
    """Load a plan's SQL query with its includes expanded."""
    return expand_includes(_SQL_DIR / f"{plan_name}.sql")


def expand_includes(path: Path) -> str:
    """Read an SQL file and recursively expand its include directives."""
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: expand_includes(_SQL_DIR / "shared" / f"{match[1]}.sql"), sql
    )
