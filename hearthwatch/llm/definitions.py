"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """List the names of the functions in ``queries`` that have an exact SQL equivalent."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql_definition(query_name: str) -> str:
    """Load a query's reference SQL, which reads the same input tables as views."""
    return (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
