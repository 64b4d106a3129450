"""Jobs: each reads the tables of a source folder and runs one operator chain.

Beside the jobs lie ``<job>.sql`` files: DuckDB statements over the same
tables (registered as views under their names) stating what the job returns
with its default parameters, used as independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str | None:
    """The DuckDB statement describing job ``name``'s default result, if any."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
