"""Named jobs: each reads a data folder and returns a DataFrame.

Some jobs ship a reference query in DuckDB SQL, stored beside their code as
``<job name>.sql`` and written independently of the Spark plan, to check
results on small data.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The DuckDB reference query of job ``name``, or None when it has none."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
