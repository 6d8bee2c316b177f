"""Reference SQL (DuckDB dialect) for queries whose result SQL can state directly.

Each statement reads the feed tables registered as views under their own names
and is kept in its own ``.sql`` file beside this module, named for the query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file shipped with the library."""
    if not _HERE.exists():
        return {}
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
