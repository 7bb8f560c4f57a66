"""DuckDB SQL of the results expected from the jobs, one file per job in ``sql/``.

Tables that several queries build on are written once, in ``sql/shared/``.  A
query names the files it needs, in order, in a comment line ``-- with: a, b``.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent / "sql"


def complete(sql: str) -> str:
    """``sql`` with the shared tables that it names in front of its own."""
    named = re.search(r"^-- with: (.+)\n", sql, re.MULTILINE)
    if not named:
        return sql
    shared = ",\n".join((FOLDER / "shared" / f"{name}.sql").read_text().rstrip() for name in named[1].split(", "))
    own = sql[named.end():]
    return f"WITH {shared}" + (",\n" + own.removeprefix("WITH ") if own.startswith("WITH ") else "\n" + own)


def read_queries() -> dict[str, str]:
    """Complete SQL by job name."""
    return {path.stem: complete(path.read_text()) for path in sorted(FOLDER.glob("*.sql"))}
