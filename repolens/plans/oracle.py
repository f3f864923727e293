"""Reference SQL (DuckDB) stating what the snapshot and mart jobs return.

Each query's SQL lives in ``sql/<query>.sql`` and reads the shared common table expressions of
``sql/snapshot_history.sql`` (staged rows, history, current state) or the input tables
directly.  Tests run these statements over the same Parquet tables and compare results with
the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = "snapshot_history"
_SHARED_NAMES = re.compile(r"\b(staged|history|current_state|parsed|timed)\b")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _body(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def statement(name: str) -> str:
    """The complete statement for query ``name``; ``{{other}}`` in it stands for another query's statement."""
    body = re.sub(r"\{\{(\w+)\}\}", lambda m: statement(m[1]), _body(_text(name)))
    if body.upper().startswith("WITH ") or not _SHARED_NAMES.search(body):
        return body
    return _text(SHARED).rstrip() + "\n" + body


def oracle_queries() -> dict[str, str]:
    """All reference statements by query name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != SHARED}
