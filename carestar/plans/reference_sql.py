"""Plain-SQL statements of what several jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` file restates one job's result in portable SQL over the
stored tables, as tables named like the files.  They document the semantics in
a second form and let tests check the Spark plans against an independent
engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
