"""Reference SQL (DuckDB dialect) stating what each fact job returns.

The SQL reads the raw tables registered as views under their own names and
restates every rule of the Spark jobs independently, so tests can compare the
two engines' results. ``{name}`` inside a file stands for another file's query.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_STAGES = "case_report_stages"


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_][a-z0-9_]*)\}", lambda m: _body(m.group(1)), text)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    return (SQL_DIR / f"{_STAGES}.sql").read_text(encoding="utf-8") + _body(name)


def reference_sql_names() -> list[str]:
    """Every query with a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _STAGES)
