"""End-to-end jobs composed from sources, operators and sinks.

Each ``<name>.sql`` file beside these modules states in plain SQL what the job
of that name returns; tests run it on DuckDB and compare.  ``{{name}}`` in a
file stands for the whole query of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_statement(name: str) -> str:
    """The SQL statement of ``name.sql`` with its ``{{included}}`` queries expanded."""
    text = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: sql_statement(m.group(1)), text)


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
