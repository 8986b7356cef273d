"""Reference SQL, written independently of the DataFrame code, that states what
several operators return.  The test suite runs it in DuckDB over the same
Parquet tables and compares the results.

Templates use ``${name}`` placeholders: ``${t1}``/``${t2}`` and other dates
become DATE literals, strings become quoted literals, and the name of another
reference query is replaced by that query's text so cohorts can be shared.
"""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _literal(value) -> str:
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    if value is None:
        return "NULL"
    text = str(value)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return f"DATE '{text}'"
    return "'" + text.replace("'", "''") + "'"


def reference_sql(name: str, **params) -> str:
    """The reference SQL of ``name`` with its parameters filled in."""
    text = (HERE / f"{name}.sql").read_text()

    def fill(match: re.Match) -> str:
        key = match.group(1)
        if key in params:
            return _literal(params[key])
        if (HERE / f"{key}.sql").exists():
            return "(" + reference_sql(key, **params) + ")"
        raise KeyError(f"{name}.sql needs parameter {key}")

    return _PLACEHOLDER.sub(fill, text)
