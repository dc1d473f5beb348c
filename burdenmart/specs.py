"""Reference SQL for job outputs, used as documentation and to validate the jobs with DuckDB.

The statements live in `sql/` directories next to the jobs, which never run them. A statement
declares its dependencies with `-- uses: a, b`; an alias like `a as raw_sih` shadows an input table.
Dependencies in `-- encloses: c` become self-contained subqueries, so their aliases stay local.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_ENCLOSES_PATTERN = re.compile(r"^-- encloses: (.+)$", re.MULTILINE)


def spec_sql(name: str) -> str:
    """Build a single query over the input tables from the named statement and its dependencies."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def spec_names() -> set[str]:
    """Return all statement names. A statement named after a job specifies its full output."""
    return set(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_ctes(reference: str) -> dict[str, str]:
    name, _, alias = reference.strip().partition(" as ")
    sql = _load_statements()[name]
    subqueries = (
        item.strip()
        for line in _ENCLOSES_PATTERN.findall(sql)
        for item in line.split(",")
    )
    ctes = {subquery: f"{spec_sql(subquery)}\n" for subquery in subqueries}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            ctes |= _resolve_ctes(dependency)
    return ctes | {alias or name: sql}
