"""Reference SQL queries that specify each job's expected output, in DuckDB's dialect.

Each query lives in the `sql` folder next to its job and favours readability over scalability. The
tests compare every job with its reference query. A `-- uses: a, b as c` directive makes the
queries a and b available as CTEs named a and c.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def sql_spec(name: str) -> str:
    """Return the named query over the input tables, with its dependencies inlined as CTEs."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    query = path.read_text(encoding="utf-8")
    ctes = []
    for dependency in (
        entry for line in _USES_DIRECTIVE.findall(query) for entry in line.split(", ")
    ):
        spec_name, _, alias = dependency.partition(" as ")
        ctes.append(f"{alias or spec_name} AS (\n{sql_spec(spec_name)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
