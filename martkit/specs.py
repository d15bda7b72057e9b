"""Reference DuckDB queries that define each job's expected output, written for clarity rather than scale.

The queries live in each package's `sql` folder and read the raw tables by name in a UTC session. Jobs never
run them; tests compare job output against them. A `-- uses: a, b` line includes other queries as CTEs of
the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_spec_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_spec(name: str) -> str:
    """Load the named query with its dependencies inlined as CTEs."""
    return inline_dependencies(find_spec_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    spec_files, dependencies = find_spec_files(), {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name for line in USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            dependency_sql = spec_files[name].read_text(encoding="utf-8")
            collect_dependencies(dependency_sql)
            dependencies.setdefault(name, dependency_sql)

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
