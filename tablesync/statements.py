"""Reference SQL statements for validating job output with DuckDB on small datasets.

Each statement is stored in the ``sql`` directory of its job's package. A ``-- uses: a, b`` line declares
dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """List the names of all statements, including those used only as dependencies."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    *ctes, (_, query) = _load_with_dependencies(name).items()
    if not ctes:
        return query
    cte_definitions = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes)
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


def _load_with_dependencies(name: str) -> dict[str, str]:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            dependencies |= _load_with_dependencies(dependency)
    return dependencies | {name: sql}
