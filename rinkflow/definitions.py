"""Reference SQL definitions that the tests compare job output against.

Each definition is a `sql/<name>.sql` file next to the job's code, written in the DuckDB dialect over
views named after the input tables. They favour readability over scalability. A `-- uses: a, b`
directive includes other definitions as CTEs. A `-- given a: <query>` directive defines the CTE `a`
for everything that follows, shadowing any input table of that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_TABLE_DIRECTIVE_PATTERN = re.compile(r"^-- (?:uses|given (\w+)): (.+)$", re.MULTILINE)


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions, covering both jobs and shared steps."""
    return sorted(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained statement, with its dependencies as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = []
    for cte_name, body in _TABLE_DIRECTIVE_PATTERN.findall(sql):
        if cte_name:
            ctes.append(f"{cte_name} AS ({body})")
        else:
            ctes += (
                f"{dep} AS (\n{build_sql_definition(dep)})" for dep in body.split(", ")
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
