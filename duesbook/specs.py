"""Reference SQL specs that define the expected results of the named queries.

Each ``<name>.sql`` is stored next to the code it describes and is written for DuckDB over the raw tables, without
optimizing for scale. The tests validate the Spark jobs against these specs. A ``-- uses: a, b`` line makes the
named specs available as CTEs.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    return name in _FILES


def spec_sql(name: str) -> str:
    """Build a single query for the spec ``name``, with all its dependencies as CTEs."""
    statements = {}

    def collect_statements(spec_name: str) -> None:
        sql = _FILES[spec_name].read_text(encoding="utf-8")
        for line in _USES.findall(sql):
            for dependency in line.split(", "):
                collect_statements(dependency)
        statements.setdefault(spec_name, sql)

    collect_statements(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
