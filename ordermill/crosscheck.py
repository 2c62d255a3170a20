"""Independent reference implementations of the queries in DuckDB SQL, for cross-checking results.

A package's `sql/<name>.sql` implements the query function of that name over the dataset's tables.
A file may select from any other file by its name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """List a SQL file's transitive dependencies in dependency order, followed by `name` itself."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    return [
        *(
            dep
            for source in sources
            if source in statements()
            for dep in _resolve_dependencies(source)
        ),
        name,
    ]


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{statements()[cte_name]}\n)"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
