"""Reference definitions of job results in plain DuckDB SQL, used as documentation and as test oracles.

The queries live in the `sql` directories next to the jobs, each named after what it computes. A query
can read other queries as tables by declaring them as dependencies: `-- uses: first, second`.
Declaring `other as first` makes all of the query's dependencies read `other` instead of `first`.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files(*folders: Path) -> dict[str, Path]:
    """Map query names to the SQL files under the given directories, defaulting to this package."""
    return {
        path.stem: path
        for folder in folders or [Path(__file__).parent]
        for path in sorted(folder.rglob("*.sql"))
    }


def build_standalone_sql(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Build a query with its dependencies inlined as CTEs, so that it reads only the input tables."""
    files = files or find_definition_files()
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        query_name, _, alias = entry.partition(" as ")
        if (alias or query_name) in ctes:
            return
        sql = files[query_name].read_text(encoding="utf-8")
        dependencies = [
            dependency
            for line in _USES_PATTERN.findall(sql)
            for dependency in line.split(", ")
        ]
        # An alias must not leak out of its query, so the aliased and declaring queries each get their own scope.
        if alias or (
            query_name != name
            and any(" as " in dependency for dependency in dependencies)
        ):
            sql, dependencies = build_standalone_sql(query_name, files), []
        for dependency in dependencies:
            add_cte(dependency)
        ctes[alias or query_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
