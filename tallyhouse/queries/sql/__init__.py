"""Independent DuckDB SQL implementations of the queries, run against views named after the input tables.

A file can reference other files as CTEs by declaring them on its first line, e.g. `-- uses: enrich_postings`,
and can inline another file's SQL with a `{name}` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent

_DEPENDENCY_PREFIX = "-- uses:"


def load_statements(*folders: Path) -> dict[str, str]:
    """Load all SQL statements in the folders, keyed by name, with their dependencies resolved."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        first_line = templates[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
            if first_line.startswith(_DEPENDENCY_PREFIX)
            else []
        )
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*resolve_dependencies(direct_dep), direct_dep)
            )
        )

    def render_template(name: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: build_statement(match[1]), templates[name]
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{render_template(dep)})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{render_template(name)})"
            if ctes
            else render_template(name)
        )

    return {name: build_statement(name) for name in sorted(templates)}
