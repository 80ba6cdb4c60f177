"""Reference DuckDB SQL that the tests compare query results against. It is not designed to scale.

``sql/<name>.sql`` selects from the input tables and from other files in that folder, which it declares as
dependencies in a ``-- uses: a, b`` line.
"""

import functools
import re
from collections.abc import Mapping
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


@functools.cache
def defined_names() -> frozenset[str]:
    """Return the names of all SQL definitions."""
    return frozenset(file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir())


def _resolve_dependencies(name: str, overrides: Mapping[str, str]) -> dict[str, str]:
    """Return the SQL for a definition and its dependencies in topological order, with the definition last."""
    sql = overrides.get(name) or (_SQL_FOLDER / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    sql_by_name = {}
    for line in re.findall(r"^ *-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _resolve_dependencies(dependency, overrides)
    return sql_by_name | {name: sql}


def build_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained statement over the input tables. ``overrides`` replace the SQL files of the same name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, overrides or {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
