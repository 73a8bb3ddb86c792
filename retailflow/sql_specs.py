"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each package keeps these specs in its `sql` folder. They define exactly what a query returns, and
the tests verify the Spark jobs against them. A spec named after a query defines its full result;
one with a longer name defines only the deterministic part of a result.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
# Views that many statements share, such as the decoded topics.
_SHARED_VIEWS_DIR = _PACKAGE / "sources" / "views"


def load_library_specs() -> dict[str, str]:
    return load_specs(_PACKAGE)


def load_specs(root: Path) -> dict[str, str]:
    """Load the SQL specs of the packages under `root` by name, inlining shared views as CTEs."""
    views = {
        path.stem: path.read_text() for path in sorted(_SHARED_VIEWS_DIR.glob("*.sql"))
    }
    return {
        path.stem: _with_views(path.read_text(), views)
        for path in root.glob("*/sql/*.sql")
    }


def _with_views(statement: str, views: dict[str, str]) -> str:
    dependencies = _resolve_view_dependencies(statement, views)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{views[name]})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> list[str]:
    """Return the views that a statement transitively depends on, in topological order."""
    dependencies = []
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
        if name in views:
            dependencies += [*_resolve_view_dependencies(views[name], views), name]
    return list(dict.fromkeys(dependencies))
