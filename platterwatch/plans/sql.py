"""DuckDB reference SQL for the predefined queries, written against views named after the input tables."""

import re
from functools import cache
from importlib.resources import files

_ROOT = files("platterwatch.plans")
_SHARED_VIEWS_FOLDER = "views"


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements in the query packages."""
    return set(_read_statements())


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and prepend the shared views it depends on as CTEs."""
    statement = _read_statements()[name]
    views = _read_sql_files(_SHARED_VIEWS_FOLDER)
    dependencies: list[str] = []

    def resolve_dependencies(sql: str) -> None:
        for view in sorted(views.keys() & re.findall(r"\w+", sql)):
            if view not in dependencies:
                resolve_dependencies(views[view])
                dependencies.append(view)

    resolve_dependencies(statement)
    ctes = ",\n".join(f"{view} AS (\n{views[view]})" for view in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def _read_statements() -> dict[str, str]:
    folders = (
        entry.name
        for entry in _ROOT.iterdir()
        if entry.is_dir() and entry.name != _SHARED_VIEWS_FOLDER
    )
    return {
        name: statement
        for folder in folders
        for name, statement in _read_sql_files(folder).items()
    }


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    entries = (
        entry for entry in (_ROOT / folder).iterdir() if entry.name.endswith(".sql")
    )
    return {entry.name.removesuffix(".sql"): entry.read_text() for entry in entries}
