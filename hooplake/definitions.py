"""Loads the reference SQL (DuckDB dialect) that defines each query's expected result.

Definitions live in each package's `sql` folder. They share no code with the Spark jobs, so they serve as an
independent check: the tests run both and compare the results. A `-- uses: a, b` header on the first line
declares the other definitions that a statement references as tables.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def _read_sql(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is named {name}")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the transitive dependencies of `statement` as a name-to-SQL mapping, in topological order."""
    header = statement.lstrip().partition("\n")[0]
    dependencies: dict[str, str] = {}
    if header.startswith(_USES_PREFIX):
        for name in header.removeprefix(_USES_PREFIX).replace(",", " ").split():
            dependencies |= _resolve_dependencies(_read_sql(name)) | {
                name: _read_sql(name)
            }
    return dependencies


def inline_dependencies(statement: str) -> str:
    """Inline the dependencies of `statement` as CTEs, so that it reads only the lake tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def get_query_sql(name: str) -> str:
    """Return the executable SQL for the named query."""
    return inline_dependencies(_read_sql(name))


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
