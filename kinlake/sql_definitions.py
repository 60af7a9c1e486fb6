"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each package keeps them in its ``sql`` directory. They are written for clarity, not speed: they document the
expected results, and the tests validate the Spark jobs against them. A file declares its dependencies in a
line such as ``-- uses: sessions, dated_messages``.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> set[str]:
    """Return the names of all definitions, including shared intermediate tables."""
    return {path.stem for path in PACKAGE_FOLDER.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load the named definition as a single SQL statement over the source tables."""
    return with_dependencies(_text(name))


def with_dependencies(statement: str) -> str:
    """Return the statement with all of its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})" for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _text(name: str) -> str:
    path = next(PACKAGE_FOLDER.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL definition named {name}.")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order."""
    direct_deps = [
        name.strip()
        for line in USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_text(name)), name)
        )
    )
