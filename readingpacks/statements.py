"""Reference SQL, in DuckDB's dialect, that specifies each job's output. Tests check each job against its statement.

Statements live in the ``sql`` folder next to their job and query the input tables by name. A statement can also
query other statements as tables by declaring them on a line that starts with ``-- uses:``.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = [
    files(__package__) / package / "sql" for package in ("plans", "streaming")
]
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return any((folder / f"{name}.sql").is_file() for folder in _SQL_FOLDERS)


def _read_sql(name: str) -> str:
    for folder in _SQL_FOLDERS:
        if (file := folder / f"{name}.sql").is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(name)


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` as a single query with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load the named statement as a runnable query with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))
