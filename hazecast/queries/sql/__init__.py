"""Reference DuckDB SQL for the queries, written for clarity rather than speed.

A file's ``-- uses:`` line lists its dependencies: other files whose results it reads as tables.
"""

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _collect_statements(dependency.strip(), statements)
    statements.setdefault(name, sql)


def load_sql(name: str) -> str:
    """Return a self-contained statement over the input tables, with its dependencies included as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
