"""Reference implementations of the queries in DuckDB SQL, used to test the Spark jobs.

``sql/<query>.sql`` favors clarity over speed: it uses expensive joins and sorts entire groups.
It can reference the relations in ``sql/shared`` and the expressions in ``sql/macros`` by name.
All timestamps are wall-clock times in UTC.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_read(_SQL_DIR))


def get_expected_sql(query: str) -> str:
    """Return a query's self-contained reference SQL, over views named after the input tables."""
    return expand_sql((_SQL_DIR / f"{query}.sql").read_text())


def expand_sql(statement: str) -> str:
    """Prepend the shared relations that a statement references as CTEs, and expand its macros."""
    shared_sql, ctes = _read(_SQL_DIR / "shared"), {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in shared_sql and name not in ctes:
                collect_ctes(shared_sql[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{shared_sql[name]})"

    collect_ctes(statement)
    if ctes:
        statement = (
            "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        )
    for name, body in _read(_SQL_DIR / "macros").items():
        for call, arguments in set(re.findall(rf"(\b{name}\(([^()]*)\))", statement)):
            expanded = body.strip()
            for position, argument in enumerate(arguments.split(","), start=1):
                expanded = expanded.replace(f"${position}", argument.strip())
            statement = statement.replace(call, f"({expanded})")
    return statement


def _read(folder: Path) -> dict[str, str]:
    return {file.stem: file.read_text() for file in sorted(folder.glob("*.sql"))}
