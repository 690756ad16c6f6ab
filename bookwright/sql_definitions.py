"""Reference SQL queries for validating job output with DuckDB.

Each ``.sql`` file next to a job is a single SELECT over the raw tables. Two comment directives compose them:

* ``-- uses: a, b`` declares dependencies on other files, which the SELECT references as tables.
* ``-- same as: a with b = c`` reuses the query in file ``a``, substituting ``c`` for every reference to ``b``.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SAME_AS_PATTERN = re.compile(r"-- same as: (\w+) with (.+)")


def sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in this package and any extra directories, keyed by file stem."""
    return {
        file.stem: file
        for directory in (Path(__file__).parent, *extra_dirs)
        for file in directory.rglob("*.sql")
    }


def definition(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Return the query in ``<name>.sql`` as a single statement, with its dependencies included as CTEs."""
    return _build_query(name, files or sql_files(), {})


def _build_query(
    name: str, files: Mapping[str, Path], substitutions: Mapping[str, str]
) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        if cte_name in substitutions:
            add_cte(substitutions[cte_name])
            ctes[cte_name] = f"SELECT * FROM {substitutions[cte_name]}"
            return
        sql = files[cte_name].read_text(encoding="utf-8")
        if same_as := _SAME_AS_PATTERN.match(sql):
            ctes[cte_name] = _build_query(
                same_as[1],
                files,
                dict(pair.split(" = ") for pair in same_as[2].split(", ")),
            )
            return
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    for raw_table in sorted(substitutions.keys() - files.keys()):
        add_cte(raw_table)
    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
