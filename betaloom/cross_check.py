"""DuckDB reference queries, written for clarity over speed, that the tests use to verify each job's output.

Each query is stored in the ``sql`` directory next to its job and references input tables by name. It can also
reference the shared CTEs in ``plans/sql/shared`` by file name.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGE_ROOT = files("betaloom")
_JOB_SQL_DIRS = ("plans/sql", "streaming/sql")


@cache
def _load_statements(*folders: str) -> dict[str, str]:
    sql_files = (
        file
        for folder in folders
        for file in (_PACKAGE_ROOT / folder).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_load_statements(*_JOB_SQL_DIRS))


def build_duckdb_sql(job_name: str) -> str:
    """Build a job's reference query, including its shared CTEs."""
    return prepend_shared_ctes(_load_statements(*_JOB_SQL_DIRS)[job_name])


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs required by a statement, in dependency order."""
    shared_queries = _load_statements("plans/sql/shared")
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for relation in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if relation in shared_queries and relation not in ctes:
                resolve_dependencies(shared_queries[relation])
                ctes[relation] = (
                    f"{relation} AS MATERIALIZED (\n{shared_queries[relation]})"
                )

    resolve_dependencies(statement)
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes.values()), statement)
        if ctes
        else statement
    )
