"""DuckDB SQL reference implementations that tests compare the Spark jobs against.

The queries live in ``plans/sql`` and ``streaming/sql`` and share no logic with the Spark code.
They favor obvious correctness over speed. Each may reference the input tables, any other file by
name, and ``documents``, which is ``logs_raw`` unless the first line is ``-- documents: <name>``.
A dependency that declares a different document source from its caller uses its own.
"""

import re
from functools import cache
from importlib import resources


def build_duckdb_sql(name: str) -> str:
    """Build the named query, with all of its dependencies as CTEs."""
    files = _load_sql_files()
    document_source = _get_document_source(files[name]) or "logs_raw"
    statements = files | {"documents": f"SELECT * FROM {document_source}\n"}
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation not in statements or relation in ctes:
            return
        statement = statements[relation]
        if _get_document_source(statement) in (None, document_source):
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
                add_cte(dependency)
        else:
            statement = build_duckdb_sql(relation)
        ctes[relation] = f"{relation} AS MATERIALIZED (\n{statement})"

    add_cte(name)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _get_document_source(statement: str) -> str | None:
    match = re.match(r"-- documents: (\w+)", statement)
    return match and match[1]


@cache
def _load_sql_files() -> dict[str, str]:
    folders = [
        resources.files("matchvault") / name / "sql" for name in ("plans", "streaming")
    ]
    files = [file for folder in folders for file in folder.iterdir()]
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
