"""DuckDB SQL reference implementations of the jobs with exact results, used as test oracles.

These statements favour obvious correctness over scalability. Each may select from the input
tables and from any other statement, referenced by its file name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def build_standalone_sql(name: str) -> str:
    """Build a runnable query for the named statement, with all its dependencies included as CTEs."""
    sql_by_name, ctes = load_statements(), {}

    def add_cte(statement_name: str) -> None:
        for dependency in _TABLE_REF_PATTERN.findall(sql_by_name[statement_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[statement_name] = (
            f"{statement_name} AS MATERIALIZED (\n{sql_by_name[statement_name]})"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
