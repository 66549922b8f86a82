"""Reference SQL for DuckDB that states what a job returns, used to test the Spark jobs.

Each ``plans/<name>.sql`` file is one query over the raw tables (registered as views under
their table names). Files may read the shared intermediate results below as if they were
tables; ``composed_sql`` puts the definitions they need in front as common table expressions.
"""

from __future__ import annotations

import pathlib
import re

SQL_DIR = pathlib.Path(__file__).parent / "plans"

# Shared intermediate results: name used in SQL -> file defining it.
SHARED = {
    "dated_raw": "dated_raw",
    "converted": "converted_claims",
    "cleaned": "clean_claims",
    "full_table": "full_table",
    "latest_state": "latest_claim_state",
    "claim_fields": "scoring_features",
    "rule_hits": "evaluate_rules",
    "overrides": "record_overrides",
}


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in {"full_table", "dated_raw", "converted_claims"})


def _needs(body: str) -> list[str]:
    return [alias for alias in SHARED if re.search(rf"\b{alias}\b", body)]


def composed_sql(name: str) -> str:
    """The named query with every shared result it reads defined in front of it."""
    body = sql_text(name)
    order: list[str] = []

    def visit(alias: str, stack: tuple = ()) -> None:
        if alias in order or alias in stack:
            return
        text = sql_text(SHARED[alias])
        for dep in _needs(text):
            if dep != alias:
                visit(dep, stack + (alias,))
        order.append(alias)

    for alias in _needs(body):
        if SHARED[alias] != name:
            visit(alias)
    order = [a for a in order if SHARED[a] != name]
    if not order:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{sql_text(SHARED[alias])}\n)" for alias in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
