"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes one query's result with standard SQL
(DuckDB dialect) straight from the raw tables, registered as views under
their own names.  They are an independent statement of what each Spark
plan must return and are used by the test-suite to check the plans.
Queries over the order fact read it as ``order_fact``, defined by
``sql/order_fact.sql``.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def with_fact(name: str) -> str:
    """The named query with the order fact bound as the CTE ``order_fact``."""
    return over_fact(sql_text(name))


def over_fact(sql: str) -> str:
    """``sql`` with the order fact bound as the CTE ``order_fact``."""
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).lstrip()
    fact = f"WITH order_fact AS (\n{sql_text('order_fact')}\n)"
    if body[:4].upper() == "WITH":
        return f"{fact},\n{body[4:].lstrip()}"
    return f"{fact}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The full SQL for a query: fact-based queries get the fact CTE prepended."""
    body = sql_text(name)
    if name != "order_fact" and "order_fact" in body:
        return with_fact(name)
    return body
