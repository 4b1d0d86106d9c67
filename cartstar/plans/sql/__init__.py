"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is one SELECT over the source tables registered as
views under their own names. Some read the shared derived inputs
(``item_dollars``, the dimensions) as CTEs; ``reference_sql`` prefixes those
definitions. ``sale_lines``, ``dim_location`` and ``fact_behavior`` have no statement: tests check
them on rows worked out by hand, and register the jobs' own tables for the
statements that read them. Tests run these statements in DuckDB and compare the results
with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

# Derived inputs other statements may read, in dependency order.
SHARED = ["item_dollars", "fact_sale", "dim_date", "dim_product", "dim_alloy",
          "dim_diamond", "revenue_by_country", "revenue_by_month", "revenue_by_quarter", "revenue_by_product"]


def load(name: str) -> str:
    """The statement without its leading comment lines."""
    text = (HERE / f"{name}.sql").read_text(encoding="utf-8")
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def reference_sql(name: str) -> str:
    """The statement for ``name`` with the shared inputs it reads as CTEs."""
    body = load(name)
    needed: list[str] = []
    pending = [body]
    while pending:
        text = pending.pop()
        for shared in SHARED:
            if shared != name and shared not in needed and _uses(text, shared):
                needed.append(shared)
                pending.append(load(shared))
    if not needed:
        return body
    ordered = [s for s in SHARED if s in needed]
    ctes = ",\n".join(f"{s} AS (\n{load(s)}\n)" for s in ordered)
    if re.match(r"(?i)with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
