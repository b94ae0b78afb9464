"""Reference SQL for queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file holds one statement over the landed tables, in a
portable dialect (DuckDB), used by the tests as an independent statement of
what the Spark job must return. Statements that read ``rank_history`` get the
shared history definition prepended as a common table expression.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
# Shared statements, in dependency order; a query that names one gets it (and
# what it needs) prepended as a common table expression.
_SHARED = [
    "rank_history",
    "probe_results",
    "whois_lookups",
    "coded_lookups",
    "whois_by_domain",
    "typed_list",
    "resolved_rows",
    "census_master_rows",
    "category_sites",
    "domain_category_rows",
    "taxonomy_nodes",
    "api_ranks",
]


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _text(name: str) -> str:
    return _body((_HERE / f"{name}.sql").read_text())


def _needs(text: str) -> set[str]:
    return {name for name in _SHARED if re.search(rf"\b{name}\b", text)}


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _SHARED)


def reference_sql(name: str) -> str:
    """The complete statement for ``name``."""
    body = _text(name)
    needed: set[str] = set()
    frontier = _needs(body)
    while frontier:
        needed |= frontier
        frontier = set().union(*(_needs(_text(n)) for n in frontier)) - needed
    if not needed:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_text(n)}\n)" for n in _SHARED if n in needed)
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {ctes},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
