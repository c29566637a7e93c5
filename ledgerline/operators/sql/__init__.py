"""Reference SQL (DuckDB dialect) stating what queries return.

Each ``<query>.sql`` file is a plain-SQL statement of one query over the
input tables registered as views under their table names. A first line
``-- include: a, b`` prefixes the shared common-table expressions of the
named files. The tests run these statements on small tables and compare
them with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Full SQL text of query ``name`` with its includes expanded."""
    text = _body(name)
    first, _, rest = text.partition("\n")
    if not first.startswith("-- include:"):
        return text
    parts = [p.strip() for p in first.split(":", 1)[1].split(",")]
    ctes = "\n".join(_body(p) for p in parts)
    return "WITH " + ctes.lstrip() + "\n" + rest


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    shared = {"line_stages", "pvm_stages", "run_event_stages", "intake_stages", "recon_stages", "recon_compare", "header_stages", "mapping_stages", "parse_stages", "date_parse", "amount_parse"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)
