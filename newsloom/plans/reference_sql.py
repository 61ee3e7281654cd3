"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file in ``newsloom/plans/sql`` computes a query's result
from the stored crawl tables, registered as views under their own names. In a
file, ``{frontier}`` stands for the WITH clause of ``_frontier.sqlpart``, which
defines the listed URLs. The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    frontier = (SQL_DIR / "_frontier.sqlpart").read_text().rstrip("\n")
    return {p.stem: p.read_text().replace("{frontier}", frontier) for p in sorted(SQL_DIR.glob("*.sql"))}
