"""Reference implementations of the jobs in plain DuckDB SQL.

Each job's query is stored next to its code as ``<job>.sql``. The queries use range joins and other brute-force
logic independent of the Spark plan, so tests can compare the two results on small tables.
"""

from __future__ import annotations

from pathlib import Path

_MODULE_DIR = Path(__file__).parent


def build_sql_query(select_sql: str) -> str:
    """Prepend the shared definitions in ``terms.sql`` to a query. The result only needs views named after the tables."""
    return f"{(_MODULE_DIR / 'terms.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def load_sql_definitions(root_dir: Path = _MODULE_DIR) -> dict[str, str]:
    """Return the full query for each ``.sql`` file in the subdirectories of ``root_dir``, keyed by job name."""
    return {
        path.stem: build_sql_query(path.read_text(encoding="utf-8"))
        for path in sorted(root_dir.glob("*/*.sql"))
    }
