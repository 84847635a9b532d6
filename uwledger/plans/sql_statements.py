"""Independent statements of what some jobs return, as DuckDB SQL.

Each `<job>.sql` file beside the jobs computes the job's result from the
input tables (registered as views under their own names) without Spark. The
tests run both and compare; the SQL is not used to compute anything.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


# Shared common table expressions, spliced in where a file says /*name*/.
SHARED = ("segments", "agent", "ratios")


def _expand(sql: str) -> str:
    for name in SHARED:
        marker = f"/*{name}*/"
        if marker in sql:
            body = (SQL_DIR / f"_{name}.sql").read_text()
            body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
            sql = sql.replace(marker, body.strip())
    return sql


def sql_statements() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a `.sql` file."""
    return {
        p.stem: _expand(p.read_text())
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.name.startswith("_")
    }
