"""Independent reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

``sql/<job>.sql`` reads the input tables as views. A ``-- uses: a, b`` header on the first line includes
the CTEs from ``sql/shared/a.sql`` and ``b.sql``. A job with the same result as another reuses its query
with ``-- same as: <job>``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_sql_definitions(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Return the complete SQL statement for each job defined in ``sql_dir``, keyed by job name."""
    return {path.stem: _build_statement(path) for path in sorted(sql_dir.glob("*.sql"))}


def _build_statement(sql_path: Path) -> str:
    statement = sql_path.read_text(encoding="utf-8")
    if alias_match := re.match(r"-- same as: (.+)", statement):
        return _build_statement(sql_path.with_stem(alias_match[1]))
    header = re.match(r"-- uses: (.+)\n", statement)
    if not header:
        return statement
    cte_paths = [
        SQL_FOLDER / "shared" / f"{name}.sql" for name in header[1].split(", ")
    ]
    shared_ctes = ",\n".join(
        path.read_text(encoding="utf-8").strip() for path in cte_paths
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{statement[header.end() :]})"
