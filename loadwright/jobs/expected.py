"""Expected job results, defined independently as DuckDB SQL over the hub's tables. Tests compare job output to them.

``sql/<job>.sql`` holds the query for that job. In it, ``{{name}}`` includes the contents of ``sql/shared/<name>.sql``,
and ``{{name: argument}}`` also replaces ``$1`` in the included text with the argument.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_INNERMOST_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::\s*([^{}]*))?\}\}")


def load_expected_sql(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Return the expanded SQL of every SQL file in ``folder``, keyed by job name."""
    return {
        path.stem: expand_sql(path.read_text(encoding="utf-8"))
        for path in sorted(folder.glob("*.sql"))
    }


def expand_sql(sql: str) -> str:
    """Expand all shared SQL includes, including nested ones."""
    while _INNERMOST_INCLUDE_PATTERN.search(sql):
        sql = _INNERMOST_INCLUDE_PATTERN.sub(_resolve_include, sql)
    return sql


def _resolve_include(include: re.Match) -> str:
    lines = (
        (SQL_FOLDER / "shared" / f"{include[1]}.sql")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return "\n".join(line for line in lines if not line.startswith("--")).replace(
        "$1", include[2] or ""
    )
