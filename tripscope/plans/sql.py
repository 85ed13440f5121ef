"""SQL statements of the queries, for checking them with another engine.

Each ``<name>.sql`` file in this folder states in DuckDB SQL what one query
or shared step returns, over views named after the raw tables.  A file may
start with ``-- requires: a, b``; those steps are prefixed as common table
expressions, in dependency order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _requires(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- requires:"):
            return [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return []


def query_sql(name: str) -> str:
    """Self-contained SQL for ``name``, with its required steps inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _requires(_read(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = "\n".join(line for line in _read(name).splitlines() if not line.startswith("--"))
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep)}\n)" for dep in order)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all query SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
