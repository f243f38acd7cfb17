"""Reference SQL for the jobs, for checking them against an independent engine.

Each `<job>.sql` file beside the plans states in plain SQL (DuckDB dialect,
tables registered as views under their own names) what the job of the same
name returns. The SQL uses the straightforward forms (a real calendar grid,
real window frames, a real as-of join), not the shortcuts the Spark plans
take, so agreement checks the shortcuts. A file may read another job's
result as `oracle_<job>`; `oracle_queries()` inlines those as CTEs.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\boracle_([a-z0-9_]+)\b")


def _sources() -> dict[str, str]:
    folder = resources.files("shelfcast.plans")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def _resolve(name: str, sources: dict[str, str]) -> str:
    order: list[str] = []

    def visit(n: str, seen: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in seen:
            raise ValueError(f"cyclic reference through {n}")
        for dep in _REF.findall(sources[n]):
            visit(dep, (*seen, n))
        order.append(n)

    visit(name, ())
    body = _strip_comments(sources[name])
    deps = [n for n in order if n != name]
    if not deps:
        return body
    ctes = ",\n".join(f"oracle_{n} as (\n{_strip_comments(sources[n])}\n)" for n in deps)
    return f"with {ctes}\nselect * from (\n{body}\n)"


def oracle_queries() -> dict[str, str]:
    """Query name to self-contained DuckDB SQL."""
    sources = _sources()
    return {name: _resolve(name, sources) for name in sorted(sources)}
