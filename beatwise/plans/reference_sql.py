"""Reference SQL for DuckDB that states what several jobs return.

Each ``<name>.sql`` file beside this module is one query over the stored
tables (street_reports, outcome_reports, feed_lines, police_forces,
lsoa_areas), written independently of the Spark plans so the tests can
compare the two. A first line ``-- needs: a, b`` pulls in other files as CTEs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
STREAMING = HERE.parent / "streaming"


def _path(name: str) -> Path:
    p = HERE / f"{name}.sql"
    return p if p.exists() else STREAMING / f"{name}.sql"


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _collect(name: str, seen: list[str]) -> None:
    for dep in _needs(_path(name).read_text()):
        if dep not in seen:
            _collect(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` with its dependencies inlined as CTEs."""
    body = _path(name).read_text().strip().rstrip(";")
    deps: list[str] = []
    _collect(name, deps)
    if not deps:
        return body
    ctes = ",\n".join(
        f"{d} AS (\n{_path(d).read_text().strip().rstrip(';')}\n)" for d in deps
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    return sorted(p.stem for p in [*HERE.glob("*.sql"), *STREAMING.glob("*.sql")])
