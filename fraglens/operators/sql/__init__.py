"""Reference SQL (DuckDB dialect) stating what some queries return, over the landed tables as views.

Used by the tests to check the Spark plans against an independent statement
of the same result.  T is the anchor Monday 2026-04-20.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL of one query; a file starting with ``-- on: <file>`` is placed after that shared CTE file."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- on: "):
        base = resources.files(__name__).joinpath(first[len("-- on: "):].strip() + ".sql").read_text()
        return base.rstrip() + "\n" + rest
    return text
