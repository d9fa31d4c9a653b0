"""Loading the SQL statements kept beside the jobs.

Each ``<job>.sql`` states the job's result independently, in plain SQL over the raw source
tables (DuckDB dialect), for the test suite to compare against.  A file whose first line is
``-- over: <other>`` is written over a relation named ``<other>``; loading it wraps it in a
``WITH`` clause that defines that relation from ``<other>.sql``.  Several may be listed, separated by
commas.  ``<other> as <table>`` gives it the name of a table, which the statements after it then read.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PREFIX = "-- over:"


def sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith(_PREFIX):
        return text.strip().rstrip(";")
    relations = [part.strip().partition(" as ") for part in first[len(_PREFIX):].split(",")]
    defined = ",\n".join(f"{table or name} AS (\n{load_sql(name)}\n)" for name, _, table in relations)
    body = "\n".join(text.splitlines()[1:]).strip().rstrip(";")
    return f"WITH {defined}\nSELECT * FROM (\n{body}\n)"
