"""Jobs of the library: functions of ``(spark, data_dir)`` returning DataFrames.

Many jobs come with a DuckDB statement in ``sql/<job>.sql`` that states the
same result over the same tables; the test-suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Return the SQL statement describing job ``name``'s result, if there is one."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL statement."""
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
