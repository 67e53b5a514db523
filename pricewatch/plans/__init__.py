"""Named jobs over the stored tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas and returns a DataFrame (nothing is collected). Jobs whose
result is stored also have a ``write_*`` companion or run inside
:func:`pricewatch.plans.scheduled.scheduled_price_run`.

Reference SQL for the jobs, written for DuckDB over views named like the
tables, lives in ``plans/sql/<job>.sql`` and is used by the tests as an
independent statement of each result.
"""

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
