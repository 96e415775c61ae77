"""Reference SQL queries for validating job output against a second engine.

A job's query lives in ``sql/<function name>.sql`` in the job's package. It is written for
DuckDB, reads views named after the source tables, and may use the definitions in ``common.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return the job's complete reference query, or ``None`` if the job has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        with_common_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_common_definitions(query: str) -> str:
    """Prepend the shared definitions in ``common.sql`` to ``query``."""
    common_sql = Path(__file__).with_name("common.sql").read_text(encoding="utf-8")
    return f"{common_sql}SELECT * FROM (\n{query})"
