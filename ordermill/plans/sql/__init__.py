"""Reference implementations of the jobs in plain DuckDB SQL.

These queries favour clear correctness over performance. Tests compare each job with its reference
query. The queries expect the dataset's tables as views, and return timezone-naive UTC timestamps.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_SQL_NAME = "shared_terms"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    names = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in names} - {_SHARED_SQL_NAME})


def build_job_sql(job: str) -> str:
    """Build the job's complete reference query, including the shared definitions."""
    shared_sql, job_sql = (
        files(__name__).joinpath(f"{name}.sql").read_text()
        for name in (_SHARED_SQL_NAME, job)
    )
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"
