"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import (
    archives,
    database,
    files,
    loads,
    maintenance,
    models,
    profiles,
    reports,
    streams,
    users,
)

Job = Callable[[SparkSession, str], DataFrame]

_LOAD_MODULES = (archives, files, loads, database, streams, users, maintenance)
_ANALYSIS_MODULES = (profiles, reports, models)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in _LOAD_MODULES + _ANALYSIS_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
