"""Parse file names to identify daily exports and their target monthly tables."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

from ordermill.functions.times import DATE_PATTERN, month_label

_DAILY_NAME_PATTERN = rf"{DATE_PATTERN}\.json"
MONTHLY_TABLE_PREFIX = "orders__"


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def is_daily_file(path: Column | str) -> Column:
    """Check whether the base name is ``YYYY-MM-DD.json`` with a valid date."""
    return base_name(path).rlike(rf"^{_DAILY_NAME_PATTERN}\z")


def file_date(path: Column | str) -> Column:
    """Return the date of a daily file, or null for any other file."""
    return when(
        is_daily_file(path), substring_index(base_name(path), ".", 1).try_cast("date")
    )


def file_month(path: Column | str) -> Column:
    """Return the month of a daily file as ``YYYY_MM``, or null for any other file."""
    return when(is_daily_file(path), month_label(base_name(path)))


def month_of_name(path: str) -> str | None:
    """Compute :func:`file_month` in plain Python, so a task can decide which files to extract."""
    name = path.rpartition("/")[2]
    is_daily = re.fullmatch(_DAILY_NAME_PATTERN, name, re.ASCII)
    return "_".join(name.split("-")[:2]) if is_daily else None


def monthly_table_name(month: Column | str) -> Column:
    """Return the analyst-facing table name for a month's orders, such as ``orders__2024_03``."""
    return concat(lit(MONTHLY_TABLE_PREFIX), month)
