"""Parse, compare and format timestamps independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    month,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_add,
    translate,
    unix_micros,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# A valid calendar date, a time of day, and an offset of at most 18 hours. The regex encodes the
# calendar rules, so validation needs no parsing and a job parses only the timestamps it uses.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
DATE_PATTERN = (
    rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})-02-29)"
)
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"(?:[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)|Z)"


def is_time(text: Column) -> Column:
    """Check for a valid timestamp like ``2024-03-01T10:15:00-05:00``, ``...-0500`` or ``...Z``."""
    return text.rlike(rf"^{DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}{_OFFSET_PATTERN}\z")


def to_instant(text: Column) -> Column:
    """Parse text that passes :func:`is_time` as a ``timestamp_ltz``."""
    return text.try_cast("timestamp_ltz")


def to_local_time(text: Column) -> Column:
    """Parse text that passes :func:`is_time` as a ``timestamp_ntz``, ignoring the offset."""
    return substring(text, 1, len("YYYY-MM-DDTHH:MM:SS")).try_cast("timestamp_ntz")


def utc_wall_time(instant: Column | str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of an instant."""
    return utc_wall_time(instant).cast("date")


def format_utc(instant: Column | str) -> Column:
    """Format an instant as ``2024-03-01 02:30:00+0000``, preserving nulls."""
    formatted = substring(
        utc_wall_time(instant).cast("string"), 1, len("YYYY-MM-DD HH:MM:SS")
    )
    return concat(formatted, lit("+0000"))


def time_of_day(wall_time: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``HH:MM:SS``.

    ``date_format`` is avoided because it shifts times that fall in the session time zone's DST gap.
    """
    return substring(
        substring_index(wall_time.cast("string"), " ", -1), 1, len("HH:MM:SS")
    )


def whole_periods_between(
    start: Column | str, end: Column | str, seconds: int
) -> Column:
    """Count periods of ``seconds`` between two instants, rounding down; negative if end < start."""
    elapsed = unix_micros(end) - unix_micros(start)
    period = lit(seconds * MICROS_PER_SECOND).cast("bigint")
    return call_function("div", elapsed - pmod(elapsed, period), period)


def inclusive_day_span(first: Column | str, last: Column | str) -> Column:
    """Count whole 24-hour periods (not calendar days) between two instants, plus 1."""
    return whole_periods_between(first, last, SECONDS_PER_DAY) + 1


def month_label(date: Column) -> Column:
    """Format a date, or a string that starts with one, as ``YYYY_MM``."""
    return replace(substring_index(date.cast("string"), "-", 2), lit("-"), lit("_"))


def month_start(label: Column) -> Column:
    """Return the first day of a ``YYYY_MM`` month, or null for any other string."""
    first_day = concat(translate(label, "_", "-"), lit("-01"))
    return when(label.rlike(r"^(?!0000)\d{4}_\d\d\z"), first_day.try_cast("date"))


def month_index(date: Column | str) -> Column:
    """Return a sequential index for a date's month, so that calendar months can be subtracted."""
    return year(date) * 12 + month(date)
