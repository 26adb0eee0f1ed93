"""Handle money as exact decimals, so that sums don't depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, when

from ordermill.schema import AMOUNT_TYPE, TOTAL_TYPE

# A decimal number with an optional sign, exponent and surrounding spaces.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d+)?+ *+\z"
# Fast path: the common format always fits, so it can be validated without parsing.
_SHORT_NUMBER_PATTERN = r"^\d{1,15}+\.\d*+\z"


def is_amount(text: Column) -> Column:
    """Check whether the text is a decimal number that fits ``AMOUNT_TYPE``."""
    is_number_in_range = text.rlike(_NUMBER_PATTERN) & isnotnull(to_amount(text))
    return text.rlike(_SHORT_NUMBER_PATTERN) | is_number_in_range


def to_amount(text: Column) -> Column:
    """Parse text that passes :func:`is_amount`, rounding to cents with ties away from zero.

    A number with an exponent is range-checked as a double first, because the decimal cast takes
    seconds or fails outright on text such as ``1e-9999999``.
    """
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(~(text.contains("e") | text.contains("E")), text)
        .when(magnitude < 1e-3, "0")
        .when(magnitude < 1e17, text)
        .try_cast(AMOUNT_TYPE)
    )


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
