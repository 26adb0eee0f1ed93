"""Keep Spark from evaluating an expensive expression more than once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def pushdown_barrier(value: Column | str) -> Column:
    """Wrap a value in a column that blocks predicate pushdown.

    To push a filter down, the optimizer inlines the column's whole expression into it. It doesn't
    do that for generator output, and exploding a one-element array leaves the rows unchanged.
    """
    return explode(array(value))


def evaluate_once(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expression once, however often ``body`` refers to it."""
    return transform(array(expr), body)[0]
