"""Prefix sums over arbitrarily large groups, for rows ordered by a random key.

The key's distribution is known, so a row's ``slice`` within its ``group`` is derived from the key
alone. No window over the rows spans more than one slice, and slices exchange only their totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def compute_slice_offsets(df: DataFrame, value: Column) -> DataFrame:
    """Return the sum over ``earlier_slices`` and the ``group_total`` per ``group`` and ``slice``."""
    running_window = Window.partitionBy("group").orderBy("slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy("group", "slice")
        .agg(F.sum(value).alias("total"))
        .select(
            "group",
            "slice",
            (F.sum("total").over(running_window) - col("total")).alias(
                "earlier_slices"
            ),
            F.sum("total").over(group_window).alias("group_total"),
        )
    )


def with_exclusive_prefix_sum(
    df: DataFrame, offsets: DataFrame, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Join ``offsets`` and add ``before``, the sum of ``value`` over the group's preceding rows."""
    running_window = (
        Window.partitionBy("group", "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("earlier_slices") + F.sum(value).over(running_window) - value
    return df.join(offsets, ["group", "slice"]).withColumn("before", prefix_sum)
