"""Aggregate an order's nested line items without exploding them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_compact, array_distinct, lit, size


def unit_count(line_items: Column) -> Column:
    """Sum the non-null line item quantities, returning 0 if there are none."""
    quantities = array_compact(line_items["quantity"])
    return aggregate(
        quantities, lit(0).cast("bigint"), lambda acc, quantity: acc + quantity
    )


def variant_count(line_items: Column) -> Column:
    """Count the distinct non-null variant IDs in the line items."""
    return size(array_distinct(array_compact(line_items["variant_id"]))).cast("bigint")
