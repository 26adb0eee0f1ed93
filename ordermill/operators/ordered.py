"""Skew-tolerant window functions for groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module instead
range-partitions large groups into slices of roughly equal size and evaluates the window within each
slice. Cross-slice state, such as the running sum or the preceding row, is aggregated into one row
per slice and broadcast. The results are identical to those of a standard window::

    history = OrderedGroups.of(orders, by=["user_id"], order=["processed_at", "order_id"])
    history.with_columns(spent=running_sum("total_price"), previous_at=lag("processed_at")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from ordermill.functions.evaluation import pushdown_barrier
from ordermill.storage.scratch import materialize

MIN_SLICE_ROWS = 50_000
# Bounds the size of every broadcast in this module, regardless of input size.
MAX_SLICES = 8_192
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into three phases so it can be computed per slice."""

    summary: Column
    """Partial aggregate for one slice."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-in from the partial aggregates and a window over its group's slices."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's result from its slice's nullable carry-in and a window over the slice."""


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the cumulative sum within the group, including the current row."""

    def carry(slice_sums: Column, across_slices: WindowSpec) -> Column:
        return F.sum(slice_sums).over(
            across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(carry_in: Column, within_slice: WindowSpec) -> Column:
        local_sum = F.sum(value).over(_cumulative_frame(within_slice))
        return coalesce(carry_in + local_sum, local_sum, carry_in)

    return WindowMeasure(F.sum(value), carry, finish)


def group_sum(value: Column | str) -> WindowMeasure:
    """Return the sum over the entire group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        F.sum(value),
        lambda slice_sums, window: F.sum(slice_sums).over(
            window.rowsBetween(*full_frame)
        ),
        lambda carry_in, window: coalesce(
            carry_in, F.sum(value).over(window.rowsBetween(*full_frame))
        ),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def lag(value: Column | str) -> WindowMeasure:
    """Return the previous row's value, or null for the group's first row."""
    return _offset_measure(value, max_by, F.lag)


def lead(value: Column | str) -> WindowMeasure:
    """Return the next row's value, or null for the group's last row."""
    return _offset_measure(value, min_by, F.lead)


def first(value: Column | str) -> WindowMeasure:
    """Return the value from the group's first row."""
    wrapped = _wrap_nullable(value)
    return WindowMeasure(
        min_by(wrapped, "_place"),
        lambda first_values, window: F.first(first_values).over(
            _cumulative_frame(window)
        ),
        lambda carry_in, window: coalesce(
            carry_in, F.first(wrapped).over(_cumulative_frame(window))
        )[0],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows that are grouped, ordered within each group, and range-partitioned into slices."""

    _rows: DataFrame
    _is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group and slice ``df``. It is materialized to a scratch table, so keep it narrow.

        ``order`` must uniquely identify rows within a group. If ``by`` is empty, all rows form a
        single group.
        """
        group_key = struct(*by) if by else lit(True)
        keyed_df = materialize(df.withColumn("_group", group_key))
        keyed_df = keyed_df.withColumn("_place", struct(*order))
        row_count = keyed_df.count()
        num_slices = min(row_count // MIN_SLICE_ROWS, MAX_SLICES)
        if num_slices < 2:
            return cls(keyed_df.withColumn("_slice", lit(0)), False)
        return cls(
            _with_slice(
                keyed_df,
                _sample_slice_boundaries(keyed_df, row_count, num_slices),
                num_slices,
            ),
            True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding internal helper columns."""
        return self._rows.drop("_group", "_place", "_slice")

    def with_columns(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure. Chained calls reuse the same shuffle."""
        within_slice = Window.partitionBy("_group", "_slice").orderBy("_place")
        df = self._rows
        if self._is_sliced:
            df = df.join(
                broadcast(self._carries(measures)), ["_group", "_slice"], "left"
            )
        result_cols = {
            name: measure.finish(
                col(name) if self._is_sliced else lit(None), within_slice
            )
            for name, measure in measures.items()
        }
        return OrderedGroups(df.withColumns(result_cols), self._is_sliced)

    def with_run_number(
        self, name: str, value: Column | str, **measures: WindowMeasure
    ) -> OrderedGroups:
        """Number each group's runs of consecutive equal values from 1 (gaps and islands)."""
        wrapped = _wrap_nullable(value)
        is_run_start = ~wrapped.eqNullSafe(col("_before"))
        lagged = self.with_columns(_before=lag(wrapped), **measures)
        numbered = lagged.with_columns(**{name: running_sum(is_run_start.cast("int"))})
        return OrderedGroups(numbered._rows.drop("_before"), self._is_sliced)

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        across_slices = Window.partitionBy("_group").orderBy("_slice")
        return (
            self._rows.where("_slice IS NOT NULL")
            .groupBy("_group", "_slice")
            .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
            .withColumns(
                {n: m.carry(col(n), across_slices) for n, m in measures.items()}
            )
        )


def _sample_slice_boundaries(
    df: DataFrame, row_count: int, num_slices: int
) -> DataFrame:
    """Return sorted slice boundaries for each group that is larger than one slice.

    Sampling is hash-based, so it is deterministic across task retries. The sample affects only how
    balanced the slices are, never the results.
    """
    fraction = min(num_slices * _SAMPLES_PER_SLICE / row_count, 1.0)
    sample = df.where(xxhash64("_group", "_place") / 2.0**64 + 0.5 <= fraction)
    sort_keys = sort_array(collect_list("_place"))
    boundaries = F.filter(
        sort_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    return (
        sample.groupBy("_group").agg(boundaries.alias("_cuts")).where("size(_cuts) > 0")
    )


def _with_slice(df: DataFrame, boundaries: DataFrame, num_slices: int) -> DataFrame:
    """Assign each row's slice index by binary search. It is null for groups with no boundaries."""
    df = df.join(broadcast(boundaries), "_group", "left")
    df = df.withColumn("_slice", expr("IF(_cuts IS NULL, NULL, 0)"))
    for bit in reversed(range(num_slices.bit_length())):
        candidate = f"_slice + {2**bit}"
        step_sql = (
            f"IF(try_element_at(_cuts, {candidate}) <= _place, {candidate}, _slice)"
        )
        df = df.withColumn("_slice", expr(step_sql))
    # Block predicate pushdown: each step above would triple the size of a pushed-down filter.
    return df.drop("_cuts").withColumn("_slice", pushdown_barrier("_slice"))


def _offset_measure(
    value: Column | str, boundary_agg: Callable, offset_fn: Callable
) -> WindowMeasure:
    wrapped = _wrap_nullable(value)
    return WindowMeasure(
        boundary_agg(wrapped, "_place"),
        lambda boundary_values, window: offset_fn(boundary_values).over(window),
        lambda carry_in, window: coalesce(offset_fn(wrapped).over(window), carry_in)[0],
    )


def _wrap_nullable(value: Column | str) -> Column:
    """Wrap a value in an array to distinguish a null value from a missing row."""
    return array(value)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
