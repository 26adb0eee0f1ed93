"""Tests that sliced windows and salted joins match native Spark results and split skewed groups."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, first, lag, lead, row_number

from ordermill.operators import ordered
from ordermill.operators.joins import salted_join
from ordermill.operators.ordered import OrderedGroups
from tests.support.compare import assert_same_rows, collect_records


@pytest.fixture
def events(spark) -> DataFrame:
    """Return events with a hot key on half the rows, many null keys and long runs of null values."""
    return spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN NULL ELSE id % 100 END AS key",
        "IF(id % 11 = 0, NULL, id div 500) AS time",
        "IF(id div 200 % 3 = 0, NULL, id div 90 % 3) AS value",
    )


@pytest.mark.parametrize("slice_rows", [1, 40, 1_000, 1_000_000])
@pytest.mark.parametrize("by", [["key"], []])
def test_measures_match_native_window_functions(events, monkeypatch, slice_rows, by):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", slice_rows)
    actual = OrderedGroups.of(events, by, ["time", "id"]).with_run_number(
        "run",
        "value",
        place=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        overall=ordered.group_sum("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        opening=ordered.first("value"),
    )

    window = Window.partitionBy(*by).orderBy("time", "id")
    expected = events.withColumns(
        {
            "place": row_number().over(window),
            "so_far": F.sum("value").over(window),
            "overall": F.sum("value").over(Window.partitionBy(*by)),
            "before": lag("value").over(window),
            "after": lead("value").over(window),
            "opening": first("value").over(window),
        }
    ).withColumn(
        "run", count_if(expr("place = 1 OR NOT value <=> before")).over(window)
    )
    assert_same_rows(actual.rows, collect_records(expected))


def test_skewed_group_is_split_across_window_partitions(events, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 100)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    window_size = ordered.WindowMeasure(
        count("*"),
        lambda counts, _: counts,
        lambda _, window: count("*").over(window.rowsBetween(*unbounded_frame)),
    )
    result = OrderedGroups.of(events, ["key"], ["time", "id"]).with_columns(
        size=window_size
    )
    assert result.rows.agg(F.max("size")).first()[0] < 250


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    lookup = spark.range(50).selectExpr("id AS key", "concat('name ', id) AS name")
    joined = salted_join(events, lookup, ["key"], spread_by="id", how=how)
    assert_same_rows(joined, collect_records(events.join(lookup, "key", how)))
