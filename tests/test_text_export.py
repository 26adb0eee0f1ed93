"""Tests that the text export round-trips arbitrary strings and writes one line per row."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.storage.text_export import read_text, write_text
from tests.support.compare import collect_sorted_tuples
from tests.support.made_up import EDGE_CASE_TEXTS

COLUMNS = {"id": "int", "first": "string", "last": "string"}
nullable_strings = st.none() | st.text() | st.text("\\N0134tnr\"',\t\n\r\0 #\ufeff")


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(nullable_strings, nullable_strings), min_size=40))
def test_round_trip_preserves_strings(spark, tmp_path_factory, pairs):
    pairs = [*pairs, *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), ("long\n" * 50_000, "")]
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    path = str(tmp_path_factory.mktemp("export") / "rows")
    write_text(spark.createDataFrame(rows, "id int, first string, last string"), path)
    assert collect_sorted_tuples(read_text(spark, path, COLUMNS)) == rows


def test_output_matches_bulk_load_format(spark, tmp_path):
    df = spark.sql(
        """SELECT 1 AS id, TIMESTAMP '2024-02-29 21:30:00-05:00' AS at, 0.50 AS price,
                  CAST(NULL AS string) AS email, '' AS phone, 'a\\n"b"' AS note"""
    )
    write_text(df, str(tmp_path / "rows"))
    (part_file,) = (tmp_path / "rows").glob("part-*")
    assert part_file.read_text().splitlines() == [
        "id\tat\tprice\temail\tphone\tnote",
        '1\t2024-03-01 02:30:00+0000\t0.50\t\\N\t\ta\\n"b"',
    ]
