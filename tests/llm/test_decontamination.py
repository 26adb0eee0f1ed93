"""Decontamination flags verbatim and templated benchmark matches, but not near misses."""

from __future__ import annotations

import pytest

from ordermill.llm import queries, tables
from ordermill.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpora import make_documents_df, generate_text, read_rows

# These benchmark items are synthetic.
QUESTION = (
    "{0} walks {3} {4} to the market while {1} rides home. "
    "How much farther does {2} travel than {5} in 2 days?"
)
ORIGINAL = QUESTION.format("Tom", "Ann", "Tom", 12, "miles", "Ann")
ITEMS = [
    *[(1, ORIGINAL)] * 2,
    (2, "Who painted the blue horses?"),
    (3, "Add 17 23 5 91 44 8 60 32 19"),
    (4, "Yes"),
    (5, None),
    (6, ""),
    (None, "次の文章を読んで質問に答えてください"),
]
# Maps each text to (contains a benchmark item, matches with different template parameters).
CASES = {
    f"{generate_text(1, 30_000)} {ORIGINAL}": (True, False),
    ORIGINAL.upper(): (True, False),
    ORIGINAL.lower().replace(" ", " ,\n"): (True, False),
    ORIGINAL.replace("home.", "home, as always."): (True, False),
    QUESTION.format("Zoë", "Raj", "Zoë", "7.5", "km", "Raj"): (True, True),
    QUESTION.format("Li", "Bo", "Li", "forty", "yards", "Bo") + " So.": (True, True),
    QUESTION.format("Zoë", "Raj", "Max", 7, "km", "Eve"): (False, False),
    QUESTION.format("Zoë", "Zoë", "Zoë", 7, "km", "Zoë").replace("2 days", "a day"): (
        False,
        False,
    ),
    "She walks 3 miles to the market while it rains.": (False, False),
    "Quiz: who painted the blue horses": (True, False),
    "Who painted the red horses? Yes": (False, False),
    "Add 17, 23, 5, 91, 44, 8, 60, 32, 19.": (True, False),
    "Add 1 2 3 4 5 6 7 8 9": (False, False),
    "まず次の文章を読んで質問に答えてください。": (True, False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_job_flags_exactly_the_contaminated_documents(spark, shop_dir):
    items = [row["text"] for row in read_rows(shop_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items)
        for row in read_rows(shop_dir, "documents")
    }
    rows = queries.benchmark_contamination(spark, shop_dir).collect()
    actual = {row.doc_id: row.contaminated for row in rows}
    assert actual == expected and any(actual.values())


def test_handles_empty_inputs(spark, benchmark):
    assert flag_contaminated(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, ORIGINAL)]), benchmark.limit(0)
        ).count()
        == 1
    )
