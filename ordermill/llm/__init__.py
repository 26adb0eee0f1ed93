"""Prepare a corpus of documents for training language models.

Each module defines one operator over a DataFrame with ``doc_id`` and ``text``. Unless documented
otherwise, an operator returns one row per input row and adds its output columns. These replace
input columns of the same name; all others pass through unchanged. Empty input produces an empty
result. ``queries`` applies each operator to a directory of Parquet tables.
"""
