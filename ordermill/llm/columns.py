"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document's text, or an empty string if it is null."""
    return coalesce(col("text").cast("string"), lit(""))


def words() -> Column:
    """Split the document's text into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same ID but different text."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def deterministic_uniform(seed: int, *cols: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *cols), 12) + 0.5) / 2.0**52


class PassthroughColumns:
    """Temporarily aliases input columns to avoid collisions with an operator's internal columns."""

    def __init__(self, df: DataFrame, without: Collection[str] = ()) -> None:
        self._names = [name for name in df.columns if name.lower() not in without]

    def __getitem__(self, name: str) -> Column:
        return col(f"carried_{self._names.index(name)}")

    def hidden(self) -> list[Column]:
        """Return the columns under their temporary aliases, for the initial select."""
        return [
            col("`" + name.replace("`", "``") + "`").alias(f"carried_{index}")
            for index, name in enumerate(self._names)
        ]

    def restored(self) -> list[Column]:
        """Return the columns under their original names, for the final select."""
        return [self[name].alias(name) for name in self._names]
