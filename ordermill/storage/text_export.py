r"""Tab-delimited text for bulk loading, in the format of PostgreSQL's ``COPY ... (HEADER)``.

Null is ``\N``, and characters that would break a line or a field are escaped. Every row is
therefore exactly one line, so files of any size are splittable on read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, when

from ordermill.functions.times import format_utc
from ordermill.schema import to_ddl, quote_name

_NULL_MARKER = r"\N"
# Backslash is escaped in octal so that no escape sequence contains a second backslash. Text can
# then be unescaped with plain replacements in reverse order.
_ESCAPES = (
    ("\\", r"\134"),
    ("\t", r"\t"),
    ("\n", r"\n"),
    ("\r", r"\r"),
    ("\0", r"\000"),
)
_CSV_OPTIONS = {
    "header": True,
    "sep": "\t",
    "quote": "",
    "escape": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_text(df: DataFrame, path: str) -> None:
    """Export ``df`` to a new directory. Timestamps are written in UTC with second precision."""
    fields = []
    for name, sql_type in df.dtypes:
        value = col(quote_name(name))
        if sql_type == "timestamp":
            value = format_utc(value)
        elif sql_type == "string":
            value = _escape_text(value)
        fields.append(coalesce(value.cast("string"), lit(_NULL_MARKER)).alias(name))
    df.select(*fields).write.options(**_CSV_OPTIONS).csv(path)


def read_text(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read exported files with the declared column types. A header mismatch raises an error."""
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    raw_df = reader.schema(to_ddl(dict.fromkeys(columns, "string"))).csv(path)
    fields = []
    for name, sql_type in columns.items():
        text = coalesce(quote_name(name), lit(""))
        fields.append(
            when(text != _NULL_MARKER, _unescape_text(text)).cast(sql_type).alias(name)
        )
    return raw_df.select(*fields)


def _escape_text(text: Column) -> Column:
    for character, escape in _ESCAPES:
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape_text(text: Column) -> Column:
    for character, escape in reversed(_ESCAPES):
        text = replace(text, lit(escape), lit(character))
    return text
