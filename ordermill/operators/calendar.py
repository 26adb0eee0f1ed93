"""Date spine for filling in missing dates in daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, explode, lit, sequence


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum of ``date_col``, inclusive."""
    bounds = df.agg(F.min(date_col).alias("earliest"), F.max(date_col).alias("latest"))
    offsets = explode(sequence(lit(0), datediff("latest", "earliest"))).alias("offset")
    return bounds.select("earliest", offsets).select(
        date_add("earliest", "offset").alias(date_col)
    )
