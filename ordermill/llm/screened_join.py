"""Join a large set of hashes with a low match rate to a table that may be too large to broadcast.

A table that cannot be broadcast is summarised as a fixed-size Bloom filter, stored as one 64-bit
word per row. The filter is broadcast, and only rows that pass it are shuffled for the exact join.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, shiftright

from ordermill.llm.tables import is_broadcastable, written
from ordermill.operators.joins import salted_join

# A 16 MB filter, giving a false positive rate of about 1% with ten million hashes in the table.
FILTER_WORDS = 1 << 21
_NUM_PROBES = 4


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` with a materialised ``lookup`` table on ``key``, a 64-bit hash.

    ``df`` is evaluated once. Skewed keys are salted using the ``spread_by`` column.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), key)
    return salted_join(
        written(bloom_prefilter(df, lookup, key)), lookup, [key], spread_by
    )


def bloom_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``lookup``, plus false positives, without shuffling ``df``."""
    word_index = pmod(shiftright(key, 6 * _NUM_PROBES), lit(FILTER_WORDS))
    mask = _bit_mask(key)
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _bit_mask(key: str) -> Column:
    bit_positions = (
        f"CAST(shiftright({key}, {6 * probe}) & 63 AS int)"
        for probe in range(_NUM_PROBES)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
