"""Join helpers for incremental loads and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, shiftright, xxhash64

MAX_BROADCAST_KEYS = 1_000_000
# Below this size, joining existing keys directly is faster than pruning them first.
SMALL_KEY_BYTES = 16 << 20
MAX_KEY_RANGES = 16
_KEY_BUCKETS = 4_096


def drop_existing_keys(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` against ``existing``, reading only the key column of ``existing``."""
    keys = existing.select(key)
    # Deduplicate the keys of a large table, where a hot key could overload a single join task.
    return df.join(keys if _is_small(keys) else keys.distinct(), key, "left_anti")


def prune_by_key_ranges(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return a superset of the existing rows whose keys match the incoming batch.

    For a large table, only the batch's key ranges are scanned. IDs increase over time, so Parquet
    statistics skip most historical data. :func:`split_join_candidates` filters the remaining rows.
    """
    if _is_small(existing.select(key)):
        return existing
    range_predicates = [
        f"{key} BETWEEN {low} AND {high}"
        for low, high in compute_key_ranges(incoming, key)
    ]
    candidates, _ = split_join_candidates(existing, incoming, key)
    return candidates.where(" OR ".join([f"{key} IS NULL", *range_predicates]))


def compute_key_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Cover all keys with up to ``MAX_KEY_RANGES`` inclusive ranges, split at the widest gaps."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = shiftright(key, ((max_key - min_key) // _KEY_BUCKETS).bit_length())
    bucket_stats = (
        df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    bucket_ranges = sorted(tuple(row[1:]) for row in bucket_stats)
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(bucket_ranges)
        if start - end > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_KEY_RANGES - 1]
    boundaries = [min_key, *chain.from_iterable(sorted(widest_gaps)), max_key]
    return list(zip(boundaries[::2], boundaries[1::2]))


def split_join_candidates(
    existing: DataFrame, incoming: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into (join candidates, rows known not to match ``incoming``).

    If the table is large, the incoming keys are counted and broadcast if within the limit. The
    split then happens map-side, so only matching rows are shuffled downstream. Otherwise all rows
    are returned as candidates.
    """
    if _is_small(existing.select(key)) or incoming.count() > MAX_BROADCAST_KEYS:
        return existing, existing.limit(0)
    keys = broadcast(incoming.select(col(key).alias("_delivered")))
    condition = col(key).eqNullSafe(col("_delivered"))
    return existing.join(keys, condition, "left_semi"), existing.join(
        keys, condition, "left_anti"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that has one row per join key.

    A salt hashed from ``spread_by`` distributes each key's rows across partitions. Lookup rows are
    replicated only for the salts observed with their key, which limits replication of rare keys.
    ``df`` is evaluated twice and should be cheap to compute. ``how`` is ``inner`` or ``left``.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = salted_df.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without scanning any data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_small(keys: DataFrame) -> bool:
    return estimated_bytes(keys) < SMALL_KEY_BYTES
